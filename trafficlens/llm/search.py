"""Ranked lexical search: the best documents for each of a set of queries.

Documents are indexed in segments of a few MB.  When a segment is searched,
its documents are put in order of similarity, and each term's posting list is
cut along that order into blocks of similar documents.  A block's summary holds,
for every term, the most that any document of the block scores for it.  A
query's weights times the summary bound what the block can reach; the block is
skipped only if that is less than the tenth-best score found so far.  Terms that
together can't reach that score need no blocks of their own.  Scores and bounds
are whole numbers, so no result is lost to rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.batches import pieces
from trafficlens.llm.hashing import ALPHANUMERIC, word_hashes
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path

SEGMENT_BYTES = 4 << 20
#: A file's segments are in memory together when it is written or read.
SEGMENTS_PER_FILE = 8
#: Terms of queries that are searched together.
TERMS_PER_BLOCK = 20_000
#: Documents of a block of postings.
BLOCK_DOCS = 64
#: Documents that the others of a segment are compared with.
PIVOTS = 64
#: Numbers of the table of documents and terms that is in memory at a time.
TABLE_CELLS = 1 << 23
NO_ID = np.iinfo(np.int64).min


def query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's terms."""
    for batch in pieces(batches):
        words, bounds = word_hashes(batch["text"], lower=True, letters=ALPHANUMERIC)
        items = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"].take(pa.array(items)), "term": words.view(np.int64)})


def index_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments: ids and sizes of their documents, their terms, and the terms of each document with their counts."""
    for batch in pieces(batches, most=SEGMENT_BYTES):
        words, bounds = word_hashes(batch["text"], lower=True, letters=ALPHANUMERIC)
        terms, words = np.unique(words, return_inverse=True)
        sizes = np.diff(bounds)
        pairs, counts = np.unique(np.repeat(np.arange(len(batch)), sizes) * len(terms) + words, return_counts=True)
        docs, own = np.divmod(pairs, max(len(terms), 1))
        yield pa.RecordBatch.from_pydict({
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"].cast(pa.int64())), "sizes": [sizes], "terms": [terms.view(np.int64)],
            "found_in": [np.bincount(own, minlength=len(terms))],
            "distinct": [np.bincount(docs, minlength=len(batch))],
            "entries": [np.concatenate([own, counts]).astype(np.uint32).tobytes()]})


class Queries:
    """A block of queries with their terms as columns, and the best documents of each so far."""

    def __init__(self, pairs: pa.StructArray, top: int) -> None:
        ids = pairs.field("item_id").dictionary_encode("encode")
        self.ids, self.top = ids.dictionary, top
        self.terms, column = np.unique(pairs.field("term").to_numpy().view(np.uint64), return_inverse=True)
        weights = pairs.field("weight").to_numpy()
        owners = ids.indices.to_numpy()
        self.columns = [column[owners == query] for query in range(len(self.ids))]
        self.weights = [weights[owners == query].astype(float) for query in range(len(self.ids))]
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(self.ids)

    def floor(self, query: int) -> float:
        """What a document has to reach to be among the best; every match counts while there are too few."""
        scores = self.best[query][0]
        return scores[-1] if len(scores) == self.top else 1.0

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.best[query][0], scores), np.append(self.best[query][1], ids)
        first = np.lexsort((ids, -scores))[:self.top]
        self.best[query] = scores[first], ids[first]

    def search(self, table: np.ndarray, ids: np.ndarray) -> None:
        """Score documents, given as rows of what each term adds to their score before its weight."""
        pivots = table[::max(1, len(table) // PIVOTS)]
        lengths = np.maximum(np.linalg.norm(pivots, axis=1), 1)
        order = np.argsort(np.argmax(table @ (pivots / lengths[:, None]).T, axis=1), kind="stable")
        table, ids = table[order], ids[order]
        highest = table.max(axis=0)
        plans, wanted = [], set()
        for query, (columns, weights) in enumerate(zip(self.columns, self.weights, strict=True)):
            sample = np.sort(pivots[:, columns].astype(float) @ weights)[::-1]
            floor = max(self.floor(query), sample[self.top - 1] if len(sample) >= self.top else 0)
            most = highest[columns] * weights
            by_most = np.argsort(most, kind="stable")
            needed = columns[by_most[np.cumsum(most[by_most]) >= floor]]
            plans.append((floor, needed))
            wanted.update(needed.tolist())
        blocks = {term: self._blocks(table, term) for term in sorted(wanted)}
        for query, (floor, needed) in enumerate(plans):
            if not len(needed):
                continue
            columns, weights = self.columns[query], self.weights[query]
            docs = [docs for term in needed.tolist() for docs in blocks[term][0]]
            bounds = np.concatenate([blocks[term][1][:, columns] for term in needed.tolist()]).astype(float) @ weights
            kept = [docs[at] for at in np.flatnonzero(bounds >= floor)]
            if kept:
                found = np.unique(np.concatenate(kept))
                scores = table[np.ix_(found, columns)].astype(float) @ weights
                self.add(query, scores[scores >= floor], ids[found[scores >= floor]])

    @staticmethod
    def _blocks(table: np.ndarray, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """A term's postings in blocks of similar documents, and the summary of each block."""
        postings = np.flatnonzero(table[:, term])
        blocks = [postings[at:at + BLOCK_DOCS] for at in range(0, len(postings), BLOCK_DOCS)]
        return blocks, np.array([table[docs].max(axis=0) for docs in blocks]).reshape(-1, table.shape[1])


def search_segments(batches: Iterable[pa.RecordBatch], docs: int, words: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task's segments for each query."""
    blocks: dict[int, Queries] = {}
    for batch in batches:
        for row in range(len(batch)):
            block = batch["block"][row].as_py()
            if block not in blocks:
                blocks[block] = Queries(batch["queries"][row].values, top)
            queries = blocks[block]
            terms = batch["terms"][row].values.to_numpy().view(np.uint64)
            if not len(terms):
                continue
            sizes = batch["sizes"][row].values.to_numpy()
            ids = pc.fill_null(batch["doc_ids"][row].values, int(NO_ID)).to_numpy()
            own, counts = np.frombuffer(batch["entries"][row].as_buffer(), np.uint32).reshape(2, -1).astype(np.int64)
            owners = np.repeat(np.arange(len(ids)), batch["distinct"][row].values.to_numpy())
            place = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
            asked = (queries.terms[place] == terms)[own]
            own, counts, owners = place[own[asked]], counts[asked], owners[asked]
            scale = 10 + 90 * sizes * docs // words
            added = 1_000_000_000 * counts // (1000 * counts + 8 * scale[owners])
            rows = max(1, TABLE_CELLS // len(queries.terms))
            for begin in range(0, len(ids), rows):
                first, last = np.searchsorted(owners, (begin, begin + rows))
                table = np.zeros((min(rows, len(ids) - begin), len(queries.terms)), np.float32)
                table[owners[first:last] - begin, own[first:last]] = added[first:last]
                queries.search(table, ids[begin:begin + rows])
    for queries in blocks.values():
        found = np.repeat(np.arange(len(queries.ids)), [len(scores) for scores, _ in queries.best])
        scores, ids = (np.concatenate(values) for values in zip(*queries.best, strict=True))
        yield pa.RecordBatch.from_pydict({"item_id": queries.ids.take(pa.array(found)),
                                          "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores.astype(np.int64)})


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each query.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased from
    A to Z.  Rare terms weigh more, and repeats of a term add less and less, the
    longer the document, the less.  Equal scores go by ascending ``doc_id`` (an
    integer; null first).  Documents that share no term with a query are not
    listed.  Repeated documents each count.  Queries that share an id are one,
    with the terms of all; one without terms finds nothing.
    """
    asked = queries.select("item_id", "text")
    schema = asked.select("item_id", F.lit(0).cast("long").alias("term")).schema
    asked = materialize(asked.mapInArrow(query_terms, schema).distinct())
    index = materialize(docs.select("doc_id", "text").mapInArrow(
        index_segments, "doc_ids array<long>, sizes array<long>, terms array<long>, found_in array<long>, "
                        "distinct array<long>, entries binary"), SEGMENTS_PER_FILE)
    sizes = index.select(F.explode("sizes").alias("size"))
    total, words = sizes.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    terms = asked.select("term").distinct()
    spread = (index.select(F.explode(F.arrays_zip("terms", "found_in")).alias("found")).select("found.*")
              .join(terms, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("found_in").alias("spread")))
    weight = F.floor(1000 * F.log((2.0 * total + 2.0) / (2.0 * F.col("spread") + 1.0))).cast("long")
    blocks = asked.count() // TERMS_PER_BLOCK + 1
    weighed = (asked.join(spread, "term").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
               .groupBy("block").agg(F.collect_list(F.struct("item_id", "term", weight.alias("weight"))).alias("queries")))
    schema = asked.select("item_id", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema
    # All queries are put to every segment, a block of queries at a time.
    found = index.crossJoin(materialize(weighed)).mapInArrow(
        partial(search_segments, docs=total, words=max(words, 1), top=top), schema)
    best = [F.desc("score"), F.asc("doc_id")]
    some = F.row_number().over(Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(256))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*best))
    return (found.withColumn("rank", some).filter(F.col("rank") <= top).withColumn("rank", rank)
            .filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
