"""Finding benchmark passages in training documents by winnowing.

Of each run of ``length`` words, winnowing keeps the ``gram`` words with the
lowest hash as its fingerprint.  Equal runs keep equal fingerprints, so a
passage of ``length`` words or more that documents and benchmark share can't be
missed.  The fingerprints of the benchmark are stored as a sorted set; tasks
look up those of the documents, so no text is shuffled.  A hit is extended to
the whole run, which counts only if the benchmark has it too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.batches import pieces
from trafficlens.llm.hashing import ALPHANUMERIC, mix, word_hashes
from trafficlens.llm.key_sets import KeySet, key_set
from trafficlens.llm.passages import window_hashes
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path


def winnowed(words: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``length`` words of one text: its fingerprint, its own hash, and the place of its first word."""
    runs, starts = window_hashes(words, bounds, length)
    grams = np.zeros(len(words), np.uint64)
    hashes, places = window_hashes(words, bounds, gram)
    grams[places] = hashes
    lowest = grams[starts]
    for step in range(1, length - gram + 1):
        lowest = np.minimum(lowest, grams[starts + step])
    return lowest, mix(runs + np.uint64(length)), starts   # runs of different lengths never have equal hashes


def item_runs(batches: Iterable[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """All runs of the benchmark's items with their fingerprints; a shorter item is one run."""
    for batch in pieces(batches):
        words, bounds = word_hashes(batch["text"], lower=True, letters=ALPHANUMERIC)
        sizes = np.minimum(np.diff(bounds), length)
        for size in np.unique(sizes[sizes > 0]).tolist():
            fingerprints, runs, starts = winnowed(words, bounds, size, min(gram, size))
            items = np.searchsorted(bounds, starts, "right") - 1
            own = sizes[items] == size
            yield pa.RecordBatch.from_pydict({
                "item_id": batch["item_id"].take(pa.array(items[own])), "words": pa.array(np.full(own.sum(), size, np.int32)),
                "fingerprint": fingerprints[own].view(np.int64), "run": runs[own].view(np.int64)})


def shared_runs(batches: Iterable[pa.RecordBatch], sizes: list[int], gram: int, fingerprints: KeySet,
                runs: KeySet) -> Iterator[pa.RecordBatch]:
    """Per document: its words, the spans of words in runs that the benchmark has, and those runs."""
    for batch in pieces(batches):
        words, bounds = word_hashes(batch["text"], lower=True, letters=ALPHANUMERIC)
        edges = np.zeros(len(words) + 1, np.int64)
        found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for size in sizes:
            lowest, hashes, starts = winnowed(words, bounds, size, min(gram, size))
            heads = np.append(True, lowest[1:] != lowest[:-1])[:len(lowest)]
            likely = np.repeat(fingerprints.having(lowest[heads]), np.diff(np.append(np.flatnonzero(heads), len(lowest))))
            hashes, starts = hashes[likely], starts[likely]
            shared = runs.having(hashes)
            hashes, starts = hashes[shared], starts[shared]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + size, -1)
            found.append(hashes)
            owners.append(np.searchsorted(bounds, starts, "right") - 1)
        # Spans end with their document: a run never reaches into the next one.
        hit = np.cumsum(edges[:-1]) > 0
        first = np.zeros(len(words), bool)
        first[bounds[:-1][bounds[:-1] < len(words)]] = True
        begins = np.flatnonzero(hit & (first | ~np.append(False, hit[:-1])[:len(hit)]))
        ends = np.flatnonzero(hit & np.append(first[1:] | ~hit[1:], True)[:len(hit)]) + 1
        docs = np.searchsorted(bounds, begins, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begins - bounds[docs]), pa.array(ends - bounds[docs])], ["begin", "end"])
        distinct = np.unique(np.rec.fromarrays([np.concatenate(owners), np.concatenate(found)]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(_offsets(docs, len(batch)), spans),
            "runs": pa.ListArray.from_arrays(_offsets(distinct["f0"], len(batch)), pa.array(distinct["f1"].view(np.int64)))})


def _offsets(owners: np.ndarray, rows: int) -> pa.Array:
    """Where the values of each row begin among values sorted by row, and the end."""
    return pa.array(np.searchsorted(owners, np.arange(rows + 1)), pa.int32())


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 10, gram: int = 5) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``item_ids`` of every document.

    ``spans`` are the parts of the document, as numbers of its words (from 0,
    ``end`` not included), in which ``length`` words in a row are also in an
    item of the benchmark, or all words of a shorter item.  ``item_ids`` are the
    items they come from, as sorted strings.

    Words are runs of letters, digits and non-ASCII characters, lower-cased from
    A to Z.  A null or wordless text shares nothing.  Items without an id mark
    spans, but are not listed.  Repeated documents each have their row.
    """
    ids = benchmark.select("item_id", "text")
    schema = ids.select("item_id", F.lit(0).alias("words"), *(F.lit(0).cast("long").alias(c) for c in ("fingerprint", "run"))).schema
    known = materialize(ids.mapInArrow(partial(item_runs, length=length, gram=gram), schema).distinct())
    sizes = sorted(row[0] for row in known.select("words").distinct().collect())
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<begin:long,end:long>>").alias("spans"),
                         F.array().cast("array<long>").alias("runs")).schema
    marked = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(shared_runs, sizes=sizes, gram=gram, fingerprints=key_set(known.select("fingerprint")),
                runs=key_set(known.select("run"))), schema))
    # Documents with the same runs have the same items, which are gathered once.
    hit, clean = marked.filter(F.size("runs") > 0), marked.filter(F.size("runs") == 0)
    items = (hit.select("runs").distinct().select("runs", F.explode("runs").alias("run")).join(known, "run")
             .groupBy("runs").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    columns = ["doc_id", "n_words", "spans", "item_ids"]
    return hit.join(items, "runs").select(columns).union(
        clean.withColumn("item_ids", F.array().cast("array<string>")).select(columns))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the words of all documents that stand in the benchmark too, ten or more in a row."""
    found = find_leaks(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")
