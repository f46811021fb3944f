"""Scoring texts with a word bigram model, smoothed by interpolated modified Kneser-Ney.

A text is its words, lower-cased from A to Z, and one end token.  Tasks count
tokens and pairs of neighbours as arrays of 64-bit keys and hand them on in
cells: tokens by key, pairs by a grid of first and second word, so neither a
frequent word nor a frequent pair fills one task.  The model is a folder of
sorted arrays, which scoring tasks map into memory and search.

A pair's key holds 32 bits of the hash of each word.  The few words that share
them share their pair counts, each in proportion to its own count, so the
probabilities after any word still sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.batches import pack, pieces, total_by_key, unpack
from trafficlens.llm.hashing import mix, word_hashes
from trafficlens.llm.storage import mapped_array, new_file
from trafficlens.operators.materialize import materialize
from trafficlens.session import scratch_path
from trafficlens.tables import table_path

#: Keys of the end of a text, and of what stands before its first word.
END, BEGIN = mix(np.array([1, 2], np.uint64))
#: Tokens that a task counts before it hands on its counts.
TOKENS_AT_A_TIME = 4_000_000
#: Bytes of training text for each cell of the pair grid.
BYTES_PER_CELL = 16 << 20
HALF = np.uint64(32)
#: Arrays that a scoring task keeps mapped, well below the usual limits on open files; others are mapped again.
MOST_MAPPED = 4096


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens of a batch, an end after each text, and where each text's tokens begin (and the end)."""
    words, bounds = word_hashes(texts, lower=True)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pair_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it."""
    before = np.append(BEGIN, tokens[:-1])
    before[bounds[:-1]] = BEGIN
    return (before >> HALF << HALF) | (tokens >> HALF)


def cell_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each pair: a row by first word and a column by second word, ``bits`` bits each."""
    if not bits:
        return np.zeros(len(keys), np.int64)
    top = np.uint64(64 - bits)
    return (((keys >> top) << np.uint64(bits)) | ((keys << HALF) >> top)).astype(np.int64)


def count_grams(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (cells below 0) and pairs (cells from 0) in a task's texts."""
    def counted(tokens: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for keys, of_pairs in ((tokens, False), (pairs, True)):
            keys, counts = total_by_key(keys, np.ones(len(keys), np.uint32))
            cells = cell_of(keys, bits) if of_pairs else -1 - (cell_of(keys, bits) >> bits)
            order = np.argsort(cells, kind="stable")
            cuts = np.flatnonzero(np.diff(cells[order], prepend=-1 << 40))
            for low, high in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
                own = order[low:high]
                yield pa.RecordBatch.from_pydict({"cell": pa.array([cells[own[0]]], pa.int32()),
                                                  "keys": [pack(keys[own])], "counts": [counts[own].tobytes()]})

    waiting, size = [], 0
    for batch in pieces(batches):
        tokens, bounds = token_keys(batch["text"])
        waiting.append((tokens, pair_keys(tokens, bounds)))
        size += len(tokens)
        if size >= TOKENS_AT_A_TIME:
            yield from counted(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting, size = [], 0
    if waiting:
        yield from counted(*map(np.concatenate, zip(*waiting, strict=True)))


def add_counts(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Add up the counts of all tasks, store those of pairs, and return what the model needs to know per word.

    A task's own counts fit into 32 bits; the totals have 64.

    Rows by ``kind``: 0, a token and its count; 1, half a key and how many
    different words follow it once, twice and more often; 2, half a key and how
    many different words it follows; 3, how many pairs occur ``key`` times.
    """
    cells: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            cells.setdefault(row["cell"], []).append(row)
    for cell, rows in cells.items():
        keys, counts = total_by_key(np.concatenate([unpack(row["keys"], "u8") for row in rows]),
                                    np.concatenate([np.frombuffer(row["counts"], np.uint32) for row in rows], dtype=np.int64))
        rows.clear()
        if cell < 0:
            yield _rows(0, keys, counts)
            continue
        for name, values in (("keys", keys), ("counts", counts)):
            with new_file(folder, f"pairs-{cell}-{name}") as out:
                out.write(values.tobytes())
        first = keys >> HALF
        heads = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        yield _rows(1, first[heads], *(np.add.reduceat(held.astype(np.int64), heads)
                                       for held in (counts == 1, counts == 2, counts > 2)))
        yield _rows(2, *total_by_key(keys & np.uint64(0xFFFFFFFF), np.ones(len(keys), np.int64)))
        times = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        yield _rows(3, np.arange(1, 5, dtype=np.uint64), times)


def _rows(kind: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    values = [*values, *[np.zeros(len(keys), np.int64)] * (3 - len(values))]
    return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(keys), kind, np.int8)),
                                       "key": pa.array(keys.view(np.int64))}
                                      | {name: pa.array(v.astype(np.int64)) for name, v in zip("abc", values, strict=True)})


def discounts(times: dict[int, int]) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more, given how many things occur 1, 2, 3 and 4 times.

    Where a small corpus leaves one of them undefined or out of range, it is a half, one, or one and a half.
    """
    one, two, three, four = (times.get(k, 0) for k in range(1, 5))
    share = one / (one + 2 * two) if one else 0.0
    found = [k - (k + 1) * share * more / fewer if fewer else 0.0
             for k, fewer, more in ((1, one, two), (2, two, three), (3, three, four))]
    return tuple(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))


#: What is stored for each known token, and besides its key for each pair.  A token's ``share`` is its part of the
#: count of all tokens with the same half key: 1 for nearly all.
TOKEN_ARRAYS = {"keys": "u8", "counts": "i8", "left_over": "f4", "follows": "f4", "share": "f8"}
PAIR_ARRAYS = {"counts": "i8"}


@dataclass(frozen=True)
class Model:
    """A stored model.  ``new_word`` is the probability, as a follower, of a word never seen."""

    folder: str
    bits: int
    total: int
    distinct: int
    new_word: float
    discounts: tuple[float, float, float]


def store_tokens(batches: Iterable[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    """Store the known tokens as sorted arrays, one set of files for each range of keys."""
    parts = [batch for batch in batches if len(batch)]
    if parts:
        table = pa.Table.from_batches(parts)
        keys = table["keys"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        cells = cell_of(keys[order], bits) >> bits
        for cell in np.unique(cells).tolist():
            own = order[cells == cell]
            for name, dtype in TOKEN_ARRAYS.items():
                values = keys if name == "keys" else table[name].to_numpy()
                with new_file(folder, f"tokens-{cell}-{name}") as out:
                    out.write(values[own].astype(dtype).tobytes())
            yield pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32())})


def train(docs: DataFrame) -> Model:
    """Count the ``text`` of all documents into a model in the session's shared folder."""
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, ((size // BYTES_PER_CELL).bit_length() + 1) // 2)
    folder = scratch_path(docs.sparkSession, "language-model")
    counted = texts.mapInArrow(partial(count_grams, bits=bits), "cell int, keys binary, counts binary")
    place = F.when(F.col("cell") < 0, -1 - F.col("cell") + (1 << 2 * bits)).otherwise(F.col("cell"))
    facts = materialize(counted.repartitionById((1 << 2 * bits) + (1 << bits), place)
                        .mapInArrow(partial(add_counts, folder=folder), "kind byte, key long, a long, b long, c long"))

    tokens = facts.filter("kind = 0").select(F.col("key").alias("keys"), F.col("a").alias("counts"),
                                             F.shiftrightunsigned("key", 32).alias("half"))
    total, distinct = tokens.agg(F.coalesce(F.sum("counts"), F.lit(0)), F.count("*")).first()
    pair_times = dict(facts.filter("kind = 3").groupBy("key").agg(F.sum("a")).collect())
    halves = materialize(facts.filter("kind in (1, 2)").groupBy(F.col("key").alias("half")).agg(
        *(F.sum(F.when(F.col("kind") == 1, F.col(c))).alias(c) for c in "abc"),
        F.sum(F.when(F.col("kind") == 2, F.col("a"))).alias("preceded")))
    pairs = halves.agg(F.coalesce(F.sum("preceded"), F.lit(0))).first()[0]
    follower_times = dict(halves.filter("preceded < 5").groupBy("preceded").count().collect())
    more_than_two = halves.filter("preceded > 2").count()

    taken = discounts(pair_times)
    follower_taken = discounts(follower_times)
    spread = sum(d * n for d, n in zip(follower_taken, (*(follower_times.get(k, 0) for k in (1, 2)), more_than_two),
                                       strict=True)) / max(pairs, 1)
    new_word = spread / (distinct + 1) if pairs else 1.0

    def less(count: Column, off: tuple[float, float, float]) -> Column:
        return count - F.when(count == 1, off[0]).when(count == 2, off[1]).otherwise(off[2])

    of_half = F.sum("counts").over(Window.partitionBy("half"))
    known = tokens.join(halves, "half", "left").withColumn("of_half", of_half).select(
        "keys", "counts",
        ((F.coalesce("a", F.lit(0)) * taken[0] + F.coalesce("b", F.lit(0)) * taken[1]
          + F.coalesce("c", F.lit(0)) * taken[2]) / F.col("of_half")).alias("left_over"),
        (F.coalesce(less(F.col("preceded"), follower_taken), F.lit(0.0)) / max(pairs, 1)
         * F.col("counts") / F.col("of_half") + new_word).alias("follows"), (F.col("counts") / F.col("of_half")).alias("share"))
    begins = facts.filter((F.col("kind") == 1) & (F.col("key") == int(BEGIN >> HALF)))
    at_start = begins.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in "abc")).first()
    texts_seen = tokens.filter(F.col("keys") == int(END.view(np.int64))).agg(F.max("counts")).first()[0]
    if texts_seen:
        start = sum(n * d for n, d in zip(at_start, taken, strict=True)) / texts_seen
        known = known.union(docs.sparkSession.createDataFrame(
            [(int(BEGIN.view(np.int64)), texts_seen, start, 0.0, 1.0)], known.schema))
    cell = F.shiftrightunsigned("keys", 64 - bits).cast("int") if bits else F.lit(0)
    known.repartitionById(1 << bits, cell).mapInArrow(partial(store_tokens, folder=folder, bits=bits), "cell int").count()
    return Model(folder, bits, total, distinct, new_word, taken)


class Lookup:
    """The arrays of a stored model, mapped when a key first needs them."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.arrays: dict[str, np.ndarray] = {}

    def _array(self, name: str, dtype: str) -> np.ndarray:
        if name not in self.arrays:
            if len(self.arrays) >= MOST_MAPPED:
                del self.arrays[next(iter(self.arrays))]
            try:
                self.arrays[name] = mapped_array(self.model.folder, name, dtype)
            except FileNotFoundError:                   # no key of the training texts fell into this cell
                self.arrays[name] = np.zeros(0, dtype)
        return self.arrays[name]

    def find(self, keys: np.ndarray, what: str, wanted: dict[str, str]) -> list[np.ndarray]:
        """The stored values of each key; 0 for unknown keys."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        cells = cell_of(distinct, self.model.bits)
        if what == "tokens":
            cells >>= self.model.bits
        order = np.argsort(cells, kind="stable")
        values = [np.zeros(len(distinct), dtype) for dtype in wanted.values()]
        cuts = np.flatnonzero(np.diff(cells[order], prepend=-1))
        for low, high in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
            own = order[low:high]
            cell = cells[own[0]]
            stored = self._array(f"{what}-{cell}-keys", "u8")
            if len(stored):
                at = np.minimum(np.searchsorted(stored, distinct[own]), len(stored) - 1)
                known = stored[at] == distinct[own]
                for found, (name, dtype) in zip(values, wanted.items(), strict=True):
                    found[own[known]] = self._array(f"{what}-{cell}-{name}", dtype)[at[known]]
        return [found[inverse] for found in values]


def score_batches(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Per document: tokens, known tokens, log10 probability by counts alone, and by the model."""
    lookup = Lookup(model)
    off = np.array([0.0, *model.discounts])
    for batch in pieces(batches):
        tokens, bounds = token_keys(batch["text"])
        before = np.append(BEGIN, tokens[:-1])
        before[bounds[:-1]] = BEGIN
        size = len(tokens)
        counts, left_over, follows, share = lookup.find(
            np.append(tokens, np.full(len(batch), BEGIN)), "tokens",
            {k: TOKEN_ARRAYS[k] for k in ("counts", "left_over", "follows", "share")})
        last = np.arange(-1, size - 1)
        last[bounds[:-1]] = size                          # the values of BEGIN stand behind those of the tokens
        counts_before = np.maximum(counts[last], 1) / np.where(counts[last] > 0, share[last], 1)
        unseen_before = counts[last] == 0
        pairs, = lookup.find((before >> HALF << HALF) | (tokens >> HALF), "pairs", PAIR_ARRAYS)
        seen = np.maximum(pairs - off[np.minimum(pairs, 3)], 0) / counts_before * share[:size]
        rest = np.where(unseen_before, 1.0, left_over[last])
        follower = np.where(counts[:size] > 0, follows[:size], model.new_word)
        heads = bounds[:-1]
        base = np.log10((counts[:size] + 1.0) / (model.total + model.distinct + 1.0))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(np.add.reduceat((counts[:size] > 0).astype(np.int64), heads)),
            "base_score": pa.array(np.add.reduceat(base, heads)),
            "score": pa.array(np.add.reduceat(np.log10(np.where(unseen_before, 0, seen) + rest * follower), heads))})


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each document.

    Scores are log10 probabilities of the whole text with its end, so they are
    finite for null and empty texts and for words never seen.  ``base_score``
    is by token counts alone, each plus one.
    """
    schema = docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")),
                         *(F.lit(0.0).alias(c) for c in ("base_score", "score"))).schema
    scored = docs.select("doc_id", "text").mapInArrow(partial(score_batches, model=model), schema)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def is_held_out(doc_id: Column) -> Column:
    """True for one document in seven; the model does not learn from them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of those that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train(docs.filter(~is_held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
