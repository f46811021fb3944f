"""Removing passages that repeat, within a document or across documents.

A window is a run of consecutive words of one document.  Words in a window
that also starts anywhere else are removed.

Most windows occur once, so a count-min sketch comes first.  It need not count
all windows: a window's anchor is the run of ``ANCHOR_WORDS`` words in it with the
lowest hash, so a repeated window has a repeated anchor, and the windows around
one place share it.  Each task counts the places of its anchors, about one word
in 14, in two rows of counters, and the counters of all tasks are added up.  A
count can be too high, never too low, so every repeated window is among those
whose anchor is estimated at two or more.  Only those are then grouped exactly.
The sketch grows with the input up to ``MOST_CELL_BITS``; beyond it more windows
reach the exact step, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.batches import pack, pieces, unpack
from trafficlens.llm.hashing import mix, word_hashes
from trafficlens.llm.storage import mapped_array, new_file
from trafficlens.llm.text import words_of
from trafficlens.operators.materialize import materialize
from trafficlens.session import scratch_path
from trafficlens.tables import table_path

ANCHOR_WORDS = 8
SKETCH_ROWS = 2
LEAST_CELL_BITS, MOST_CELL_BITS = 16, 32
#: Counters of a sketch row are added up and stored in blocks of at most this many.
BLOCK_BITS = 23
#: Anchors that a task counts before it hands on its counters.
ANCHORS_AT_A_TIME = 4_000_000


def window_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window, and the place of its first word among ``words``.

    Longer and longer runs are joined from two shorter ones.  ``bounds`` tells
    where the words of each document begin, and the end.
    """
    hashes, size = words, 1
    while size < length:
        step = min(size, length - size)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]) if len(hashes) > step \
            else hashes[:0]
        size += step
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    starts = np.flatnonzero(left >= length)
    return hashes[starts], starts


def anchors(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run of words that begins at each word, and for each window the place of its anchor.

    Of equal runs in a window the first is the anchor, so equal windows have
    theirs at the same distance, whatever stands around them.
    """
    size = min(ANCHOR_WORDS, length)
    hashes, places = window_hashes(words, bounds, size)
    runs = np.zeros(len(words), np.uint64)
    runs[places] = hashes
    lowest, reach = np.arange(len(words)), 1
    while reach <= length - size:
        step = min(reach, length - size + 1 - reach)
        near, far = lowest[:-step], lowest[step:]
        lowest = np.where(runs[far] < runs[near], far, near)
        reach += step
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    return runs, lowest[np.flatnonzero(left >= length)]


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each anchor in a row of the sketch."""
    return (mix(hashes + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.uint32)


def count_anchors(batches: Iterable[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The touched counters of a task, by sketch row and block: those at 1 and those at 2 or more."""
    block_bits = min(bits, BLOCK_BITS)

    def counters(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(SKETCH_ROWS):
            found = np.sort(cells(hashes, row, bits))
            repeated = np.unique(found[1:][found[1:] == found[:-1]])
            found = found[np.append(True, found[1:] != found[:-1])]
            edges = np.arange(0, (1 << bits) + 1, 1 << block_bits)
            cuts, repeated_cuts = np.searchsorted(found, edges), np.searchsorted(repeated, edges)
            for block, low in enumerate(edges[:-1].astype(np.uint32)):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row * (len(edges) - 1) + block], pa.int32()),
                    "touched": [pack(found[cuts[block]:cuts[block + 1]] - low)],
                    "repeated": [pack(repeated[repeated_cuts[block]:repeated_cuts[block + 1]] - low)]})

    waiting, count = [], 0
    for batch in pieces(batches):
        runs, places = anchors(*word_hashes(batch["text"]), length)
        waiting.append(runs[np.unique(places)])
        count += len(waiting[-1])
        if count >= ANCHORS_AT_A_TIME:
            yield from counters(np.concatenate(waiting))
            waiting, count = [], 0
    if count:
        yield from counters(np.concatenate(waiting))


def add_up(batches: Iterable[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    """Add the counters of all tasks; store one bit per counter, set if it reached 2."""
    size = 1 << min(bits, BLOCK_BITS)
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for counted in batch.to_pylist():
            once, again = sums.setdefault(counted["part"], (np.zeros(size, bool), np.zeros(size, bool)))
            touched = unpack(counted["touched"], "u4")
            again[touched[once[touched]]] = True
            again[unpack(counted["repeated"], "u4")] = True
            once[touched] = True
    for part, (_, again) in sums.items():
        with new_file(folder, f"part-{part}") as out:
            out.write(np.packbits(again).tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32())})


class Sketch:
    """The stored counters, of which a task maps the blocks that it needs."""

    def __init__(self, folder: str, bits: int) -> None:
        self.folder, self.bits = folder, bits
        self.blocks: dict[int, np.ndarray] = {}

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the anchors are estimated at two or more."""
        found = np.ones(len(hashes), bool)
        for row in range(SKETCH_ROWS):
            cell = cells(hashes, row, self.bits)
            part = (cell >> min(self.bits, BLOCK_BITS)).astype(np.int64) + (row << max(0, self.bits - BLOCK_BITS))
            within = cell & ((1 << min(self.bits, BLOCK_BITS)) - 1)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            for low, high in zip(cuts, cuts[1:], strict=False):
                own, number = order[low:high], int(part[order[low]])
                if number not in self.blocks:
                    self.blocks[number] = mapped_array(self.folder, f"part-{number}", "u1")
                at = within[own]
                found[own] &= (self.blocks[number][at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return found


def likely_repeated(batches: Iterable[pa.RecordBatch], length: int, bits: int, folder: str) -> Iterator[pa.RecordBatch]:
    """The windows whose anchor the sketch estimates at two or more: two hashes, document and first word."""
    sketch = Sketch(folder, bits)
    for batch in pieces(batches):
        words, bounds = word_hashes(batch["text"])
        runs, places = anchors(words, bounds, length)
        distinct, own = np.unique(places, return_inverse=True)
        kept = sketch.repeated(runs[distinct])[own]
        hashes, starts = window_hashes(words, bounds, length)
        hashes, starts = hashes[kept], starts[kept]
        checks = (window_hashes(mix(words), bounds, length)[0][kept] >> np.uint64(32)).astype(np.uint32)
        docs = np.searchsorted(bounds, starts, "right") - 1
        yield pa.RecordBatch.from_pydict({
            "window": pa.array(hashes.view(np.int64)), "check": pa.array(checks.view(np.int32)),
            "doc_id": batch["doc_id"].take(pa.array(docs)), "start": pa.array((starts - bounds[docs]).astype(np.int32))})


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``starts``: where the document's windows begin that occur elsewhere too.

    Windows are the same if two hashes of them are, of 64 and 32 bits.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    words = texts.agg(F.sum(F.octet_length("text") / 6)).first()[0] or 0
    counted = 2 * words / max(2, length - ANCHOR_WORDS + 2)
    bits = min(MOST_CELL_BITS, max(LEAST_CELL_BITS, int(4 * counted).bit_length()))
    parts = SKETCH_ROWS << max(0, bits - BLOCK_BITS)
    folder = scratch_path(spark, "window-sketch")
    counters = texts.mapInArrow(partial(count_anchors, length=length, bits=bits),
                               "part int, touched binary, repeated binary")
    stored = (counters.repartitionById(parts, "part")
              .mapInArrow(partial(add_up, folder=folder, bits=bits), "part int").count())
    if not stored:
        return texts.select("doc_id", F.array(F.lit(0)).alias("starts")).filter("false")
    same = ["window", "check"]
    # Finding these windows again for the join takes less than storing them would.
    columns = texts.select(F.lit(0).cast("long").alias("window"), F.lit(0).alias("check"), "doc_id", F.lit(0).alias("start"))
    likely = texts.mapInArrow(partial(likely_repeated, length=length, bits=bits, folder=folder), columns.schema)
    # Stored before the join, so that a very common passage can be split over tasks there.
    repeated = materialize(likely.groupBy(*same).agg(F.count("*").alias("times")).filter("times > 1").select(*same))
    return likely.join(repeated, same).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends."""
    data = np.frombuffer(text, np.uint8)
    is_word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    return edges[::2], edges[1::2]


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """A text without the marked words and what stands between them; all else stays as it is."""
    begins, ends = word_spans(text)
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    cuts = zip([0, *ends[edges[1::2] - 1]], [*begins[edges[::2]], len(text)], strict=True)
    return b"".join(text[low:high] for low, high in cuts)


def without_windows(text: Column, starts: Column, length: int) -> Column:
    """A text without the windows that begin at ``starts``: n_words, n_removed, kept_text."""
    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, all_starts: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for text, starts in zip(texts, all_starts, strict=True):
            text = text.as_py()
            data = (text or "").encode()
            sizes.append(len(data.split()))
            removed.append(0)
            if len(starts.values):
                edges = np.zeros(sizes[-1] + 1, np.int64)
                at = np.unique(starts.values.to_numpy())
                edges[at] += 1
                edges[at + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                removed[-1] = int(gone.sum())
                text = without_words(data, gone).decode()
            kept.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept_text"])

    # Spark may compute a deterministic function once per use of its result.
    return cut.asNondeterministic()(text, F.coalesce(starts, F.array().cast("array<int>")))


def document_key(docs: DataFrame) -> Column:
    """``doc_id``, with a hash of the text beside it if any rows share an id or have none."""
    shared = docs.groupBy("doc_id").count().filter("count > 1")
    return docs["doc_id"] if shared.isEmpty() else F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def cut_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with column ``cut``: n_words, n_removed and kept_text, the text without its repeated passages.

    A passage goes from its first word to its last; the white space around it
    and all other text stay as they are.  Exact copies of a text of at least
    ``length`` words lose all of them, as each copy repeats the others.  Null,
    blank and shorter texts keep what they have.  Every row is a document of its
    own, also if it has no id or shares one.
    """
    key = document_key(docs)
    repeated = repeated_windows(docs.select(key.alias("doc_id"), "text"), length)
    marked = docs.join(repeated, key.eqNullSafe(repeated["doc_id"]), "left")
    return marked.select(*(docs[c] for c in docs.columns if c != "cut"),
                         without_windows(docs["text"], repeated["starts"], length).alias("cut"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere among all documents.

    ``kept_sha256`` is the digest of the kept words joined by single spaces, so
    it does not depend on white space.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "cut.n_words", "cut.n_removed",
                                    F.sha2(F.array_join(words_of(F.col("cut.kept_text")), " "), 256).alias("kept_sha256"))
