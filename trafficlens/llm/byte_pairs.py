"""Byte-level BPE: texts to token ids and back.

A text is split by pattern into pieces.  Each distinct piece starts as single
bytes, and the neighbouring pair with the lowest rank is merged until no pair
has a rank.  Ids are ranks, and decoding joins the byte strings that they name.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.tables import table_path

#: How texts split into pieces for the rank files of public tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces whose ids a task remembers at a time.
REMEMBERED = 400_000
#: Longer pieces are merged through a heap, so their time does not grow with the square of their length.
LONG_PIECE = 256

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """The ranks of a vocabulary file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_short(piece: bytes, ranks: Ranks) -> tuple[int, ...]:
    """The ids of a piece: its bytes, with the lowest-ranked pair (the first of equals) merged again and again."""
    none = len(ranks) + 1
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return tuple(ranks[part] for part in parts)


def merge_long(piece: bytes, ranks: Ranks) -> tuple[int, ...]:
    """The same ids, in time that hardly exceeds the length of the piece.

    A part is known by where it begins; the end of a part that was merged away is 0.
    """
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))

    def pair(begin: int) -> tuple[int, int, int] | None:
        middle = ends[begin]
        if middle < size and (rank := ranks.get(piece[begin:ends[middle]])) is not None:
            return rank, begin, ends[middle]
        return None

    waiting = [found for begin in range(size - 1) if (found := pair(begin))]
    heapify(waiting)
    while waiting:
        _, begin, end = heappop(waiting)
        middle = ends[begin]
        if not middle or middle >= size or ends[middle] != end:
            continue                                     # one of the two parts has changed since
        ends[begin], ends[middle] = end, 0
        if end < size:
            before[end] = begin
        for changed in (begin, before[begin]):
            if changed >= 0 and (found := pair(changed)):
                heappush(waiting, found)
    return tuple(ranks[piece[begin:end]] for begin, end in enumerate(ends) if end)


class PieceIds(dict):
    """Ids by piece, merged when a piece is first seen and remembered up to a bound."""

    def __init__(self, ranks: Ranks) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            ids = (self.ranks[data],)
        elif len(data) > LONG_PIECE:
            return merge_long(data, self.ranks)
        else:
            ids = merge_short(data, self.ranks)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


def encode(text: Column, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text, an array of int; empty for a null text."""
    @F.arrow_udf("array<int>")
    def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex
        split, ids = regex.compile(pattern).findall, PieceIds(ranks)
        for texts in columns:
            found = [np.zeros(0, np.int32)]
            for text in texts:
                found.append(np.fromiter(chain.from_iterable(map(ids.__getitem__, split(text.as_py()))), np.int32))
            offsets = np.cumsum([len(ids) for ids in found], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    # Spark may compute a deterministic function once per use of its result.
    return ids_of.asNondeterministic()(F.coalesce(text, F.lit("")))


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the offset at which each list begins (and the end)."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def decode(ids: Column, ranks: Ranks) -> Column:
    """The bytes that token ids stand for, their pieces joined; empty for null."""
    @F.arrow_udf("binary")
    def bytes_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        joined, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array(list(map(len, pieces)))
        starts = np.cumsum(sizes) - sizes
        for lists in columns:
            tokens, offsets = flat(lists)
            texts = [np.zeros(0, np.uint8)]
            for some in np.array_split(tokens, len(tokens) // 500_000 + 1):
                ends = np.cumsum(sizes[some])
                places = np.arange(ends[-1] if len(ends) else 0)
                texts.append(joined[places + np.repeat(starts[some] - ends + sizes[some], sizes[some])])
            yield binaries(np.concatenate(texts), np.append(0, np.cumsum(sizes[tokens]))[offsets])

    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def little_endian(ids: Column) -> Column:
    """Token ids as unsigned 32-bit integers, lowest byte first."""
    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        tokens, offsets = flat(lists)
        return binaries(tokens.astype("<u4").view(np.uint8), 4 * offsets.astype(np.int64))

    return packed(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``docs`` with the ids of each text in column ``ids``."""
    return docs.withColumn("ids", encode(F.col("text"), ranks))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_documents(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
