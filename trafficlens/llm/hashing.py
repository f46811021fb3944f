"""Word hashes computed for whole Arrow batches of texts at a time.

A word's hash is the sum over its bytes of (byte + 1) times a random 64-bit
factor for the byte's position, modulo 2**64, then mixed.  Two given words
collide with a probability under 2**-56.  The factors depend on the position
alone, so every task of every job computes the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose working arrays are in memory at a time.
SLICE_BYTES = 1 << 20
#: For each byte, whether it is part of a word: all but white space, or only ASCII letters, digits and other scripts.
PRINTED = ~np.isin(np.arange(256), [32, *range(9, 14)])
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset at which each text begins (and the end).

    Null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slices(data: np.ndarray, spaces: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about SLICE_BYTES that end at a space or at the end."""
    begin = 0
    while begin < len(data):
        end = begin + SLICE_BYTES
        if end < len(data):
            found = np.searchsorted(spaces, end)
            end = int(spaces[found]) if found < len(spaces) else len(data)
        end = min(end, len(data))
        yield begin, end
        begin = end


def word_hashes(column: pa.Array, lower: bool = False, letters: np.ndarray = PRINTED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a batch, and where each text's words begin in them (and the end).

    ``lower`` lower-cases A to Z first.  A word is a run of ``letters``.
    """
    data, offsets = text_bytes(column)
    is_space = ~letters[data]
    starts = ~is_space
    starts[1:] &= is_space[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = ~is_space[heads]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    begins = np.flatnonzero(starts)
    hashes = np.empty(len(begins), np.uint64)
    for low, high in _slices(data, np.flatnonzero(is_space)):
        first, last = np.searchsorted(begins, (low, high))
        if first == last:
            continue
        own = begins[first:last]
        place = np.arange(own[0], high) - np.repeat(own, np.diff(np.append(own, high)))
        factors = mix(np.arange(1, int(place.max()) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        values = (data[own[0]:high].astype(np.uint64) + np.uint64(1)) * factors[place]
        values[is_space[own[0]:high]] = 0
        hashes[first:last] = mix(np.add.reduceat(values, own - own[0]))
    return hashes, np.searchsorted(begins, offsets)
