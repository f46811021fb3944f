"""Large sets of 64-bit keys that tasks can search.

The keys are stored as sorted arrays in the shared folder, one file for each
range of keys.  A task maps the ranges that it needs into memory, so neither
the driver nor a broadcast ever holds the set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import mapped_array, new_file
from trafficlens.session import scratch_path

#: Keys of one file, about.
KEYS_PER_FILE = 1 << 23


@lru_cache(maxsize=64)
def _stored(folder: str, part: int) -> np.ndarray:
    """A range's keys, which a worker keeps from task to task."""
    try:
        return mapped_array(folder, f"keys-{part}", "u8")
    except FileNotFoundError:                            # no key fell into this range
        return np.zeros(0, "u8")


def _parts(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


@dataclass(frozen=True)
class KeySet:
    """A stored set; the first ``bits`` of a key name its file."""

    folder: str
    bits: int

    def having(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are in the set."""
        found, parts = np.zeros(len(keys), bool), _parts(keys, self.bits)
        for part in np.unique(parts).tolist():
            own, stored = parts == part, _stored(self.folder, part)
            if len(stored):
                found[own] = stored[np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)] == keys[own]
        return found


def _store(batches: Iterable[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    arrived = [batch["key"].to_numpy().view(np.uint64) for batch in batches]
    keys = np.sort(np.concatenate(arrived)) if arrived else np.zeros(0, np.uint64)
    parts = _parts(keys, bits)
    for part in np.unique(parts).tolist():
        with new_file(folder, f"keys-{part}") as out:
            out.write(keys[parts == part].tobytes())
    yield pa.RecordBatch.from_pydict({"stored": pa.array([len(keys)], pa.int64())})


def key_set(keys: DataFrame) -> KeySet:
    """Store the distinct values of the only column, a long without nulls."""
    keys = keys.toDF("key").distinct()
    bits = (keys.count() // KEYS_PER_FILE).bit_length()
    folder = scratch_path(keys.sparkSession, "key-set")
    part = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    keys.repartitionById(1 << bits, part).mapInArrow(partial(_store, folder=folder, bits=bits), "stored long").count()
    return KeySet(folder, bits)
