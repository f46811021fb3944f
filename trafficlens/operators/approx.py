"""Distinct counts estimated in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**14 buckets: a relative standard error under 1%, and next to none for small groups.
LOG_BUCKETS = 14


def distinct_estimate(df: DataFrame, keys: list[str], col: str, out_col: str, extra_aggs: tuple = ()) -> DataFrame:
    """Per group of ``keys``: an estimate of distinct ``col`` values (a double), after ``extra_aggs``.

    Partial sketches merge, so a group of any size sends one sketch per task.
    """
    # The sketch skips empty strings, which are values like any other here, so it gets hashes.
    sketch = F.hll_sketch_agg(F.when(F.col(col).isNotNull(), F.xxhash64(col)), LOG_BUCKETS)
    return df.groupBy(*keys).agg(*extra_aggs, F.hll_sketch_estimate(sketch).cast("double").alias(out_col))
