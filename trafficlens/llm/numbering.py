"""Numbering the rows of large groups without ordering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def numbered_within(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, the same for the same rows.

    Rows of a group fall into buckets by hash of the unique ``key``.  A row's
    number is the count of rows in the buckets before its own, plus its place
    in the bucket.  ``rows`` is read three times, so it should be stored.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)) - 1
    return (dealt.withColumn("_place", place).join(offsets, [group, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_place")).drop("_bucket", "_offset", "_place"))
