"""Stored tables that are asked for one key at a time.

Rows are dealt to buckets by a hash of their key, one folder and one file per
bucket, ordered by key within it.  Looking up a key lists and opens its own
bucket only, and skips that file's row groups without the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LookupTable:
    """A table at ``path`` with string columns ``key``.

    ``buckets`` stays the same for the life of the table: choose it so that a
    bucket takes about a gigabyte, for example 20,000 for 20 TB.  A key's rows
    are together, so no key should have more than fit into one file.
    """

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    buckets: int = 64

    def _bucket(self, *key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def store(self, rows: DataFrame) -> None:
        """Write all rows to a new folder."""
        in_order = [*self.key, *(c for c in self.schema.names if c not in self.key)]
        (rows.select(*self.schema.names, self._bucket(*map(F.col, self.key)).alias("bucket"))
         .repartitionById(self.buckets, "bucket").sortWithinPartitions("bucket", *in_order)
         .write.partitionBy("bucket").parquet(self.path))

    def read(self, spark: SparkSession, *values: str) -> DataFrame:
        """The rows with these values of the key columns, none if there is no such key; all rows without values."""
        stored = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        rows = spark.read.schema(stored).parquet(self.path)
        if values:
            rows = rows.where(F.col("bucket") == self._bucket(*map(F.lit, values)))
            for name, value in zip(self.key, values, strict=True):
                rows = rows.where(F.col(name) == F.lit(value))
        return rows.select(*self.schema.names)
