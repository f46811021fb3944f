"""Storing an intermediate table once when several branches read it.

Spark re-runs a DataFrame's whole lineage for every branch that reads it
unless the branches happen to share an identical shuffle.  Rollups feed
several consumers (rank values, floors, rows, coarser grains), so jobs store
them once as Parquet in the session's shared checkpoint folder
(``spark.checkpoint.dir``), where they survive lost executors and cut the
lineage.  A branch that needs two columns reads two columns, and the planner
sees true sizes.

On a cluster without a checkpoint folder the table is persisted in memory and
on disk instead (recomputed from lineage if an executor holding it is lost).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from trafficlens.session import checkpoint_root, is_local, scratch_path


def has_shared_checkpoint_dir(df: DataFrame) -> bool:
    spark = df.sparkSession
    return bool(spark.sparkContext.getCheckpointDir()
                or spark.conf.get("spark.checkpoint.dir", None))


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute ``df`` once for several consumers; see the module docstring.

    Spark reads and writes thousands of rows of a file at a time.  Rows of
    several MB therefore need ``rows_per_file``, which bounds what a task holds.
    """
    spark = df.sparkSession
    if not has_shared_checkpoint_dir(df) and not is_local(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_root(spark)
    path = scratch_path(spark, "stored")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
