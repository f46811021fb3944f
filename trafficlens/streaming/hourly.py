"""Keeping the hourly rollup (and its leaderboard) current as snapshot lines land.

The source is a folder where chunks of snapshot lines (``file_name,
file_modified, line_no, value``) land over time as Parquet files.  The stream:

* stores each batch's accepted lines, partitioned by day and batch id with
  dynamic partition overwrite -- replaying a batch after a failure rewrites
  exactly its own lines;
* rebuilds only the days the batch touched, from the distinct lines stored for
  them (only those days' folders are opened), and overwrites those day
  partitions of the hourly table -- a chunk delivered twice counts once, and a
  line counts however late it lands;
* optionally re-ranks the hours of the touched days into a stored top-200
  leaderboard.

Progress is recorded in the checkpoint folder, so a stopped query resumes
where it stopped.  The stored tables are partitioned by ``year/month/day``
(an hour partition per file would multiply small files and commit work
24-fold); readers use declared schemas, so ``01`` stays ``01``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.periods import DAY, HOUR, PERIOD_COLUMNS
from trafficlens.operators.ranking import top_ranks
from trafficlens.operators.rollups import rollup
from trafficlens.plans.ingest import overwrite_partitions
from trafficlens.sources.lines import accepted_lines, distinct_lines
from trafficlens.tables import PAGECOUNT_LINES

LEADERBOARD_DEPTH = 200

_PERIOD_FIELDS = [T.StructField(p, T.StringType()) for p in PERIOD_COLUMNS]
HOURLY_SCHEMA = T.StructType([
    T.StructField("pagename", T.StringType()), T.StructField("projectcode", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("pageviews", T.LongType()), *_PERIOD_FIELDS])
LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                            *HOURLY_SCHEMA.fields])
LEADERBOARD_SCHEMA = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("hour_rank", T.IntegerType())])

ROLLUP_COLUMNS = ["pagename", "projectcode", *PERIOD_COLUMNS, "bytes", "pageviews"]


@dataclass(frozen=True)
class HourlyStore:
    """Folders of one incrementally maintained hourly rollup."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly"

    @property
    def leaderboard(self) -> str:
        return f"{self.root}/leaderboard"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    overwrite_partitions(df, path, partition_cols)


DAY_PARTITIONS = list(DAY.period_cols)


def read_hourly(spark: SparkSession, store: HourlyStore) -> DataFrame:
    """The stored hourly rollup in rollup column order."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(store.hourly).select(*ROLLUP_COLUMNS)


def read_leaderboard(spark: SparkSession, store: HourlyStore) -> DataFrame:
    """The stored hourly top-200 leaderboard."""
    board = spark.read.schema(LEADERBOARD_SCHEMA).parquet(store.leaderboard)
    return board.select(*ROLLUP_COLUMNS, "hour_rank")


def _day_paths(root: str, days: list[tuple]) -> list[str]:
    return [f"{root}/year={y}/month={m}/day={d}" for y, m, d in days]


def _read_days(spark: SparkSession, root: str, schema: T.StructType, days: list[tuple]) -> DataFrame:
    """Only the folders of ``days`` under ``root``: listing does not grow with the table."""
    return spark.read.schema(schema).option("basePath", root).parquet(*_day_paths(root, days))


def apply_batch(batch: DataFrame, batch_id: int, store: HourlyStore, leaderboard: bool) -> None:
    """Store one micro-batch of lines and rebuild the days that it touches.

    The batch is persisted while it is written and its days are listed; every
    later read opens only the touched days' folders, so the work per batch
    follows the batch and those days, not the stream's age.
    """
    spark = batch.sparkSession
    lines = accepted_lines(batch.select("file_name", "line_no", "value"), on_malformed="drop",
                           keep=("file_name", "line_no"))
    lines = lines.withColumn("batch", F.lit(batch_id).cast("long")).persist()
    try:
        # One row per touched calendar day: bounded by the span, not the data.
        touched = [tuple(r) for r in lines.select(*DAY_PARTITIONS).distinct().collect()]
        if not touched:
            return
        _overwrite_partitions(lines, store.lines, [*DAY_PARTITIONS, "batch"])
    finally:
        lines.unpersist()
    stored_lines = distinct_lines(_read_days(spark, store.lines, LINE_SCHEMA, touched).drop("batch"))
    hours = rollup(stored_lines, HOUR).select(*ROLLUP_COLUMNS)
    _overwrite_partitions(hours, store.hourly, DAY_PARTITIONS)
    if leaderboard:
        stored = _read_days(spark, store.hourly, HOURLY_SCHEMA, touched).select(*ROLLUP_COLUMNS)
        _overwrite_partitions(top_ranks(stored, HOUR, LEADERBOARD_DEPTH), store.leaderboard,
                              DAY_PARTITIONS)


def start_hourly_stream(spark: SparkSession, landing: str, store: HourlyStore, leaderboard: bool = False,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream from ``landing`` into ``store``.

    ``landing`` is a folder or glob of Parquet chunks with the snapshot-line
    schema.  With ``available_now`` the query processes what has landed and
    stops; otherwise it keeps polling.
    """
    source = (spark.readStream.schema(PAGECOUNT_LINES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (source.writeStream.option("checkpointLocation", store.checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store, leaderboard)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
