"""Following reading sessions in the request stream.

Each micro-batch's requests are stored by day and batch id, so a replayed batch
rewrites rather than adds.  The batch then sums up the days it touched again, one
row per client and half hour, over the distinct records stored of them.  However
late a request arrives, it changes its own half hour, and with it the session:
it may start, lengthen or join sessions that were already reported as ended.

Sessions are put together from the half hours when they are read, at any time
while the stream runs.  Progress is recorded in the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.sessions import SESSION_IDLE, same_half_hour, session_starts
from trafficlens.plans.ingest import overwrite_partitions
from trafficlens.sources.access_log import distinct_requests, half_hour_start
from trafficlens.sources.snapshots import folder_exists
from trafficlens.tables import ACCESS_LOG

REQUEST_SCHEMA = T.StructType([*ACCESS_LOG.fields, T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())])
HALF_HOUR_SCHEMA = T.StructType([
    T.StructField("client_ip", T.StringType()), T.StructField("half_hour", T.TimestampNTZType()),
    T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType()),
    T.StructField("requests", T.LongType()), T.StructField("late_requests", T.LongType()),
    T.StructField("date", T.DateType())])


@dataclass(frozen=True)
class SessionStore:
    root: str

    @property
    def requests(self) -> str:
        return f"{self.root}/requests"

    @property
    def half_hours(self) -> str:
        return f"{self.root}/half-hours"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def apply_batch(batch: DataFrame, batch_id: int, store: SessionStore) -> None:
    """Store the requests of one micro-batch and sum up the days they touch again."""
    spark = batch.sparkSession
    requests = batch.withColumns({"date": F.col("ts").cast("date"), "batch": F.lit(batch_id).cast("long")})
    # One row per calendar day.
    dates = [row[0] for row in requests.select("date").distinct().collect()]
    if not dates:
        return
    overwrite_partitions(requests, store.requests, ["date", "batch"])
    stored = spark.read.schema(REQUEST_SCHEMA).parquet(store.requests).where(F.col("date").isin(dates))
    is_late = F.col("received_at") >= F.col("ts") + F.expr(SESSION_IDLE)
    half_hours = distinct_requests(stored.drop("date", "batch")).groupBy(
        "client_ip", half_hour_start(F.col("ts")).alias("half_hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(is_late).alias("late_requests"))
    overwrite_partitions(half_hours.withColumn("date", F.col("half_hour").cast("date")), store.half_hours, ["date"])


def start_session_stream(spark: SparkSession, landing: str, store: SessionStore,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) following sessions in Parquet chunks of the request log in ``landing``."""
    source = (spark.readStream.schema(ACCESS_LOG)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (source.writeStream.option("checkpointLocation", store.checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sessions(spark: SparkSession, store: SessionStore) -> DataFrame:
    """All sessions as far as the stream has come.

    A session is ``open`` if its last request is less than 30 minutes older than
    the latest of all, else ``ended``.  ``late_requests`` arrived 30 minutes or
    more after they were made.
    """
    halves = (spark.read.schema(HALF_HOUR_SCHEMA).parquet(store.half_hours) if folder_exists(store.half_hours)
              else spark.createDataFrame([], HALF_HOUR_SCHEMA))
    now = halves.agg(F.max("last").alias("now"))
    sessions = halves.join(session_starts(halves), same_half_hour()).groupBy("client_ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests"))
    is_open = F.col("session_end") + F.expr(SESSION_IDLE) > F.col("now")
    return sessions.join(F.broadcast(now)).select(
        "client_ip", "session_start", "session_end", "requests", "late_requests",
        F.when(is_open, "open").otherwise("ended").alias("state"))
