"""Counting article requests per page and hour from the request stream.

A request counts when it is an article view and it arrived before its hour's
end plus two hours of allowed lateness (``received_at < hour_start + 3 hours``);
later ones are counted separately as left out for lateness.

Each micro-batch's article views are stored by day and batch id, so a replayed
batch rewrites rather than adds.  The batch then counts the days it touched
again, over the distinct records stored of them, so exact repeats (relay retries)
count once however far apart they arrive.  Reading the counts opens no requests.
Progress is recorded in the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.plans.ingest import overwrite_partitions
from trafficlens.sources.access_log import ARTICLE_URL, distinct_requests, hourly_page_counts, page_requests
from trafficlens.sources.snapshots import folder_exists
from trafficlens.tables import ACCESS_LOG

#: Allowed lateness after the end of a request's hour.
ALLOWED_LATENESS_HOURS = 2
VIEW_SCHEMA = T.StructType([*ACCESS_LOG.fields, T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())])
COUNT_SCHEMA = T.StructType([
    T.StructField("projectcode", T.StringType()), T.StructField("pagename", T.StringType()),
    T.StructField("hour_start", T.TimestampNTZType()), T.StructField("on_time", T.BooleanType()),
    T.StructField("pageviews", T.LongType()), T.StructField("bytes", T.LongType()), T.StructField("date", T.DateType())])


@dataclass(frozen=True)
class AccessCountsStore:
    root: str

    @property
    def views(self) -> str:
        return f"{self.root}/views"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def apply_batch(batch: DataFrame, batch_id: int, store: AccessCountsStore) -> None:
    """Store the article views of one micro-batch and count the days they touch again."""
    spark = batch.sparkSession
    views = batch.where(F.col("url").rlike(ARTICLE_URL)).withColumns(
        {"date": F.col("ts").cast("date"), "batch": F.lit(batch_id).cast("long")})
    # One row per calendar day.
    dates = [row[0] for row in views.select("date").distinct().collect()]
    if not dates:
        return
    overwrite_partitions(views, store.views, ["date", "batch"])
    stored = spark.read.schema(VIEW_SCHEMA).parquet(store.views).where(F.col("date").isin(dates))
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {ALLOWED_LATENESS_HOURS + 1} HOURS")
    requests = page_requests(distinct_requests(stored.drop("date", "batch")))
    counts = hourly_page_counts(requests.withColumn("on_time", F.col("received_at") < deadline), "on_time")
    overwrite_partitions(counts.withColumn("date", F.col("hour_start").cast("date")), store.counts, ["date"])


def start_access_stream(spark: SparkSession, landing: str, store: AccessCountsStore,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) counting from Parquet chunks of the request log in ``landing``."""
    source = (spark.readStream.schema(ACCESS_LOG)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (source.writeStream.option("checkpointLocation", store.checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _counts(spark: SparkSession, store: AccessCountsStore, on_time: bool) -> DataFrame:
    """The stored counts of requests that arrived in time for their hour, or of those that did not."""
    stored = (spark.read.schema(COUNT_SCHEMA).parquet(store.counts) if folder_exists(store.counts)
              else spark.createDataFrame([], COUNT_SCHEMA))
    return stored.where(F.col("on_time") == F.lit(on_time)).select("projectcode", "pagename", "hour_start", "pageviews", "bytes")


def read_counts(spark: SparkSession, store: AccessCountsStore) -> DataFrame:
    """Requests and bytes per page and hour, over all batches."""
    return _counts(spark, store, True)


def late_records(spark: SparkSession, store: AccessCountsStore) -> int:
    """Article requests left out because they arrived after the allowed lateness."""
    return _counts(spark, store, False).agg(F.coalesce(F.sum("pageviews"), F.lit(0))).first()[0]
