"""Request-log jobs: de-duplication, hourly page counts, heavy clients, sessions, click paths.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.periods import HOUR
from trafficlens.operators.approx import distinct_estimate
from trafficlens.operators.materialize import materialize
from trafficlens.operators.sessions import same_half_hour, session_starts
from trafficlens.plans.common import log_lines
from trafficlens.session import scratch_path
from trafficlens.sources import access_log as A
from trafficlens.sources.snapshots import write_snapshot_files
from trafficlens.tables import read_table

HEAVY_MIN_REQUESTS = 20


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def dedupe_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log with relay retries removed: one row per distinct record."""
    return A.distinct_requests(_log(spark, tables_dir))


def access_log_hourly_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Article requests counted per page and hour, also written as hourly snapshot files.

    The article filter is applied before de-duplication (it is a row-wise
    test, so the result is the same) to shrink the shuffle.  One file per
    hour, ``pagecounts-YYYYMMDD-HH0000.gz``, goes to ``out`` (a fresh folder
    under the shared checkpoint folder by default).
    """
    log = _log(spark, tables_dir)
    articles = log.where(F.col("url").rlike(A.ARTICLE_URL))
    counts = materialize(A.hourly_page_counts(A.page_requests(A.distinct_requests(articles))))
    write_snapshot_files(A.snapshot_lines(counts), out or scratch_path(spark, "access-snapshots"),
                         order_col="line_order")
    return counts.select("projectcode", "pagename", "hour_start", "pageviews", "bytes")


def heavy_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients sending at least 20 requests and more than half of an hour's requests.

    Per-hour totals have one row per hour of the log (a calendar bound), so
    they are broadcast to the per-client counts.
    """
    requests = A.distinct_requests(_log(spark, tables_dir)).select(
        A.hour_start(F.col("ts")).alias("hour_start"), "client_ip")
    per_client = materialize(requests.groupBy("hour_start", "client_ip").agg(
        F.count(F.lit(1)).alias("requests")))
    per_hour = per_client.groupBy("hour_start").agg(F.sum("requests").alias("hour_requests"))
    joined = per_client.join(F.broadcast(per_hour), on="hour_start")
    heavy = joined.where((F.col("requests") >= HEAVY_MIN_REQUESTS)
                         & (F.col("requests") * 2 > F.col("hour_requests")))
    return heavy.select("hour_start", "client_ip", "requests", "hour_requests",
                        (F.col("requests") / F.col("hour_requests")).alias("share"))


def approx_distinct_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows per hour and an estimate of distinct clients within 5%.

    One HyperLogLog sketch per hour.
    """
    requests = A.distinct_requests(_log(spark, tables_dir)).withColumn("hour_start", A.hour_start(F.col("ts")))
    return distinct_estimate(requests, ["hour_start"], "client_ip", "clients_estimate",
                             extra_aggs=(F.count(F.lit(1)).alias("requests"),))


def page_view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's requests grouped into sessions separated by 30 idle minutes or more.

    Requests are summed up by half hour first.  Sessions are then found among a
    client's half hours, of which there are no more than the span has, however
    busy the client.
    """
    log = A.distinct_requests(_log(spark, tables_dir))
    page = F.when(F.col("url").rlike(A.ARTICLE_URL), F.struct(
        F.regexp_extract("url", A.ARTICLE_URL, 1), F.regexp_extract("url", A.ARTICLE_URL, 2)))
    summed = materialize(log.groupBy("client_ip", A.half_hour_start(F.col("ts")).alias("half_hour"), page.alias("page"))
                         .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests")))
    halves = summed.groupBy("client_ip", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    views = F.when(F.col("page").isNotNull(), F.col("requests")).otherwise(0)
    return summed.join(session_starts(halves), same_half_hour()).groupBy("client_ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.sum(views).alias("page_views"), F.count_distinct("page").alias("pages"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often readers go from one page straight to another within a session.

    Views are put in order within each client's half hour, and half hours within
    the session by their first and last view, so no task orders all views of a
    busy client.  Views of one page at one moment count as one: they add no step.
    """
    log = A.distinct_requests(_log(spark, tables_dir))
    page = F.when(F.col("url").rlike(A.ARTICLE_URL), F.struct(*A.viewed_page()))
    seen = materialize(log.select("client_ip", "ts", A.half_hour_start(F.col("ts")).alias("half_hour"),
                                  page.alias("page")).distinct())
    halves = seen.groupBy("client_ip", "half_hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_half_hour = Window.partitionBy("client_ip", "half_hour").orderBy("ts", "page")
    whole = in_half_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    views = materialize(seen.where(F.col("page").isNotNull()).select(
        "client_ip", "half_hour", F.lag("page").over(in_half_hour).alias("from"), F.col("page").alias("to"),
        F.last("page").over(whole).alias("last_page")))
    within = views.select("client_ip", "from", "to")
    in_session = Window.partitionBy("client_ip", "session_start").orderBy("half_hour")
    # The first view of each half hour follows the last one of the half hour before.
    between = (views.where(F.col("from").isNull()).join(session_starts(halves), same_half_hour())
               .select("client_ip", F.lag("last_page").over(in_session).alias("from"), "to"))
    per_client = within.union(between).where(F.col("from") != F.col("to")).groupBy("from", "to", "client_ip").count()
    steps = materialize(per_client.groupBy("from", "to").agg(F.sum("count").alias("transitions"),
                                                             F.count(F.lit(1)).alias("clients")))
    leaving = steps.groupBy("from").agg(F.sum("transitions").alias("all"))
    return steps.join(leaving, "from").select(
        F.col("from.projectcode").alias("from_projectcode"), F.col("from.pagename").alias("from_pagename"),
        F.col("to.projectcode").alias("to_projectcode"), F.col("to.pagename").alias("to_pagename"),
        "transitions", "clients", (F.col("transitions") / F.col("all")).alias("share"))


def compare_requests_with_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled requests beside snapshot views per project and hour, to find hours the collector got wrong.

    Only projects found in both sources are compared.  ``expected_requests``
    spreads a project's requests over its hours in proportion to the views.
    A project has at most one row per hour of the span.
    """
    ts = F.col("ts")
    parts = {"year": F.year(ts), "month": F.month(ts), "day": F.day(ts), "hour": F.hour(ts)}
    stamp = [F.lpad(part.cast("string"), 4 if name == "year" else 2, "0").alias(name) for name, part in parts.items()]
    articles = A.distinct_requests(_log(spark, tables_dir).where(F.col("url").rlike(A.ARTICLE_URL)))
    requests = articles.select(F.regexp_extract("url", A.ARTICLE_URL, 1).alias("projectcode"), *stamp,
                               F.lit(None).cast("bigint").alias("pageviews"), F.lit(1).cast("bigint").alias("requests"))
    views = log_lines(spark, tables_dir, mode=None).select(
        "projectcode", *HOUR.period_cols, "pageviews", F.lit(None).cast("bigint").alias("requests"))
    hours = requests.union(views).groupBy("projectcode", *HOUR.period_cols).agg(
        F.sum("pageviews").alias("pageviews"), F.sum("requests").alias("requests"))
    project = Window.partitionBy("projectcode")
    # A sum over a project is null if the source has no row of it.
    totals = hours.withColumns({"_views": F.sum("pageviews").over(project), "_requests": F.sum("requests").over(project)})
    pageviews = F.coalesce("pageviews", F.lit(0))
    expected = F.try_divide(pageviews.cast("double") * F.col("_requests"), F.col("_views"))
    return totals.where("_views is not null and _requests is not null").select(
        "projectcode", *HOUR.period_cols, pageviews.alias("pageviews"),
        F.coalesce("requests", F.lit(0)).alias("requests"), expected.alias("expected_requests"))
