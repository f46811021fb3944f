"""Traffic analytics over the rollups: totals, gaps, spikes, trends, rank moves.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

Windows here are partitioned by page (``pagename, projectcode``): a page has
at most one row per period of the span, so no window partition grows with
data volume.  Tables with one row per calendar period (hours, days, months of
the span) are small by construction and are broadcast or ranked in one
partition where the logic needs them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.periods import DAY, HOUR, MONTH, period_start
from trafficlens.functions.periods import hour_start_of_stamp
from trafficlens.operators.approx import distinct_estimate
from trafficlens.operators.materialize import materialize
from trafficlens.operators.ranking import top_ranks, value_ranks
from trafficlens.operators.rollups import PAGE
from trafficlens.operators.shifts import level_shifts as shifts_of
from trafficlens.plans import leaderboards
from trafficlens.plans.common import log_lines
from trafficlens.sources.lines import classify_lines
from trafficlens.tables import read_table

TREND_MIN_VIEWS = 100
TREND_FACTOR = 5
SPIKE_FACTOR = 5
SERIES_DEPTH = 25
HEAVY_HITTER_SHARE = 0.002
HEAVY_HITTER_FLOOR = 0.0015
QUANTILE_ACCURACY = 10_000


def hourly_totals_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, lines and distinct cleaned titles of each project in each hour."""
    lines = log_lines(spark, tables_dir)
    per_title = lines.groupBy("projectcode", *HOUR.period_cols, "pagename").agg(
        F.sum("pageviews").alias("pageviews"), F.count(F.lit(1)).alias("lines"))
    return per_title.groupBy("projectcode", *HOUR.period_cols).agg(
        F.sum("pageviews").alias("pageviews"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("titles"))


def distinct_pages_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct cleaned titles with views per project and month."""
    monthly = leaderboards.rollup_month(spark, tables_dir)
    return monthly.groupBy("projectcode", *MONTH.period_cols).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("pageviews").alias("pageviews"))


def blank_title_share_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and month: views on titles that clean to nothing, and how many raw titles do."""
    lines = log_lines(spark, tables_dir, raw_title=True)
    blank = F.col("pagename") == F.lit("")
    keys = ["projectcode", *MONTH.period_cols]
    out = lines.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(blank, F.col("pageviews"))), F.lit(0)).alias("blank_views"),
        F.sum("pageviews").alias("total_views"),
        F.count_distinct(F.when(blank, F.col("raw_pagename"))).alias("blank_titles"))
    share = F.when(F.col("total_views") == 0, F.lit(0.0)).otherwise(F.col("blank_views") / F.col("total_views"))
    return out.select(*keys, "blank_views", "total_views", share.alias("share"), "blank_titles")


def project_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's share of all views per day, for capacity reports; titles play no part."""
    lines = log_lines(spark, tables_dir, mode=None)
    projects = materialize(lines.groupBy("projectcode", *DAY.period_cols).agg(F.sum("pageviews").alias("pageviews")))
    # One row per day of the span: a calendar bound.
    days = projects.groupBy(*DAY.period_cols).agg(F.sum("pageviews").alias("total_pageviews"))
    share = F.coalesce(F.try_divide("pageviews", "total_pageviews"), F.lit(0.0))
    return projects.join(F.broadcast(days), on=list(DAY.period_cols)).select(
        "projectcode", *DAY.period_cols, "pageviews", "total_pageviews", share.alias("share"))


def _hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = log_lines(spark, tables_dir)
    return lines.groupBy(*HOUR.period_cols).agg(F.count(F.lit(1)).alias("lines"),
                                                 F.sum("pageviews").alias("pageviews"))


def traffic_spike_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with more than five times the median number of accepted lines per hour."""
    hours = _hour_totals(spark, tables_dir).select(period_start(HOUR).alias("hour_start"), "lines", "pageviews")
    # One row per stamped hour of the span: a calendar-bounded table.
    every_hour = Window.partitionBy()
    with_median = hours.withColumn("median_lines", F.median("lines").over(every_hour).cast("double"))
    return with_median.where(F.col("lines") > F.lit(SPIKE_FACTOR) * F.col("median_lines")) \
        .select("hour_start", "lines", "pageviews", "median_lines")


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between the first and last stamped hour with no accepted line."""
    hours = _hour_totals(spark, tables_dir).select(period_start(HOUR).alias("hour_start"))
    span = hours.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return every.join(hours, on="hour_start", how="left_anti")


def trending_pages_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows with at least 100 views and at least five times the day before.

    The previous day's views come from a window over each page's days; days
    whose previous calendar day has no lines at all are left out.
    """
    daily = materialize(leaderboards.rollup_day(spark, tables_dir))
    # A file name can stamp a day that does not exist; it has no day before.
    stamp = F.try_to_timestamp(F.concat_ws("-", "year", "month", "day"), F.lit("yyyy-MM-dd"))
    dated = daily.withColumn("_date", stamp.cast("date"))
    by_page = Window.partitionBy(*PAGE).orderBy("_date")
    prev_date = F.lag("_date").over(by_page)
    prev_views = F.lag("pageviews").over(by_page)
    with_prev = dated.withColumn("prev_pageviews",
                                 F.when(prev_date == F.date_sub("_date", 1), prev_views).otherwise(F.lit(0)))
    # One row per day of the span: a calendar bound.
    days = dated.select(F.date_add("_date", 1).alias("_date")).distinct()
    covered = with_prev.join(F.broadcast(days), on="_date", how="left_semi")
    trending = covered.where((F.col("pageviews") >= TREND_MIN_VIEWS)
                             & (F.col("pageviews") >= F.lit(TREND_FACTOR) * F.col("prev_pageviews")))
    return trending.select(*PAGE, *DAY.period_cols, "pageviews", F.col("prev_pageviews").cast("bigint"))


def page_view_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a page drew at least 100 views and five times its usual number.

    Usual is the median over all days for which files were delivered, with none
    on days that lack the page.  All of it works on a page's own days, and
    pages that never reach 100 views in a day go first.
    """
    dated = materialize(leaderboards.rollup_day(spark, tables_dir).select(
        *PAGE, period_start(DAY).cast("date").alias("date"), "pageviews").where(F.col("date").isNotNull()))
    delivered = dated.select("date").distinct().count()
    pages = dated.groupBy(*PAGE).agg(F.collect_list(F.struct("date", "pageviews")).alias("days")).where(
        F.exists("days", lambda d: d["pageviews"] >= TREND_MIN_VIEWS))
    views = F.array_sort(F.concat(F.col("days.pageviews"),
                                  F.array_repeat(F.lit(0).cast("bigint"), F.lit(delivered) - F.size("days"))))
    middle = (F.get("_views", (delivered - 1) // 2) + F.get("_views", delivered // 2)) / 2
    usual = pages.withColumn("_views", views).select(*PAGE, "days", middle.alias("usual_views"))
    days = usual.select(*PAGE, "usual_views", F.inline("days")).where(
        (F.col("pageviews") >= TREND_MIN_VIEWS) & (F.col("pageviews") >= TREND_FACTOR * F.col("usual_views")))
    # Consecutive days are equally far from their number in order.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*PAGE).orderBy("date")))
    surges = days.withColumn("_run", run).groupBy(*PAGE, "usual_views", "_run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.sum("pageviews").alias("pageviews"), F.min(F.struct(-F.col("pageviews"), "date"))["date"].alias("peak_day"),
        F.max("pageviews").alias("peak_views"))
    return surges.select(*PAGE, "first_day", "last_day", "days", "pageviews", "peak_day", "peak_views", "usual_views")


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a page's usual daily views changed for good.

    The delivered days are divided into stretches of at least a week, each with
    a level of its own, so that the logarithms of the views stay close to it and
    there are few stretches.  A page has at most one row per day of the span.
    """
    dated = materialize(leaderboards.rollup_day(spark, tables_dir).select(
        *PAGE, period_start(DAY).cast("date").alias("date"), "pageviews").where(F.col("date").isNotNull()))
    # One row per delivered day: a calendar bound.
    dates = sorted(row[0] for row in dated.select("date").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(dates)), "_day int, date date")
    pages = dated.join(F.broadcast(numbers), "date").groupBy(*PAGE).agg(
        F.collect_list(F.struct("_day", "pageviews")).alias("_days"))
    shifts = pages.select(*PAGE, F.inline(shifts_of(F.col("_days._day"), F.col("_days.pageviews"), len(dates))))
    return shifts.withColumnRenamed("day", "_day").join(F.broadcast(numbers), "_day").select(
        *PAGE, F.col("date").alias("shift_day"), "views_before", "views_after")


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year).cast("int") * 12 + F.col(month).cast("int")


def rank_changes_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly leaderboard rows with the page's rank the calendar month before.

    Only the rows that a leaderboard page had the month before are ranked.
    """
    monthly = materialize(leaderboards.rollup_month(spark, tables_dir))
    board = materialize(top_ranks(monthly, MONTH, leaderboards.LEADERBOARD_DEPTH)
                        .withColumn("_before", _month_index() - 1))
    before = monthly.withColumn("_before", _month_index()).join(
        board.select(*PAGE, "_before"), on=[*PAGE, "_before"], how="left_semi")
    ranks = value_ranks(monthly, list(MONTH.period_cols), "prev_month_rank")
    before = before.join(ranks, on=[*MONTH.period_cols, "pageviews"]).select(*PAGE, "_before", "prev_month_rank")
    return board.join(before, on=[*PAGE, "_before"], how="left").select(*PAGE, *MONTH.period_cols, "pageviews", "month_rank", "prev_month_rank",
                        (F.col("prev_month_rank") - F.col("month_rank")).alias("rank_change"))


def new_entries_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly leaderboard rows of pages that were not on the previous month's leaderboard."""
    monthly = materialize(leaderboards.rollup_month(spark, tables_dir).withColumn("_m", _month_index()))
    board = top_ranks(monthly, MONTH, leaderboards.LEADERBOARD_DEPTH)
    by_page = Window.partitionBy(*PAGE).orderBy("_m")
    on_previous = F.lag("_m").over(by_page) == F.col("_m") - 1
    entered = board.withColumn("_kept", F.coalesce(on_previous, F.lit(False))).where(~F.col("_kept"))
    # One row per month of the span: a calendar bound.
    months = monthly.select((F.col("_m") + 1).alias("_m")).distinct()
    entered = entered.join(F.broadcast(months), on="_m", how="left_semi")
    return entered.select(*PAGE, *MONTH.period_cols, "bytes", "pageviews", "month_rank")


def page_daily_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views of every page that reached a daily top 25, zeros filled in.

    Each page's calendar is generated by ``sequence`` over the span's first
    and last day (a generator per page, not a join of pages with days), then
    left-joined to the page's daily rows.
    """
    daily = materialize(leaderboards.rollup_day(spark, tables_dir).withColumn("day_start", period_start(DAY)))
    top = top_ranks(daily, DAY, SERIES_DEPTH).select(*PAGE).distinct()
    first, last = daily.agg(F.min("day_start"), F.max("day_start")).first()
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    calendar = top.select(*PAGE, F.explode(days).alias("day_start"))
    filled = calendar.join(daily.select(*PAGE, "day_start", "pageviews"), on=[*PAGE, "day_start"], how="left")
    return filled.select(*PAGE, "day_start", F.coalesce(F.col("pageviews"), F.lit(0)).alias("pageviews"))


def approx_distinct_titles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned titles per project and day, estimated within 5%.

    One HyperLogLog sketch per project and day.
    """
    lines = log_lines(spark, tables_dir)
    return distinct_estimate(lines, ["projectcode", *DAY.period_cols], "pagename", "titles_estimate")


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly page views per project."""
    hourly = leaderboards.rollup_hour(spark, tables_dir)
    q = F.percentile_approx("pageviews", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = hourly.groupBy("projectcode").agg(F.count(F.lit(1)).alias("hour_rows"), q.alias("_q"))
    return out.select("projectcode", "hour_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_pages_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's heavy hitters: every page with at least 0.2% of the month's views.

    Pages are kept at a 0.15% cut, between the guaranteed 0.2% and the
    excluded 0.1%; month totals (one row per month) are broadcast.
    """
    monthly = materialize(leaderboards.rollup_month(spark, tables_dir))
    totals = monthly.groupBy(*MONTH.period_cols).agg(F.sum("pageviews").alias("_total"))
    joined = monthly.join(F.broadcast(totals), on=list(MONTH.period_cols))
    heavy = joined.where(F.col("pageviews") >= F.lit(HEAVY_HITTER_FLOOR) * F.col("_total"))
    return heavy.select(*PAGE, *MONTH.period_cols, F.col("pageviews").cast("double").alias("pageviews_estimate"))


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file: rows, distinct lines, repeats, rejects, views and landing delay."""
    # Copies of a line are equal in everything, so whole rows are counted: that needs no sort.
    table = read_table(spark, tables_dir, "pagecount_lines")
    per_line = table.groupBy("file_name", "line_no", "file_modified", "value").agg(F.count(F.lit(1)).alias("_copies"))
    classified = classify_lines(per_line)
    accepted = F.col("reason").isNull()
    per_file = classified.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.sum("_copies").alias("table_rows"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~accepted, F.lit(1))).alias("rejected"),
        F.coalesce(F.sum(F.when(accepted, F.col("pageviews"))), F.lit(0)).alias("pageviews"))
    stamped = per_file.withColumn("stamp_hour", hour_start_of_stamp("file_name"))
    end = F.col("stamp_hour") + F.expr("INTERVAL 1 HOUR")
    # Minutes since the end of the hour, from the parts of both times, so no time zone takes part.
    landed = F.hour("file_modified") * 60 + F.minute("file_modified")
    delay = F.date_diff(F.col("file_modified"), end) * 1440 + landed - F.hour(end) * 60
    return stamped.select("file_name", "file_modified", "table_rows", "lines",
                          (F.col("table_rows") - F.col("lines")).alias("repeated"), "rejected", "pageviews",
                          "stamp_hour", delay.cast("bigint").alias("delay_minutes"))
