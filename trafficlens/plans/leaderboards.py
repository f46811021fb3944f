"""Rollups, ranks and leaderboards over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.periods import DAY, GRAINS, HOUR, MONTH, YEAR
from trafficlens.operators.ranking import dense_rank_within, narrow_leaderboard as _narrow
from trafficlens.operators.ranking import top_ranks, with_rank
from trafficlens.operators.materialize import materialize
from trafficlens.operators.rollups import rollup, rollups, tag_grain
from trafficlens.plans.common import log_lines

LEADERBOARD_DEPTH = 200
CHART_DEPTH = 25


def rollup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per cleaned page and project in each hour."""
    return rollup(log_lines(spark, tables_dir), HOUR)


def rollup_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per cleaned page and project in each day."""
    return rollup(log_lines(spark, tables_dir), DAY)


def rollup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per cleaned page and project in each calendar month."""
    return rollup(log_lines(spark, tables_dir), MONTH)


def rollup_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per cleaned page and project in each calendar year."""
    return rollup(log_lines(spark, tables_dir), YEAR)


def rollup_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four rollups in one table tagged by ``grain``, sharing one shuffle by page."""
    parts = rollups(log_lines(spark, tables_dir), store=True)
    tagged = [tag_grain(parts[g.name], g) for g in GRAINS]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def rank_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly row with its dense rank by views within the hour."""
    return with_rank(materialize(rollup_hour(spark, tables_dir)), HOUR)


def rank_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row with its dense rank by views within the day."""
    return with_rank(materialize(rollup_day(spark, tables_dir)), DAY)


def rank_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly row with its dense rank by views within the month."""
    return with_rank(materialize(rollup_month(spark, tables_dir)), MONTH)


def rank_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yearly row with its dense rank by views within the year."""
    return with_rank(materialize(rollup_year(spark, tables_dir)), YEAR)


def top_pages_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly leaderboard: top 200 dense ranks of each hour, ties included."""
    return top_ranks(materialize(rollup_hour(spark, tables_dir)), HOUR, LEADERBOARD_DEPTH)


def top_pages_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily leaderboard: top 200 dense ranks of each day, ties included."""
    return top_ranks(materialize(rollup_day(spark, tables_dir)), DAY, LEADERBOARD_DEPTH)


def top_pages_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly leaderboard: top 200 dense ranks of each month, ties included."""
    return top_ranks(materialize(rollup_month(spark, tables_dir)), MONTH, LEADERBOARD_DEPTH)


def top_pages_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly leaderboard: top 200 dense ranks of each year, ties included."""
    return top_ranks(materialize(rollup_year(spark, tables_dir)), YEAR, LEADERBOARD_DEPTH)


def narrow_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly leaderboard cut to ranks 1-25 for charts, ranks kept as stored."""
    return _narrow(top_pages_month(spark, tables_dir), MONTH.rank_col, CHART_DEPTH)


def top_pages_by_project_month(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each project's own monthly leaderboard: its top ``n`` dense ranks per month."""
    ranked = dense_rank_within(materialize(rollup_month(spark, tables_dir)),
                               ["projectcode", "year", "month"],
                               "project_rank", limit=n)
    return ranked.select("projectcode", "year", "month", "pagename", "bytes", "pageviews",
                         "project_rank")


def rollup_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, views and accepted lines per grain; fails when the grains disagree.

    The check runs inside the job: a row whose views differ from the accepted
    lines' total raises, so a broken rollup can never be published.
    """
    # The lines are read twice (their own totals, and the rollups) rather than
    # stored: a second scan costs less than writing every parsed line.
    lines = log_lines(spark, tables_dir)
    parts = rollups(lines, store=True)
    # Five one-row summaries: one per grain and one of the lines themselves.
    summary = lines.agg(F.lit("lines").alias("grain"), F.lit(None).cast("bigint").alias("rollup_rows"),
                        F.sum("pageviews").alias("pageviews"), F.count(F.lit(1)).alias("lines"))
    for g in GRAINS:
        summary = summary.unionByName(parts[g.name].agg(
            F.lit(g.name).alias("grain"), F.count(F.lit(1)).alias("rollup_rows"),
            F.sum("pageviews").alias("pageviews"), F.lit(None).cast("bigint").alias("lines")))
    everything = Window.partitionBy()   # five rows in all
    views = F.coalesce(F.col("pageviews"), F.lit(0))
    line_views = F.max(F.when(F.col("grain") == "lines", views)).over(everything)
    checked = summary.withColumns({
        "line_views": line_views,
        "lines": F.max("lines").over(everything),
    }).where(F.col("grain") != "lines")
    message = F.concat(F.lit("rollup views differ at grain "), F.col("grain"))
    return (checked.where(F.when(views == F.col("line_views"), F.lit(True))
                          .otherwise(F.raise_error(message)))
            .select("grain", "rollup_rows", views.alias("pageviews"), "lines"))
