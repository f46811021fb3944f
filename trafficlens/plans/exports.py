"""Export and chart jobs: CSV leaderboards, labels, series keys, chart series.

Each function takes ``(spark, tables_dir)`` (plus an optional output folder)
and returns a lazy DataFrame.  Output folders default to a fresh path under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.periods import HOUR, MONTH
from trafficlens.operators import series as S
from trafficlens.plans import leaderboards
from trafficlens.plans.report import report_from_tables, with_hourly_features, idf_weights
from trafficlens.plans.text import idf_table, stop_words
from trafficlens.operators.materialize import materialize
from trafficlens.operators.ranking import top_ranks
from trafficlens.session import scratch_path
from trafficlens.sources.csv import read_csv_text, write_leaderboard

HOURLY_EXPORT_COLUMNS = ["pagename", "projectcode", "year", "month", "day", "hour", "bytes", "pageviews",
                         "rawTokens", "tokens", "rawFeatures", "features", "hour_rank"]


def csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the monthly leaderboard as one CSV file; return its rows read back as text."""
    board = leaderboards.top_pages_month(spark, tables_dir)
    path = out or scratch_path(spark, "monthly")
    write_leaderboard(board, path, MONTH)
    return read_csv_text(spark, path, board.columns)


def label_blank_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly leaderboard with blank titles shown as ``main page``."""
    return S.label_blank_titles(leaderboards.top_pages_month(spark, tables_dir))


def series_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly leaderboard keyed by ``<title>_<project>`` for charts."""
    board = leaderboards.top_pages_month(spark, tables_dir)
    return board.select(S.series_key(F.col("pagename"), F.col("projectcode")).alias("pagename_projectcode"),
                        "year", "month", "pageviews", "month_rank")


def chart_series(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Top-25 chart series of all four leaderboards, read back from their CSV folders."""
    return S.chart_series(report_from_tables(spark, tables_dir, out, features=False))


def hourly_leaderboard_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly leaderboard with tokens and TF-IDF features (IDF fitted before the cut)."""
    stop = stop_words(spark, tables_dir)
    hourly = materialize(leaderboards.rollup_hour(spark, tables_dir))
    board = top_ranks(hourly, HOUR)
    return with_hourly_features(board, idf_weights(idf_table(hourly, stop)), stop)


def export_hourly_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the hourly leaderboard with JSON feature columns as CSV; rows read back as text."""
    board = hourly_leaderboard_with_features(spark, tables_dir)
    path = out or scratch_path(spark, "hourly")
    write_leaderboard(board, path, HOUR)
    return read_csv_text(spark, path, HOURLY_EXPORT_COLUMNS)
