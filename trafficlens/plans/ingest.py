"""Landing and maintaining stored tables: ingest, quarantine, late merges, monthly runs.

Stored tables are Parquet folders partitioned by ``year/month/day``, and every
row knows the snapshot file it comes from.  A load replaces what is stored of
its own files and keeps the rest of each day it touches, so hours can land one
at a time, a corrected file replaces its earlier version, and loading or
merging the same files twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.periods import DAY, HOUR, MONTH, PERIOD_COLUMNS, STAMP_PATTERN, period_start, with_periods
from trafficlens.operators.materialize import materialize
from trafficlens.operators.ranking import dense_rank_within, top_ranks
from trafficlens.operators.rollups import PAGE, rollup
from trafficlens.plans.common import log_lines
from trafficlens.session import scratch_path
from trafficlens.sources.csv import write_leaderboard
from trafficlens.sources.lines import accepted_lines, classify_lines, distinct_lines, scan_logs
from trafficlens.sources.snapshots import folder_exists
from trafficlens.tables import read_table

LEADERBOARD_DEPTH = 200
LATE_CUTOFF = "2010-01-20 00:00:00"

_PERIODS = [T.StructField(p, T.StringType()) for p in PERIOD_COLUMNS]
LINES_TABLE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("file_modified", T.TimestampNTZType()), T.StructField("projectcode", T.StringType()),
    T.StructField("pagename", T.StringType()), T.StructField("pageviews", T.LongType()),
    T.StructField("bytes", T.LongType()), *_PERIODS, T.StructField("load", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()), *_PERIODS[:3]])
SHARES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("pagename", T.StringType()), T.StructField("projectcode", T.StringType()),
    *_PERIODS[:3], T.StructField("bytes", T.LongType()), T.StructField("pageviews", T.LongType())])

DAILY_SCHEMA = T.StructType([field for field in SHARES_SCHEMA.fields if field.name != "file_name"])
BOARD_SCHEMA = T.StructType([
    T.StructField("pagename", T.StringType()), T.StructField("projectcode", T.StringType()), *_PERIODS[:3],
    T.StructField("pageviews", T.LongType()), T.StructField("day_rank", T.IntegerType())])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("projectcode", T.StringType()), T.StructField("pagename", T.StringType()), *_PERIODS[:3],
    T.StructField("pageviews", T.LongType()), T.StructField("bytes", T.LongType()),
    T.StructField("hourly_views", T.StringType())])

LINE_COLUMNS = [f.name for f in LINES_TABLE_SCHEMA.fields if f.name != "load"]
DAILY_COLUMNS = ["pagename", "projectcode", *DAY.period_cols, "bytes", "pageviews"]
DAY_PARTITIONS = list(DAY.period_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], kept: DataFrame | None = None) -> None:
    """Replace exactly the partitions ``df`` has rows for; leave the others untouched.

    Rows are rebalanced by the partition columns first, so each partition is
    written by few tasks (few files) while adaptive execution still splits a
    partition that holds a skewed share of the rows.  ``kept`` are rows of the same
    table that stay in those partitions.  They lie together already, so they are
    not shuffled, and they may be read from ``path``: Spark moves the new
    partitions there once all of them are written.
    """
    rows = df.hint("rebalance", *partition_cols)
    (rows if kept is None else rows.unionByName(kept)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def overwrite_days(rows: DataFrame, days: list[Row], path: str, schema: T.StructType,
                   partitions: list[str] = DAY_PARTITIONS, kept: DataFrame | None = None) -> None:
    """Store ``rows``, and those ``kept`` of the table at ``path``, in place of the given ``days`` there.

    ``partitions`` may divide the days further.  A partition that is left without
    rows keeps one of nulls, since an overwrite skips partitions without any.
    """
    columns = [f.name for f in schema.fields]
    empty = rows.sparkSession.createDataFrame(
        [tuple(day[c] if c in partitions else None for c in columns) for day in days], schema)
    overwrite_partitions(rows.select(*columns).unionByName(empty), path, partitions, kept)


def in_days(days: list[Row]) -> Column:
    """True for rows of the given days, as a test that finds their partitions."""
    return reduce(Column.__or__, (reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(day[c])) for c in DAY_PARTITIONS))
                                  for day in days), F.lit(False))


def replace_files(rows: DataFrame, files: DataFrame, path: str, schema: T.StructType,
                  partitions: list[str] = DAY_PARTITIONS) -> None:
    """Store ``rows`` in place of what the table at ``path`` holds of ``files``.

    ``files`` has ``file_name`` and the ``partitions`` that each file's rows go to,
    its day first; ``rows`` are theirs.  Only those partitions are read and
    rewritten, and those of the same days that hold an earlier version of a file.
    """
    columns = [f.name for f in schema.fields]
    # One row per touched calendar day, and per load within it: bounded by the span, not the data.
    touched = files.select(*partitions).distinct().collect()
    kept = None
    if folder_exists(path):
        spark = rows.sparkSession
        stored = spark.read.schema(schema).parquet(path).select(*columns).where(
            in_days(touched) & F.col("file_name").isNotNull())
        names = files.select("file_name").distinct()
        earlier = stored.join(names, "file_name", "left_semi").select(*partitions).distinct().collect()
        touched = list(dict.fromkeys([*touched, *earlier]))
        places = spark.createDataFrame(touched, T.StructType([schema[c] for c in partitions])).alias("place")
        same_place = reduce(Column.__and__, (F.col(f"stored.{c}").eqNullSafe(F.col(f"place.{c}")) for c in partitions))
        kept = stored.alias("stored").join(F.broadcast(places), same_place, "left_semi").join(
            names, "file_name", "left_anti").select(*columns)
    overwrite_days(rows, touched, path, schema, partitions, kept)


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str, files: DataFrame | None = None,
                 load: int | None = None) -> None:
    """Store well-formed, stamped lines (titles raw) and quarantine the rest.

    ``lines`` has ``file_name, file_modified, line_no, value``; each
    ``(file_name, line_no)`` is stored once.  A line is accepted or has a reason
    against it, so accepted and quarantined lines never overlap and together are
    every distinct line.  ``files`` names (``file_name``) the files that the load
    brings, if some of them may have no lines left.  ``load`` is kept with the
    lines, and each load's lines stand apart within their day: the next load
    leaves them as they are unless it brings one of their files again.
    """
    classified = classify_lines(distinct_lines(lines.select("file_name", "file_modified", "line_no", "value"))).withColumn(
        "load", F.lit(load).cast("int"))
    brought = (lines if files is None else files).select("file_name").distinct()
    files = materialize(with_periods(brought).select("file_name", *DAY_PARTITIONS, F.lit(load).cast("int").alias("load")))
    accepted = F.col("reason").isNull()
    replace_files(classified.where(accepted), files, table_path, LINES_TABLE_SCHEMA, [*DAY_PARTITIONS, "load"])
    # Rejected lines stand by the day their file stamps; unstamped files share the null partition.
    replace_files(classified.where(~accepted), files, quarantine_path, QUARANTINE_SCHEMA)


def read_lines_table(spark: SparkSession, table_path: str, columns: list[str] = LINE_COLUMNS) -> DataFrame:
    stored = spark.read.schema(LINES_TABLE_SCHEMA).parquet(table_path)
    return stored.where(F.col("file_name").isNotNull()).select(*columns)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    return stored.where(F.col("file_name").isNotNull()).select("file_name", "line_no", "value", "reason")


def ingest_hourly_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land ``pagecount_lines`` as a day-partitioned table of parsed lines; return the table."""
    root = out or scratch_path(spark, "ingest")
    ingest_lines(read_table(spark, tables_dir, "pagecount_lines"), f"{root}/lines", f"{root}/quarantine")
    return read_lines_table(spark, f"{root}/lines")


def merge_into_daily_rollup(lines: DataFrame, path: str, files: DataFrame | None = None) -> None:
    """Merge accepted lines (with their ``file_name``) into the daily rollup stored at ``path``.

    ``days`` holds the rollup, each page once a day.  What each snapshot file
    adds to it stands beside it, in ``shares``, so that merging a file again
    replaces its share; only the days of the merged files are then rebuilt.  A
    file's lines come in one batch.  ``files`` names the files of the batch, if
    some of them may have no accepted line.
    """
    shares = lines.groupBy("file_name", "pagename", "projectcode", *DAY_PARTITIONS).agg(
        F.max("bytes").alias("bytes"), F.sum("pageviews").alias("pageviews"))
    if files is None:
        shares = materialize(shares)
    brought = with_periods((shares if files is None else files).select("file_name").distinct())
    brought = materialize(brought.select("file_name", *DAY_PARTITIONS).where(F.col("year").isNotNull()))
    replace_files(shares, brought, f"{path}/shares", SHARES_SCHEMA)
    days = brought.select(*DAY_PARTITIONS).distinct().collect()
    stored = lines.sparkSession.read.schema(SHARES_SCHEMA).parquet(f"{path}/shares").where(
        in_days(days) & F.col("file_name").isNotNull())
    overwrite_days(rollup(stored, DAY), days, f"{path}/days", DAILY_SCHEMA)


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollup as it is: nothing is added up again."""
    stored = spark.read.schema(DAILY_SCHEMA).parquet(f"{path}/days")
    return stored.where(F.col("pagename").isNotNull()).select(*DAILY_COLUMNS)


def merge_late_files(spark: SparkSession, tables_dir: str, cutoff: str = LATE_CUTOFF,
                     out: str | None = None) -> DataFrame:
    """Store the daily rollup of files landed before ``cutoff``, then merge in the later ones."""
    path = out or scratch_path(spark, "daily")
    lines = read_table(spark, tables_dir, "pagecount_lines")
    is_early = F.col("file_modified") < F.lit(cutoff).cast("timestamp_ntz")
    for batch in (lines.where(is_early), lines.where(~is_early)):
        merge_into_daily_rollup(accepted_lines(distinct_lines(batch), on_malformed="drop", keep=("file_name",)), path, batch)
    return read_daily_rollup(spark, path)


def archive_lines(lines: DataFrame, path: str) -> DataFrame:
    """Fold accepted lines into one stored row per page and day that keeps the hourly counts.

    ``hourly_views`` lists them as ``03:12,17:4``.  The archive goes to a new
    folder, compressed and partitioned by day.  It is read back, and views that
    differ from those of the lines are an error.
    """
    lines = materialize(lines)
    page = ["projectcode", "pagename"]
    hourly = lines.groupBy(*page, *HOUR.period_cols).agg(F.sum("pageviews").alias("pageviews"),
                                                         F.max("bytes").alias("bytes"))
    listed = F.array_sort(F.collect_list(F.concat_ws(":", "hour", F.col("pageviews").cast("string"))))
    daily = hourly.groupBy(*page, *DAY_PARTITIONS).agg(F.sum("pageviews").alias("pageviews"), F.max("bytes").alias("bytes"),
                                                       F.array_join(listed, ",").alias("hourly_views"))
    (daily.hint("rebalance", *DAY_PARTITIONS).write.partitionBy(*DAY_PARTITIONS)
     .option("compression", "zstd").parquet(path))
    archive = lines.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.names)
    stored, expected = (df.agg(F.sum("pageviews")).first()[0] for df in (archive, lines))
    if stored != expected:
        raise ValueError(f"the archive at {path} holds {stored} views, its lines {expected}")
    return archive


def archive_hourly_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Archive all snapshot files by day, titles as written."""
    return archive_lines(log_lines(spark, tables_dir, mode=None), out or scratch_path(spark, "daily-archive"))


def day_boards(daily: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """The daily leaderboards by ``measure``, among the rows that have it."""
    rows = daily.where(F.col(measure).isNotNull()).select(*PAGE, *DAY_PARTITIONS, measure)
    return dense_rank_within(rows, DAY_PARTITIONS, rank_col, LEADERBOARD_DEPTH, measure)


def leaderboard_corrections_day(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """What late files changed on the published daily leaderboards, which are then brought up to date.

    A day's leaderboard is published from the files that landed before 02:00 on
    the next day and stored by day under ``out``.  Days with changes are
    replaced there by their final leaderboard; the others are not touched.
    """
    path = out or scratch_path(spark, "day-boards")
    lines = log_lines(spark, tables_dir, keep=("file_modified",)).withColumn("_day", period_start(DAY))
    in_time = F.col("file_modified") < F.col("_day") + F.expr("INTERVAL 26 HOURS")
    daily = materialize(lines.where(F.col("_day").isNotNull()).groupBy(*PAGE, *DAY_PARTITIONS).agg(
        F.sum("pageviews").alias("final_views"), F.sum(F.when(in_time, F.col("pageviews"))).alias("published_views")))
    overwrite_partitions(day_boards(daily, "published_views", "published_rank")
                         .withColumnsRenamed({"published_views": "pageviews", "published_rank": "day_rank"}),
                         path, DAY_PARTITIONS)

    published = spark.read.schema(BOARD_SCHEMA).parquet(path).withColumnsRenamed(
        {"pageviews": "published_views", "day_rank": "published_rank"})
    final = materialize(day_boards(daily, "final_views", "final_rank"))
    change = (F.when(F.col("published_rank").isNull(), "added").when(F.col("final_rank").isNull(), "removed")
              .when((F.col("published_views") != F.col("final_views")) | (F.col("published_rank") != F.col("final_rank")),
                    "changed"))
    changes = materialize(published.join(final, [*PAGE, *DAY_PARTITIONS], "full").withColumn("change", change)
                          .where(F.col("change").isNotNull())
                          .select(*PAGE, *DAY_PARTITIONS, "change", "published_views", "published_rank",
                                  "final_views", "final_rank"))
    corrected = final.join(changes.select(*DAY_PARTITIONS).distinct(), DAY_PARTITIONS, "left_semi")
    overwrite_partitions(corrected.withColumnsRenamed({"final_views": "pageviews", "final_rank": "day_rank"}),
                         path, DAY_PARTITIONS)
    return changes


def month_glob(folder: str, month: str) -> str:
    """A glob of the snapshot files in ``folder`` whose names stamp ``month`` (``YYYY-MM``)."""
    year, mm = month.split("-")
    digits = "[0-9]"
    return f"{folder.rstrip('/')}/*{year}{mm}{digits * 2}-{digits * 6}*"


def monthly_report_for_month(spark: SparkSession, src: str, month: str, dest: str) -> DataFrame:
    """The monthly leaderboard of one month, reading only that month's snapshot files.

    Files are selected by a glob on their names before anything is read; a
    name whose first stamp belongs to another month is dropped after the glob.
    Malformed lines and unstamped files are left out.  The leaderboard is
    written as one CSV file into ``dest`` (which must not exist) and returned.
    """
    year, mm = month.split("-")
    raw = scan_logs(spark, month_glob(src, month))
    first_stamp = F.regexp_extract(F.col("file_name"), STAMP_PATTERN, 0)
    raw = raw.where(first_stamp.startswith(f"{year}{mm}"))
    monthly = materialize(rollup(accepted_lines(raw, on_malformed="drop"), MONTH))
    board = top_ranks(monthly, MONTH, LEADERBOARD_DEPTH)
    write_leaderboard(board, dest, MONTH)
    return board
