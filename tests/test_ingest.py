"""Stored tables: re-running a load replaces it; late merges equal a full rebuild."""

from __future__ import annotations

import os
import tempfile

from trafficlens.operators.materialize import materialize
from trafficlens.plans import ingest
from trafficlens.plans.leaderboards import rollup_day
from trafficlens.sources.lines import accepted_lines, scan_logs
from trafficlens.sources.snapshots import write_snapshot_files
from trafficlens.tables import read_table


def test_late_merge_equals_full_rollup(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(), "daily")
    merged = ingest.merge_late_files(spark, sf0001, out=folder)
    assert sorted(merged.collect()) == sorted(rollup_day(spark, sf0001).collect())
    # The stored table itself has every page once a day.
    stored = spark.read.parquet(f"{folder}/days").where("pagename is not null")
    assert stored.count() == stored.select("pagename", "projectcode", "year", "month", "day").distinct().count()


def test_file_without_accepted_lines_takes_its_views_back(spark):
    # Made-up files: the second load corrects the first file, which has no valid line any more.
    folder = os.path.join(tempfile.mkdtemp(), "daily")
    names = ["pagecounts-20100101-000000.gz", "pagecounts-20100101-010000.gz"]
    for load in ([(names[0], 1, "en A 5 1"), (names[1], 1, "en A 2 1")], [(names[0], 1, "broken")]):
        lines = spark.createDataFrame(load, "file_name string, line_no bigint, value string")
        ingest.merge_into_daily_rollup(accepted_lines(lines, on_malformed="drop", keep=("file_name",)), folder, lines)
    assert [row.pageviews for row in ingest.read_daily_rollup(spark, folder).collect()] == [2]


def test_snapshot_files_round_trip(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(), "snapshots")
    table = read_table(spark, sf0001, "pagecount_lines").dropDuplicates(["file_name", "line_no"])
    written = write_snapshot_files(table, folder)
    names = os.listdir(folder)
    assert written == table.count()
    assert "md5sums.txt" in names and any(n.endswith(".gz") for n in names)
    assert not any(n.startswith(".") for n in names)
    read = scan_logs(spark, folder)
    assert read.count() == written
    expected = table.selectExpr("file_name", "regexp_replace(value, '\\r$', '') AS value")
    assert sorted(read.collect()) == sorted(expected.collect())


def test_access_counts_are_written_as_one_snapshot_file_per_hour(spark, sf0001):
    import re

    from pyspark.sql import functions as F

    from trafficlens.plans.access import access_log_hourly_counts
    from trafficlens.sources.lines import parse_fields

    folder = os.path.join(tempfile.mkdtemp(), "hourly")
    counts = access_log_hourly_counts(spark, sf0001, out=folder)
    names = sorted(os.listdir(folder))
    assert all(re.fullmatch(r"pagecounts-\d{8}-\d{2}0000\.gz", n) for n in names)
    assert len(names) == counts.select("hour_start").distinct().count()
    lines = parse_fields(scan_logs(spark, folder)).select("projectcode", "pagename", "pageviews", "bytes")
    expected = counts.select("projectcode", "pagename", F.col("pageviews"), F.col("bytes"))
    assert sorted(lines.collect()) == sorted(expected.collect())


def test_snapshot_writer_refuses_an_existing_folder(spark):
    import pytest

    folder = os.path.join(tempfile.mkdtemp(), "snapshots")
    rows = spark.createDataFrame([("pagecounts-20100101-000000.gz", 1, "en A 1 1")],
                                 "file_name string, line_no bigint, value string")
    write_snapshot_files(rows, folder)
    before = sorted(os.listdir(folder))
    with pytest.raises(FileExistsError):
        write_snapshot_files(rows, folder)
    assert sorted(os.listdir(folder)) == before


def count_stored(monkeypatch) -> list[list[str]]:
    """The columns of each table that is stored for a while from now on."""
    stored: list = []
    monkeypatch.setattr(ingest, "materialize", lambda rows: stored.append(rows.columns) or materialize(rows))
    return stored


def test_first_load_stores_its_lines_aside_once(spark, tmp_path, monkeypatch):
    stored = count_stored(monkeypatch)
    # A made-up file.
    lines = spark.createDataFrame([("pagecounts-20100101-000000.gz", None, 1, "en A 5 1")],
                                  "file_name string, file_modified timestamp_ntz, line_no bigint, value string")
    ingest.ingest_lines(lines, f"{tmp_path}/lines", f"{tmp_path}/quarantine")
    assert ingest.read_lines_table(spark, f"{tmp_path}/lines").count() == 1
    assert sum("line_no" in columns for columns in stored) == 0  # they go straight to their table


def test_archive_removes_repeated_lines_once(spark, tmp_path, monkeypatch):
    stored = count_stored(monkeypatch)
    # A made-up file.
    lines = spark.createDataFrame([("pagecounts-20100101-000000.gz", 1, "en A 5 1")], "file_name string, line_no bigint, value string")
    archive = ingest.archive_lines(accepted_lines(lines, on_malformed="drop"), f"{tmp_path}/archive")
    assert [row.hourly_views for row in archive.collect()] == ["00:5"] and len(stored) == 1
