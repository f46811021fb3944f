"""Snapshot files that land one at a time, again, or late; odd stamps, titles and text."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from trafficlens.functions.titles import canonical_title
from trafficlens.plans import ingest
from trafficlens.plans.analytics import page_view_surges
from trafficlens.plans.leaderboards import top_pages_day
from trafficlens.sources.csv import write_csv
from trafficlens.sources.lines import accepted_lines
from trafficlens.streaming import access, hourly
from trafficlens.tables import ACCESS_LOG, PAGECOUNT_LINES

NOON = dt.datetime(2010, 1, 5, 12)


def lines(spark, *rows):
    """Made-up lines: (hour stamped, line number, text)."""
    return spark.createDataFrame([(f"pagecounts-20100105-{hour:02}0000.gz", NOON, at, text) for hour, at, text in rows],
                                 PAGECOUNT_LINES)


def test_hours_land_one_at_a_time_and_corrected_files_replace_their_own(spark):
    root = tempfile.mkdtemp()
    table, quarantine = f"{root}/lines", f"{root}/quarantine"
    ingest.ingest_lines(lines(spark, (0, 1, "en A 1 10"), (0, 2, "en bad")), table, quarantine)
    ingest.ingest_lines(lines(spark, (1, 1, "en B 2 10")), table, quarantine)
    stored = ingest.read_lines_table(spark, table)
    assert {(r.hour, r.pagename) for r in stored.collect()} == {("00", "A"), ("01", "B")}
    assert ingest.read_quarantine(spark, quarantine).count() == 1
    ingest.ingest_lines(lines(spark, (0, 1, "en C 3 10")), table, quarantine)
    stored = ingest.read_lines_table(spark, table)
    assert {(r.hour, r.pagename) for r in stored.collect()} == {("00", "C"), ("01", "B")}
    assert ingest.read_quarantine(spark, quarantine).count() == 0


def test_merging_a_batch_twice_equals_merging_it_once(spark):
    path = f"{tempfile.mkdtemp()}/daily"
    for batch in ([(0, 1, "en A 3 10")], [(1, 1, "en A 4 20")], [(1, 1, "en A 4 20")]):
        ingest.merge_into_daily_rollup(accepted_lines(lines(spark, *batch), keep=("file_name",)), path)
    assert [(r.pageviews, r.bytes) for r in ingest.read_daily_rollup(spark, path).collect()] == [(7, 20)]


def test_a_first_batch_with_named_files_is_not_stored_aside(spark, monkeypatch):
    path, aside = f"{tempfile.mkdtemp()}/daily", []
    monkeypatch.setattr(ingest, "materialize", lambda df: aside.append(df.columns) or df)
    batch = lines(spark, (0, 1, "en A 3 10"), (1, 1, "en bad"))
    ingest.merge_into_daily_rollup(accepted_lines(batch, on_malformed="drop", keep=("file_name",)), path, batch)
    assert aside == [["file_name", "year", "month", "day"]]
    assert [(r.pageviews, r.bytes) for r in ingest.read_daily_rollup(spark, path).collect()] == [(3, 10)]


def test_stream_counts_lines_that_land_days_late_and_repeats_once(spark):
    root = tempfile.mkdtemp()
    store = hourly.HourlyStore(f"{root}/store")
    late = lines(spark, (3, 1, "en Late 5 1")).withColumn("file_modified", F.lit(NOON - dt.timedelta(days=4)))
    for chunk in (lines(spark, (1, 1, "en A 1 1")), late, lines(spark, (1, 1, "en A 1 1"))):
        chunk.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        hourly.start_hourly_stream(spark, f"{root}/landing", store).awaitTermination()
    assert {(r.hour, r.pageviews) for r in hourly.read_hourly(spark, store).collect()} == {("01", 1), ("03", 5)}


def test_request_stream_counts_every_late_record(spark):
    root = tempfile.mkdtemp()
    store = access.AccessCountsStore(f"{root}/store")

    def request(ts, received):
        return (ts, received, "edge", "192.0.2.1", "GET", "http://en.encyclo.example/wiki/A", 200, 5, None, None)

    for row in (request(NOON, NOON), request(NOON - dt.timedelta(days=3), NOON - dt.timedelta(days=3)),
                request(NOON - dt.timedelta(days=9), NOON - dt.timedelta(days=5)), request(NOON, NOON)):
        spark.createDataFrame([row], ACCESS_LOG).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        access.start_access_stream(spark, f"{root}/landing", store).awaitTermination()
    assert sorted(r.pageviews for r in access.read_counts(spark, store).collect()) == [1, 1]
    assert access.late_records(spark, store) == 1


@pytest.mark.parametrize(("raw", "title"), [("%EF%BF%BD%E9", None), ("%EF%BF%BD", "�"), ("caf%C3%A9", "Café")])
def test_only_valid_bytes_make_a_title(spark, raw, title):
    found = spark.createDataFrame([(raw,)], "t string").select(canonical_title(F.col("t"))[1])
    assert found.first()[0] == title


def test_csv_keeps_white_space_around_fields(spark):
    path = f"{tempfile.mkdtemp()}/out"
    write_csv(spark.createDataFrame([("\ten\t", " a ")], "p string, t string"), path)
    assert spark.read.option("header", "true").csv(path).collect() == [("\ten\t", " a ")]


def test_a_corrected_file_without_lines_leaves_nothing_behind(spark, tmp_path):
    # Made-up lines: one file has a reject, and both come again, one of them empty.
    table, quarantine = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    schema = "file_name string, file_modified timestamp_ntz, line_no long, value string"
    landed = dt.datetime(2010, 1, 2)
    names = [f"pagecounts-20100101-{hour}0000.gz" for hour in ("00", "01")]
    first = [(names[0], landed, 1, "en A 1 1"), (names[0], landed, 2, "broken"), (names[1], landed, 1, "en B 2 2")]
    ingest.ingest_lines(spark.createDataFrame(first, schema), table, quarantine, load=1)
    again = spark.createDataFrame([(names[1], landed, 1, "en B 3 3")], schema)
    files = spark.createDataFrame([(name,) for name in names], "file_name string")
    for _ in range(2):
        ingest.ingest_lines(again, table, quarantine, files, load=2)
        stored = ingest.read_lines_table(spark, table, ["file_name", "pageviews", "load"])
        assert [tuple(row) for row in stored.collect()] == [(names[1], 3, 2)]
        assert ingest.read_quarantine(spark, quarantine).count() == 0


def test_a_load_rewrites_only_the_loads_whose_files_come_again(spark, tmp_path, monkeypatch):
    table, quarantine = tmp_path / "lines", str(tmp_path / "quarantine")
    aside = []
    monkeypatch.setattr(ingest, "materialize", lambda df: aside.append(df.columns) or df)
    ingest.ingest_lines(lines(spark, (0, 1, "en A 1 10"), (0, 2, "en bad")), str(table), quarantine, load=1)
    first = set(table.rglob("*.parquet"))
    ingest.ingest_lines(lines(spark, (1, 1, "en B 2 10"), (2, 1, "en C 3 10")), str(table), quarantine, load=2)
    ingest.ingest_lines(lines(spark, (1, 1, "en D 4 10")), str(table), quarantine, load=3)
    assert first and first <= set(table.rglob("*.parquet"))
    assert not any("pagename" in columns for columns in aside)
    stored = ingest.read_lines_table(spark, str(table), ["hour", "pagename", "load"])
    assert sorted(tuple(row) for row in stored.collect()) == [("00", "A", 1), ("01", "D", 3), ("02", "C", 2)]
    assert ingest.read_quarantine(spark, quarantine).count() == 1


def test_published_boards_end_up_final(spark, sf0001, tmp_path):
    path = str(tmp_path / "boards")
    changes = ingest.leaderboard_corrections_day(spark, sf0001, out=path)
    final = top_pages_day(spark, sf0001).select("pagename", "projectcode", "year", "month", "day", "pageviews", "day_rank")
    stored = spark.read.schema(ingest.BOARD_SCHEMA).parquet(path).select(final.columns)
    assert changes.count() > 0 and sorted(stored.collect()) == sorted(final.collect())


def test_surges_are_runs_of_days_far_above_the_median(spark, tmp_path):
    # Made-up views of one page on ten delivered days; another page delivers the days it lacks.
    views = {1: 10, 2: 10, 3: 400, 4: 400, 5: 10, 7: 90, 8: 500, 9: 10, 10: 10}
    rows = [(f"pagecounts-201001{day:02}-000000.gz", 1, f"en A {n} 1") for day, n in views.items()]
    rows += [(f"pagecounts-201001{day:02}-000000.gz", 2, "en B 1 1") for day in range(1, 11)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(
        str(tmp_path / "pagecount_lines.parquet"))
    found = sorted(page_view_surges(spark, str(tmp_path)).collect())
    assert [(r.pagename, r.first_day.day, r.last_day.day, r.days, r.pageviews, r.peak_day.day, r.peak_views, r.usual_views)
            for r in found] == [("a", 3, 4, 2, 800, 3, 400, 10.0), ("a", 8, 8, 1, 500, 8, 500, 10.0)]
