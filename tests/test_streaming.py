"""Streams: stop and restart, replayed batches, late files, repeated records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from trafficlens.functions.periods import HOUR
from trafficlens.operators.ranking import top_ranks
from trafficlens.operators.rollups import rollup
from trafficlens.sources.lines import accepted_lines
from trafficlens.streaming.access import AccessCountsStore, late_records, read_counts, start_access_stream
from trafficlens.streaming.hourly import HourlyStore, apply_batch, read_hourly, read_leaderboard
from trafficlens.streaming.hourly import start_hourly_stream
from trafficlens.streaming.sessions import SessionStore, read_sessions, start_session_stream
from trafficlens.tables import ACCESS_LOG, PAGECOUNT_LINES

# Made-up snapshot lines for the test: two hours, a late file for the first
# hour, a chunk delivered twice and a malformed line.
CHUNK_A = [("pagecounts-20100101-000000.gz", "2010-01-01 01:05:00", 1, "en Foo 5 50"),
           ("pagecounts-20100101-000000.gz", "2010-01-01 01:05:00", 2, "en Bar 3 30"),
           ("pagecounts-20100101-000000.gz", "2010-01-01 01:05:00", 3, "en Bad x 1")]
CHUNK_B = [("pagecounts-20100101-010000.gz", "2010-01-01 02:05:00", 1, "de Foo 7 70"),
           ("pagecounts-20100101-000000.gz", "2010-01-01 01:05:00", 1, "en Foo 5 50")]
CHUNK_C = [("pagecounts-20100101-000000.txt", "2010-01-02 09:00:00", 1, "en foo 4 90"),
           ("pagecounts-20100101-010000.gz", "2010-01-01 02:05:00", 1, "de Foo 7 70")]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, m string, line_no bigint, value string")
    return df.select("file_name", F.col("m").cast("timestamp_ntz").alias("file_modified"), "line_no", "value")


def _land(spark, folder, name, rows):
    _frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _expected(spark, rows):
    lines = _frame(spark, rows).dropDuplicates(["file_name", "line_no"])
    return rollup(accepted_lines(lines.select("file_name", "value"), on_malformed="drop"), HOUR)


def test_hourly_stream_survives_restart_and_late_files(spark):
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    store = HourlyStore(os.path.join(root, "store"))
    _land(spark, landing, "a", CHUNK_A)
    start_hourly_stream(spark, f"{landing}/*", store, leaderboard=True).awaitTermination()
    _land(spark, landing, "b", CHUNK_B)
    _land(spark, landing, "c", CHUNK_C)
    start_hourly_stream(spark, f"{landing}/*", store, leaderboard=True).awaitTermination()
    everything = CHUNK_A + CHUNK_B + CHUNK_C
    assert sorted(read_hourly(spark, store).collect()) == sorted(_expected(spark, everything).collect())
    foo = read_hourly(spark, store).where("pagename = 'foo' and projectcode = 'en'").first()
    assert (foo.pageviews, foo.bytes) == (9, 90)
    expected_board = top_ranks(_expected(spark, everything), HOUR, 200)
    assert sorted(read_leaderboard(spark, store).collect()) == sorted(expected_board.collect())


def test_replayed_batch_is_not_counted_twice(spark):
    store = HourlyStore(tempfile.mkdtemp())
    batch = _frame(spark, CHUNK_A)
    apply_batch(batch, 0, store, leaderboard=False)
    apply_batch(batch, 0, store, leaderboard=False)
    assert sorted(read_hourly(spark, store).collect()) == sorted(_expected(spark, CHUNK_A).collect())


# Made-up request records: a relay retry, a late arrival, a non-article URL.
REQUESTS = [
    ("2010-01-01 00:10:00", "2010-01-01 00:10:01", "http://en.encyclo.example/wiki/Foo", 100),
    ("2010-01-01 00:10:00", "2010-01-01 00:10:01", "http://en.encyclo.example/wiki/Foo", 100),
    ("2010-01-01 00:20:00", "2010-01-01 05:00:00", "http://en.encyclo.example/wiki/Foo", 100),
    ("2010-01-01 00:30:00", "2010-01-01 00:30:02", "http://en.m.encyclo.example/wiki/Foo", 100),
    ("2010-01-01 01:30:00", "2010-01-01 01:30:02", "http://de.encyclo.example/wiki/Bar?x=1", None),
]


def test_access_stream_dedupes_and_counts_lateness(spark):
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    rows = [(ts, recv, "cache1", "192.0.2.1", "GET", url, 200, b, None, None) for ts, recv, url, b in REQUESTS]
    df = spark.createDataFrame(rows, "ts string, received_at string, edge_host string, client_ip string, method string, "
                                     "url string, status int, bytes bigint, referer string, user_agent string")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz")) \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).select(*ACCESS_LOG.fieldNames())
    df.where("received_at < '2010-01-01 01:00:00'").coalesce(1).write.parquet(os.path.join(landing, "a"))
    store = AccessCountsStore(os.path.join(root, "store"))
    start_access_stream(spark, f"{landing}/*", store).awaitTermination()
    df.where("received_at >= '2010-01-01 01:00:00'").coalesce(1).write.parquet(os.path.join(landing, "b"))
    start_access_stream(spark, f"{landing}/*", store).awaitTermination()
    got = {(r.projectcode, r.pagename): (r.pageviews, r.bytes) for r in read_counts(spark, store).collect()}
    assert got == {("en", "Foo"): (1, 100), ("de", "Bar"): (1, 0)}
    assert late_records(spark, store) == 1
    assert PAGECOUNT_LINES is not None


def test_sessions_end_and_are_joined_by_a_late_request(spark):
    """Requests are made up: times of one client, which arrive in three loads, the last with a repeated record."""
    root = tempfile.mkdtemp()
    landing, store = os.path.join(root, "landing"), SessionStore(os.path.join(root, "store"))

    def load(name: str, *requests: tuple[str, str]) -> list[tuple]:
        rows = [(f"2010-01-{ts}", f"2010-01-{received}", "cache1", "192.0.2.1", "GET", "/", 200, 1, None, None)
                for ts, received in requests]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ACCESS_LOG.names))
        df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCESS_LOG)).coalesce(1).write.parquet(
            os.path.join(landing, name))
        start_session_stream(spark, f"{landing}/*", store).awaitTermination()
        return [(str(r.session_start)[8:16], str(r.session_end)[8:16], r.requests, r.late_requests, r.state)
                for r in read_sessions(spark, store).orderBy("session_start").collect()]

    assert load("a", ("01 23:20", "01 23:20"), ("01 23:40", "01 23:41")) == [("01 23:20", "01 23:40", 2, 0, "open")]
    assert load("b", ("02 00:30", "02 00:30")) == [("01 23:20", "01 23:40", 2, 0, "ended"), ("02 00:30", "02 00:30", 1, 0, "open")]
    assert load("c", ("02 00:05", "03 09:00"), ("01 23:20", "01 23:20")) == [("01 23:20", "02 00:30", 4, 1, "open")]
