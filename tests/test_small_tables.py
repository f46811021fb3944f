"""Text features and models over small made-up tables whose results follow by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from trafficlens.plans import exports, text
from trafficlens.tables import PAGECOUNT_LINES


def write_tables(spark, folder, rows) -> str:
    """Made-up lines: (day of January 2010, hour, line number, text)."""
    lines = [(f"pagecounts-201001{day:02}-{hour:02}0000.gz", dt.datetime(2010, 2, 1), at, line)
             for day, hour, at, line in rows]
    spark.createDataFrame(lines, PAGECOUNT_LINES).write.parquet(f"{folder}/pagecount_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def titles(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("titles"), [
        (4, 0, 1, "en river 5 10"), (4, 1, 1, "en river 6 10"), (4, 0, 2, "en the_river_stone_river 7 10"),
        (4, 0, 3, "en %E3%81 8 10")])


def test_terms_are_counted_per_hourly_row_and_weighted_by_all_rows(spark, titles):
    river, stone = math.log(5 / 4), math.log(5 / 2)
    rows = sorted((r.pagename, r.hour, r.tf, round(r.idf, 9), round(r.weight, 9))
                  for r in text.tf_idf(spark, titles).collect())
    long_title = rows[-1][0]
    assert rows == sorted([("river", "00", 1, round(river, 9), round(river, 9)),
                           ("river", "01", 1, round(river, 9), round(river, 9)),
                           (long_title, "00", 2, round(river, 9), round(2 * river, 9)),
                           (long_title, "00", 1, round(stone, 9), round(stone, 9))])
    assert sorted((r.pagename, r.hour, r.tf) for r in text.term_frequency(spark, titles).collect()) == sorted(
        row[:3] for row in rows)


def test_a_title_counts_once_for_each_of_its_terms(spark, titles):
    rows = [(r.year, r.month, r.token, r.pageviews, r.pages, r.term_rank) for r in text.top_terms_month(spark, titles).collect()]
    assert sorted(rows) == [("2010", "01", "river", 18, 2, 1), ("2010", "01", "stone", 7, 1, 2)]


def test_exported_features_are_json_per_leaderboard_row(spark, titles, tmp_path):
    river, stone = math.log(5 / 4), math.log(5 / 2)
    rows = exports.export_hourly_features(spark, titles, f"{tmp_path}/hourly").collect()
    found = {(row.hour, row.hour_rank): row for row in rows}
    assert len(rows) == 4 and {key: row.pageviews for key, row in found.items()} == {
        ("00", "1"): "8", ("00", "2"): "7", ("00", "3"): "5", ("01", "1"): "6"}
    blank, long_title, short = found["00", "1"], found["00", "2"], found["00", "3"]
    assert [json.loads(blank[name]) for name in ("rawTokens", "tokens", "rawFeatures", "features")] == [[], [], {}, {}]
    assert json.loads(long_title.rawTokens) == ["the", "river", "stone", "river"]
    assert json.loads(long_title.tokens) == ["river", "stone", "river"]
    (bucket, count), = json.loads(short.rawFeatures).items()
    counts, weights = json.loads(long_title.rawFeatures), json.loads(long_title.features)
    assert count == 1 and counts.pop(bucket) == 2 and list(counts.values()) == [1]
    assert weights.pop(bucket) == pytest.approx(2 * river) and list(weights.values()) == [pytest.approx(stone)]
    assert json.loads(short.features) == {bucket: pytest.approx(river)}
