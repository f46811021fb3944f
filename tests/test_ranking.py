"""Rollups and dense ranks: merged spellings, byte maxima, ties, cascades, skewed periods."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trafficlens.functions.periods import DAY, HOUR, MONTH, YEAR
from trafficlens.operators.ranking import dense_rank_within, top_ranks, with_rank
from trafficlens.operators.rollups import rollup, rollups
from trafficlens.sources.lines import accepted_lines

# Fifteen lines of one hour in the snapshot format: related titles, several
# spellings of the same page, and many pages tied at one view.
ONE_HOUR = ["en Barack_Obama 997 123091092", "en Barack_Obama%27s_first_100_days 8 850127",
         "en Barack_Obama,_Jr 1 144103", "en Barack_Obama,_Sr. 37 938821",
         "en Barack_Obama_%22HOPE%22_poster 4 81005", "en Barack_Obama_%22Hope%22_poster 5 102081",
         "en Barack_Obama_(comic_character) 1 11142", "en Barack_Obama_(singer) 2 12110",
         "en Barack_Obama_2009_presidential_inauguration 18 1413722", "en Barack_Obama_Cabinet 1 70078",
         "en Barack_Obama_Presidency 1 6046", "en Barack_Obama_Sr. 11 230851",
         "en Barack_Obama_Supreme_Court_candidates 1 26309",
         "en Barack_Obama_citizenship_conspiracy_theories 17 816085",
         "en Barack_Obama_election_victory_speech,_2008 7 125683"]


def one_hour_rollup(spark):
    df = spark.createDataFrame([("pagecounts-20090430-230000.gz", v) for v in ONE_HOUR], "file_name string, value string")
    return rollup(accepted_lines(df), HOUR)


def test_merged_spellings_and_byte_maximum(spark):
    rows = {r.pagename: r for r in with_rank(one_hour_rollup(spark), HOUR).collect()}
    assert len(rows) == 13
    assert (rows["barack obama sr"].pageviews, rows["barack obama sr"].bytes) == (48, 938821)
    assert (rows["barack obama hope poster"].pageviews, rows["barack obama hope poster"].bytes) == (9, 102081)
    assert rows["barack obama"].hour_rank == 1 and rows["barack obama sr"].hour_rank == 2
    assert {r.hour_rank for r in rows.values() if r.pageviews == 1} == {9}


def test_cut_keeps_all_ties(spark):
    assert top_ranks(one_hour_rollup(spark), HOUR, 9).count() == 13
    assert top_ranks(one_hour_rollup(spark), HOUR, 8).count() == 8


def _random_rollup(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot period holds most rows, mostly tied at 1 or 2 views.
        hot = rnd.random() < 0.6
        year = "2010" if hot else rnd.choice(["2009", "2010"])
        month = "01" if hot else rnd.choice(["11", "12", "01"])
        views = rnd.choice([1, 2]) if hot else rnd.randint(1, 500)
        rows.append((f"p{i}", rnd.choice(["en", "de"]), year, month, views * 10, views))
    return spark.createDataFrame(rows, "pagename string, projectcode string, year string, month string, "
                                       "bytes bigint, pageviews bigint")


def test_ranks_equal_a_plain_window_even_with_a_hot_period(spark):
    df = _random_rollup(spark)
    ours = with_rank(df, MONTH)
    plain = df.withColumn("month_rank", F.dense_rank().over(
        Window.partitionBy("year", "month").orderBy(F.desc("pageviews"))))
    assert sorted(ours.collect()) == sorted(plain.collect())
    assert sorted(top_ranks(df, MONTH, 3).collect()) == sorted(plain.where("month_rank <= 3").collect())


def test_ranks_have_no_gaps(spark, sf0001):
    from trafficlens.plans.leaderboards import rank_day
    ranked = rank_day(spark, sf0001)
    per_day = ranked.groupBy(*DAY.period_cols).agg(F.max("day_rank").alias("top"),
                                                    F.countDistinct("pageviews").alias("values"))
    assert per_day.where(F.col("top") != F.col("values")).count() == 0


def test_cascaded_grains_equal_direct_aggregation(spark, sf0001):
    from trafficlens.plans.common import log_lines
    lines = log_lines(spark, sf0001)
    cascaded = rollups(lines)
    for g in (DAY, MONTH, YEAR):
        assert sorted(cascaded[g.name].collect()) == sorted(rollup(lines, g).collect())
    totals = {g: cascaded[g].agg(F.sum("pageviews")).first()[0] for g in cascaded}
    assert len(set(totals.values())) == 1


def test_project_leaderboard_partitions_by_project(spark):
    df = _random_rollup(spark, 500)
    ours = dense_rank_within(df, ["projectcode", "year", "month"], "r", limit=5)
    plain = df.withColumn("r", F.dense_rank().over(
        Window.partitionBy("projectcode", "year", "month").orderBy(F.desc("pageviews")))).where("r <= 5")
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_null_keys_and_views_rank_like_a_plain_window(spark):
    rows = [("a", None, 5), ("b", None, 5), ("c", None, None), ("d", "x", 3), ("e", "x", None), ("f", "x", 9)]
    df = spark.createDataFrame(rows, "pagename string, grp string, pageviews bigint")
    plain = df.withColumn("r", F.dense_rank().over(Window.partitionBy("grp").orderBy(F.desc("pageviews"))))
    assert sorted(dense_rank_within(df, ["grp"], "r").collect(), key=str) == sorted(plain.collect(), key=str)
    cut = sorted(dense_rank_within(df, ["grp"], "r", limit=2).collect(), key=str)
    assert cut == sorted(plain.where("r <= 2").collect(), key=str)
