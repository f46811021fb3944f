"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from trafficlens.plans import analytics, leaderboards
from trafficlens.plans.common import log_lines


def test_distinct_titles_within_five_percent(spark, sf001):
    est = analytics.approx_distinct_titles_per_day(spark, sf001)
    exact = log_lines(spark, sf001).groupBy("projectcode", "year", "month", "day").agg(
        F.countDistinct("pagename").alias("n"))
    joined = est.join(exact, ["projectcode", "year", "month", "day"], "full")
    assert joined.where(F.col("n").isNull() | F.col("titles_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("titles_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quantiles_within_one_percent_rank(spark, sf001):
    q = analytics.approx_view_quantiles(spark, sf001).toPandas().set_index("projectcode")
    hourly = leaderboards.rollup_hour(spark, sf001).select("projectcode", "pageviews").toPandas()
    for project, views in hourly.groupby("projectcode").pageviews:
        row = q.loc[project]
        assert row.hour_rows == len(views)
        for level, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert (views <= v).mean() >= level - 0.01
            assert (views < v).mean() <= level + 0.01


def test_heavy_hitters_bounds(spark, sf001):
    got = analytics.approx_top_pages_month(spark, sf001).toPandas()
    monthly = leaderboards.rollup_month(spark, sf001).toPandas()
    monthly["share"] = monthly.pageviews / monthly.groupby(["year", "month"]).pageviews.transform("sum")
    key = ["pagename", "projectcode", "year", "month"]
    merged = monthly.merge(got, on=key, how="left", indicator=True)
    assert (merged[merged.share >= 0.002]._merge == "both").all()
    assert (merged[merged.share < 0.001]._merge == "left_only").all()
    hits = merged[merged._merge == "both"]
    assert ((hits.pageviews_estimate - hits.pageviews).abs() <= 0.01 * hits.pageviews).all()
