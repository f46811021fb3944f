"""Models judged on held-out data with a known structure (all inputs made up for the test)."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from trafficlens.operators import forecast as FC


def _seasonal_series(spark, weeks: int):
    start = datetime(2010, 1, 4)
    rows = []
    for i in range(weeks * 7 * 24):
        t = start + timedelta(hours=i)
        day_shape = 3.0 if 9 <= t.hour <= 17 else 1.0
        week_shape = 0.5 if t.weekday() >= 5 else 1.0
        noise = 1.0 + 0.05 * ((i * 7919) % 11 - 5) / 5
        rows.append(("page", "en", t, int(round(100 * day_shape * week_shape * noise))))
    return spark.createDataFrame(rows, "pagename string, projectcode string, hour_start timestamp_ntz, pageviews bigint")


def test_forecast_beats_the_flat_mean_on_a_held_out_week(spark):
    series = _seasonal_series(spark, 4)
    cut = datetime(2010, 1, 25)
    train = FC.fill_hours(series.where(F.col("hour_start") < F.lit(cut)), datetime(2010, 1, 4), cut - timedelta(hours=1))
    held_out = series.where(F.col("hour_start") >= F.lit(cut))
    predicted = FC.forecast(FC.fit_profiles(train), cut, 168)
    joined = predicted.join(held_out, ["pagename", "projectcode", "hour_start"])
    assert joined.count() == 168
    mean = train.agg(F.avg("pageviews")).first()[0]
    errors = joined.agg(F.avg(F.abs(F.col("forecast_views") - F.col("pageviews"))).alias("model"),
                        F.avg(F.abs(F.lit(mean) - F.col("pageviews"))).alias("flat")).first()
    assert errors.model < 0.25 * errors.flat


def _grouped_titles(spark):
    groups = {0: ["river", "bridge", "harbor", "canal"], 1: ["violin", "piano", "opera", "sonata"],
              2: ["comet", "planet", "galaxy", "nebula"]}
    rows = []
    for label, words in groups.items():
        for i in range(30):
            title = " ".join(words[(i + j) % 4] for j in range(3))
            rows.append((f"{title} {i}", label))
    return spark.createDataFrame(rows, "pagename string, label int")
