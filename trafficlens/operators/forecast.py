"""Seasonal hourly forecasts: a page's level times its daily and weekly pattern.

For each page, from a zero-filled hourly series:

* ``level`` -- mean views per hour over the training span;
* ``hour_factor[h]`` -- mean views at hour-of-day ``h`` divided by the level;
* ``weekday_factor[d]`` -- mean views on weekday ``d`` divided by the level;

and the forecast for an hour is ``level * hour_factor * weekday_factor``.  All of
it is grouped aggregation keyed by page (plus hour-of-day or weekday), so pages
are fitted in parallel and no page's series is gathered in one place; a page has
at most one row per hour of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE = ["pagename", "projectcode"]


def fill_hours(series: DataFrame, first, last, keys: list[str] = PAGE) -> DataFrame:
    """Every hour from ``first`` to ``last`` for each page of ``series``, zeros filled in.

    Each page's calendar is generated with ``sequence`` (one row per hour of the
    span per page), then left-joined to its observed hours.
    """
    pages = series.select(*keys).distinct()
    hours = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 HOUR"))
    calendar = pages.select(*keys, F.explode(hours).alias("hour_start"))
    observed = series.select(*keys, "hour_start", "pageviews")
    filled = calendar.join(observed, on=[*keys, "hour_start"], how="left")
    return filled.withColumn("pageviews", F.coalesce(F.col("pageviews"), F.lit(0)).cast("double"))


def _hod(col: str = "hour_start"):
    return F.hour(col)


def _dow(col: str = "hour_start"):
    return F.dayofweek(col)


def fit_profiles(filled: DataFrame, keys: list[str] = PAGE) -> dict[str, DataFrame]:
    """Level, hour-of-day and weekday factors per page of a zero-filled hourly series."""
    level = filled.groupBy(*keys).agg(F.avg("pageviews").alias("level"))
    by_hour = filled.groupBy(*keys, _hod().alias("hod")).agg(F.avg("pageviews").alias("_h"))
    by_day = filled.groupBy(*keys, _dow().alias("dow")).agg(F.avg("pageviews").alias("_d"))
    safe = F.when(F.col("level") > 0, F.col("level"))
    hour_factor = by_hour.join(level, keys).select(*keys, "hod", F.coalesce(F.col("_h") / safe, F.lit(0.0))
                                                   .alias("hour_factor"))
    day_factor = by_day.join(level, keys).select(*keys, "dow", F.coalesce(F.col("_d") / safe, F.lit(0.0))
                                                 .alias("weekday_factor"))
    return {"level": level, "hour": hour_factor, "weekday": day_factor}


def forecast(profiles: dict[str, DataFrame], start, hours: int, keys: list[str] = PAGE) -> DataFrame:
    """Forecast views for ``hours`` hours from ``start`` for every fitted page.

    A weekday never seen in training (a span shorter than a week) gets factor 1.
    """
    span = F.sequence(F.lit(start), F.lit(start) + F.expr(f"INTERVAL {hours - 1} HOURS"),
                      F.expr("INTERVAL 1 HOUR"))
    future = profiles["level"].select(*keys, "level", F.explode(span).alias("hour_start"))
    future = future.withColumns({"hod": _hod(), "dow": _dow()})
    with_hour = future.join(profiles["hour"], on=[*keys, "hod"], how="left")
    with_day = with_hour.join(profiles["weekday"], on=[*keys, "dow"], how="left")
    value = (F.col("level") * F.coalesce(F.col("hour_factor"), F.lit(1.0))
             * F.coalesce(F.col("weekday_factor"), F.lit(1.0)))
    return with_day.select(*keys, "hour_start", value.alias("forecast_views"))
