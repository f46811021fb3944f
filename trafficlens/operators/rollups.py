"""Rolling page views up by page and period.

A page is the pair ``(pagename, projectcode)`` after title cleaning, so
spellings that clean to the same title merge.  Each rollup sums ``pageviews``
and keeps the **largest** ``bytes`` seen on any single line of the group.
Both measures are associative, so a coarser grain can be computed from a finer
rollup instead of from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.periods import DAY, GRAINS, HOUR, MONTH, YEAR, Grain, grain
from trafficlens.operators.materialize import materialize

PAGE = ("pagename", "projectcode")


def rollup(df: DataFrame, g: Grain | str) -> DataFrame:
    """Total views per page and period at grain ``g``.

    ``df`` may be accepted lines or a finer rollup.  Columns are
    ``pagename, projectcode, <period columns>, bytes, pageviews``.  Spark plans
    a partial aggregate before the shuffle, so a hot key (a blank title, a
    bot burst) is reduced map-side.
    """
    g = grain(g)
    return (df.groupBy(*PAGE, *g.period_cols)
            .agg(F.max("bytes").alias("bytes"), F.sum("pageviews").alias("pageviews")))


def rollups(lines: DataFrame, store: bool = False) -> dict[str, DataFrame]:
    """All four rollups, sharing the work between grains.

    Without ``store`` the hourly rollup is hash-partitioned by page once, and
    day, month and year are computed from it in place without another shuffle.
    A page key holds at most one row per hour of the span, so this partitioning
    cannot be skewed by data volume.

    With ``store`` the hourly and daily rollups are each computed once and
    shared by all that read them.  Month and year come from the daily one, with
    one small shuffle each after a partial aggregate.
    """
    if store:
        hourly = materialize(rollup(lines, HOUR))
        daily = materialize(rollup(hourly, DAY))
        return {HOUR.name: hourly, DAY.name: daily, MONTH.name: rollup(daily, MONTH), YEAR.name: rollup(daily, YEAR)}
    hourly = rollup(lines, HOUR).repartition(*PAGE)
    daily = rollup(hourly, DAY)
    monthly = rollup(daily, MONTH)
    return {HOUR.name: hourly, DAY.name: daily, MONTH.name: monthly, YEAR.name: rollup(monthly, YEAR)}


def tag_grain(df: DataFrame, g: Grain | str, extra: tuple = ()) -> DataFrame:
    """A rollup in the common all-grains layout: ``grain`` first, finer periods null."""
    g = grain(g)
    periods = [F.col(p) if p in g.period_cols else F.lit(None).cast("string").alias(p)
               for p in GRAINS[0].period_cols]
    return df.select(F.lit(g.name).alias("grain"), *PAGE, *periods, "bytes", "pageviews", *extra)
