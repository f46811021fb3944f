"""Time periods: the stamp in a snapshot file name and the four grains.

A snapshot file is named ``pagecounts-YYYYMMDD-HHMMSS<suffix>``; the name is
the only place its hour is stated.  Periods are kept as the zero-padded
strings written in the name (``2010``, ``01``), because that is how the
leaderboards group, store and export them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First match of 8 digits, a hyphen and 6 digits: YYYYMMDD-HHMMSS.  Minutes and
#: seconds are matched but ignored, so ``-000001`` is hour 00.
STAMP_PATTERN = r"\d{8}-\d{6}"

#: Where each period string sits inside the stamp: (1-based start, length).
STAMP_SLICES = {"year": (1, 4), "month": (5, 2), "day": (7, 2), "hour": (10, 2)}

PERIOD_COLUMNS = ("year", "month", "day", "hour")


@dataclass(frozen=True)
class Grain:
    """One level of the time hierarchy year > month > day > hour."""

    name: str            # 'hour', 'day', 'month', 'year'
    period_cols: tuple   # the prefix of PERIOD_COLUMNS that identifies a period
    rank_col: str        # name of the rank column on its leaderboard
    folder: str          # folder name of its exported leaderboard


HOUR = Grain("hour", ("year", "month", "day", "hour"), "hour_rank", "hourly")
DAY = Grain("day", ("year", "month", "day"), "day_rank", "daily")
MONTH = Grain("month", ("year", "month"), "month_rank", "monthly")
YEAR = Grain("year", ("year",), "year_rank", "yearly")

#: Finest first: each grain's periods are a prefix of the previous grain's.
GRAINS = (HOUR, DAY, MONTH, YEAR)
GRAIN_BY_NAME = {g.name: g for g in GRAINS}


def grain(name_or_grain) -> Grain:
    return name_or_grain if isinstance(name_or_grain, Grain) else GRAIN_BY_NAME[name_or_grain]


def stamp(file_name: Column) -> Column:
    """The ``YYYYMMDD-HHMMSS`` stamp in a file name, null when there is none."""
    return F.nullif(F.regexp_extract(file_name, STAMP_PATTERN, 0), F.lit(""))


def with_periods(df, file_col: str = "file_name"):
    """Add ``year, month, day, hour`` from the stamp in ``file_col``.

    A name without a stamp (``md5sums.txt``) gets nulls; no time zone shift is
    applied and the date is not validated.  The name is matched once per row.
    """
    with_stamp = df.withColumn("_stamp", stamp(F.col(file_col)))
    parts = {p: F.substring(F.col("_stamp"), *STAMP_SLICES[p]) for p in PERIOD_COLUMNS}
    return with_stamp.withColumns(parts).drop("_stamp")


def period_start(g, year="year", month="month", day="day", hour="hour") -> Column:
    """Start of the period at grain ``g`` as a ``timestamp_ntz``.

    Period strings are read as decimal integers (``01`` and ``1`` agree);
    grains coarser than hour use day 1, month 1 and hour 0 as needed.
    """
    g = grain(g)
    y = F.col(year).cast("int")
    m = F.col(month).cast("int") if "month" in g.period_cols else F.lit(1)
    d = F.col(day).cast("int") if "day" in g.period_cols else F.lit(1)
    h = F.col(hour).cast("int") if "hour" in g.period_cols else F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, h, F.lit(0), F.lit(0))


def hour_start_of_stamp(file_col: str = "file_name") -> Column:
    """The hour a file name stamps, as ``timestamp_ntz``.

    Null without a stamp, and null when the stamp is not a valid date.
    """
    s = stamp(F.col(file_col))
    return F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"), F.substring(s, 10, 2).cast("int"), F.lit(0), F.lit(0))
