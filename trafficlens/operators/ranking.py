"""Dense ranks of pages by views within a period, and top-k leaderboards.

Ranks are dense (ties share a rank, no gaps), highest views first, and are
computed across all projects of a period.

A plain window ``dense_rank() OVER (PARTITION BY period ...)`` puts a whole
period into one task: a whole year, or the one hour of a bot burst that holds
a large share of all lines.  Instead, ranks are computed on the *distinct view
counts* of each period and joined back:

1. ``values``: distinct ``(period, pageviews)`` pairs -- an aggregate with a
   map-side partial step, so a period's many equal counts collapse early;
2. a window over those values only.  Distinct positive counts summing to at
   most the period's total ``V`` number at most ``sqrt(2V)``, so no window
   partition grows with the number of pages;
3. an equi-join of the rows to their value's rank.  A hot ``(period, value)``
   key has exactly one row on the value side, which is what the adaptive
   skew-join split needs.

For a top-k cut, the value side is cut to ``k`` ranks first and the rows are
pre-filtered against a floor with one row per ranking group, so only leaderboard
candidates are shuffled.  The floor is broadcast if groups are calendar periods;
with other keys its size follows the data, and Spark chooses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.periods import HOUR, Grain, grain


def value_ranks(df: DataFrame, keys: list[str], rank_col: str,
                limit: int | None = None, measure: str = "pageviews") -> DataFrame:
    """Dense rank of each distinct ``measure`` value within ``keys``."""
    values = df.select(*keys, measure).distinct()
    order = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    ranked = values.withColumn(rank_col, F.dense_rank().over(order))
    if limit is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(limit))
    return ranked


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where null equals null; ``right``'s copies are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    condition = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, "inner").drop(*[f"_r_{c}" for c in cols])


def dense_rank_within(df: DataFrame, keys: list[str], rank_col: str,
                      limit: int | None = None, measure: str = "pageviews") -> DataFrame:
    """Add ``rank_col``: dense rank of ``measure`` (descending) within ``keys``.

    With ``limit``, keep only rows ranked ``<= limit`` -- all of them, ties
    included; rows are never cut to a count.  Columns keep their order with
    the rank appended.  Null keys form their own group and a null measure
    ranks last, as in a plain window.
    """
    ranked = value_ranks(df, keys, rank_col, limit, measure)
    rows = df
    if limit is not None:
        floor = ranked.groupBy(*keys).agg(F.min(measure).alias("_floor"),
                                          F.max(F.col(measure).isNull()).alias("_keeps_null"))
        rows = _join_on(df, F.broadcast(floor) if set(keys) <= set(HOUR.period_cols) else floor, keys)
        rows = rows.where((F.col(measure) >= F.col("_floor"))
                          | (F.col(measure).isNull() & F.col("_keeps_null"))).drop("_floor", "_keeps_null")
    joined = _join_on(rows, ranked, [*keys, measure])
    return joined.select(*df.columns, rank_col)


def with_rank(rollup_df: DataFrame, g: Grain | str, limit: int | None = None,
              rank_col: str | None = None) -> DataFrame:
    """Rank a rollup within its periods at grain ``g`` (all projects together)."""
    g = grain(g)
    return dense_rank_within(rollup_df, list(g.period_cols), rank_col or g.rank_col, limit)


def top_ranks(rollup_df: DataFrame, g: Grain | str, n: int = 200) -> DataFrame:
    """The leaderboard: rows holding the top ``n`` dense ranks of each period."""
    return with_rank(rollup_df, g, limit=n)


def narrow_leaderboard(board: DataFrame, rank_col: str, n: int = 25) -> DataFrame:
    """Cut a stored leaderboard to ranks ``1..n`` without ranking again."""
    return board.where(F.col(rank_col) <= F.lit(n))
