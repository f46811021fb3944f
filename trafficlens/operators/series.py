"""Chart preparation: labels, series keys and period start times.

Leaderboards are cut to a chart depth without re-ranking, each row gets the
start of its period as a timestamp, blank titles are labelled, and a series
key ``<title>_<project>`` names the line it belongs to.  Rows are never merged:
a labelled blank title and a real ``main page`` stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.periods import GRAINS, period_start
from trafficlens.operators.ranking import narrow_leaderboard

BLANK_LABEL = "main page"


def blank_labelled(title: Column, label: str = BLANK_LABEL) -> Column:
    """``label`` where the title is empty or null; every other title unchanged."""
    return F.when(title.isNull() | (title == F.lit("")), F.lit(label)).otherwise(title)


def label_blank_titles(board: DataFrame, col: str = "pagename", label: str = BLANK_LABEL) -> DataFrame:
    """Replace empty or null titles by ``label`` without re-aggregating or re-ranking."""
    return board.withColumn(col, blank_labelled(F.col(col), label))


def series_key(title: Column, project: Column) -> Column:
    """``<title>_<project>``, concatenated exactly."""
    return F.concat(title, F.lit("_"), project)


def chart_series(boards: dict[str, DataFrame], n: int = 25, label: str = BLANK_LABEL) -> DataFrame:
    """``(grain, time, pagename_projectcode, pageviews)`` for ranks ``1..n`` of each board.

    ``boards`` maps grain names to leaderboards (as read back from CSV).
    """
    out = None
    for g in GRAINS:
        if g.name not in boards:
            continue
        board = narrow_leaderboard(boards[g.name], g.rank_col, n)
        part = board.select(
            F.lit(g.name).alias("grain"),
            period_start(g).alias("time"),
            series_key(blank_labelled(F.col("pagename"), label), F.col("projectcode")).alias("pagename_projectcode"),
            "pageviews")
        out = part if out is None else out.unionByName(part)
    return out
