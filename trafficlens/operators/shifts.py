"""Finding the days on which a series changed its level for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_DAYS = 7
#: What another stretch costs, in squared differences of logarithms.
STRETCH_COST = 5.0
#: Costs closer than this are equal.
EQUAL = 1e-9


def best_divisions(logs: np.ndarray) -> np.ndarray:
    """Where the cheapest division of each row into stretches begins a new one (a mark per day).

    Rows are divided from the last day backwards: ``cost[:, i]`` is the least
    cost of the days from ``i`` on.  Of equal costs fewer stretches win, then the
    earlier start of the next stretch.
    """
    rows, days = logs.shape
    logs = logs - logs.mean(axis=1, keepdims=True)       # small numbers lose less to rounding
    sums = np.pad(np.cumsum(logs, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(logs * logs, axis=1), ((0, 0), (1, 0)))
    cost, stretches = np.full((rows, days + 1), np.inf), np.zeros((rows, days + 1), int)
    following = np.full((rows, days + 1), days)
    cost[:, days] = -STRETCH_COST
    every = np.arange(rows)
    for begin in range(days - LEAST_DAYS, -1, -1):
        ends = np.array([end for end in range(begin + LEAST_DAYS, days + 1) if end == days or end <= days - LEAST_DAYS])
        total = sums[:, ends] - sums[:, [begin]]
        spread = squares[:, ends] - squares[:, [begin]] - total * total / (ends - begin)
        costs = np.maximum(spread, 0) + STRETCH_COST + cost[:, ends]
        equal = costs <= costs.min(axis=1, keepdims=True) + EQUAL
        fewest = np.where(equal, stretches[:, ends], days).argmin(axis=1)      # the first of them is the earliest
        cost[:, begin], stretches[:, begin] = costs[every, fewest], stretches[every, ends[fewest]] + 1
        following[:, begin] = ends[fewest]
    marks, at = np.zeros((rows, days + 1), bool), np.zeros(rows, int)
    while (at < days).any():
        at = following[every, at]
        marks[every, at] = True
    return marks[:, :days]


def level_shifts(days: Column, views: Column, delivered: int) -> Column:
    """For each new stretch of a series: its first ``day`` (a number) and the mean views before and after.

    ``days`` are the numbers, from 0, of the days that have ``views``; the others
    of the ``delivered`` days have none.
    """
    kind = "array<struct<day:int,views_before:double,views_after:double>>"

    @F.arrow_udf(kind)
    def shifts(all_days: pa.Array, all_views: pa.Array) -> pa.Array:
        series = np.zeros((len(all_days), delivered))
        rows = np.repeat(np.arange(len(all_days)), np.diff(all_days.offsets.to_numpy()))
        series[rows, all_days.flatten().to_numpy()] = np.maximum(all_views.flatten().to_numpy(), 0)
        logs = np.log1p(series)
        found: list[list[dict]] = [[] for _ in range(len(series))]
        # A second stretch costs more than it can save where all days together differ by less.
        uneven = np.flatnonzero(logs.var(axis=1) * delivered >= STRETCH_COST - EQUAL) if delivered >= 2 * LEAST_DAYS else []
        for row, marks in zip(uneven, best_divisions(logs[uneven]) if len(uneven) else [], strict=True):
            edges = [0, *np.flatnonzero(marks).tolist(), delivered]
            means = [series[row, low:high].mean() for low, high in zip(edges, edges[1:], strict=False)]
            found[row] = [{"day": day, "views_before": before, "views_after": after}
                          for day, before, after in zip(edges[1:-1], means, means[1:], strict=False)]
        return pa.array(found, pa.list_(pa.struct([("day", pa.int32()), ("views_before", pa.float64()),
                                                   ("views_after", pa.float64())])))

    return shifts(days, views)
