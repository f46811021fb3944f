"""Level shifts against trying every division of short made-up series."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.shifts import level_shifts


def divisions(begin: int, days: int):
    """All ways to divide the days from ``begin`` on into stretches of at least seven days, by their starts."""
    if days - begin >= 7:
        yield (begin,)
    for end in range(begin + 7, days - 6):
        for rest in divisions(end, days):
            yield (begin, *rest)


def cheapest(series: list[int]) -> tuple[int, ...]:
    logs = [math.log1p(v) for v in series]

    def cost(starts):
        total = 5 * (len(starts) - 1)
        for low, high in zip(starts, (*starts[1:], len(series)), strict=True):
            mean = sum(logs[low:high]) / (high - low)
            total += sum((v - mean) ** 2 for v in logs[low:high])
        return total

    every = [(cost(starts), starts) for starts in divisions(0, len(series))]
    least = min(every)[0]
    return min((len(starts), starts) for c, starts in every if c < least + 1e-9)[1]


@pytest.mark.parametrize("days", [14, 33])
def test_divisions_match_trying_all(spark, days):
    rng = random.Random(days)
    series = [[5] * days, [0] * days, [0] * (days // 2) + [900] * (days - days // 2)]
    for _ in range(40):
        level, values = 10, []
        for day in range(days):
            level = rng.choice([0, 3, 40, 900]) if day % 6 == 0 and rng.random() < 0.6 else level
            values.append(int(level * rng.uniform(0.5, 1.5)))
        series.append(values)
    rows = [(i, [d for d, v in enumerate(values) if v], [v for v in values if v]) for i, values in enumerate(series)]
    shifts = level_shifts(F.col("days"), F.col("views"), days)
    found: dict = {i: [] for i in range(len(series))}
    for row in spark.createDataFrame(rows, "id int, days array<int>, views array<long>").select("id", F.inline(shifts)).collect():
        found[row.id].append((row.day, row.views_before, row.views_after))
    for i, values in enumerate(series):
        edges = [*cheapest(values), days]
        means = [sum(values[low:high]) / (high - low) for low, high in zip(edges, edges[1:])]
        assert found[i] == [(day, pytest.approx(a), pytest.approx(b)) for day, a, b in zip(edges[1:-1], means, means[1:])]


def test_too_few_days_have_one_stretch(spark):
    frame = spark.createDataFrame([([0], [10_000])], "days array<int>, views array<long>")
    assert frame.select(F.inline(level_shifts(F.col("days"), F.col("views"), 13))).collect() == []
