"""Pages read together and recommended pages, against plain Python and planted tastes."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import prod

import numpy as np
import pytest

from trafficlens.operators import itemsets
from trafficlens.operators.itemsets import frequent_sets
from trafficlens.operators.materialize import materialize


def test_frequent_sets_equal_all_combinations(spark):
    rng = random.Random(3)
    baskets = [set(rng.choices(range(25), [1 / (i + 1) for i in range(25)], k=rng.randint(1, 8))) for _ in range(150)]
    counts = Counter(c for basket in baskets for size in (1, 2, 3, 4) for c in combinations(sorted(basket), size))
    expected = {c: n for c, n in counts.items() if n >= 4 and len(c) > 1}
    rows = spark.createDataFrame([(i, item) for i, basket in enumerate(baskets) for item in basket], "basket int, item int")
    found = {tuple(row.items): (row.baskets, row.lift) for row in frequent_sets(rows, 4, 4).collect()}
    assert {c: n for c, (n, _) in found.items()} == expected and max(map(len, expected)) == 4
    for c, (n, lift) in found.items():
        assert lift == pytest.approx(n / 150 / prod(counts[item,] / 150 for item in c))
    assert frequent_sets(rows.where("false")).collect() == []


def test_sets_are_counted_by_number(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(itemsets, "materialize", lambda rows: stored.append(rows.schema.simpleString()) or materialize(rows))
    rows = spark.createDataFrame([(i, item) for i in range(3) for item in "cab"], "basket int, item string")
    assert ["a", "b", "c"] in [row["items"] for row in frequent_sets(rows).collect()]
    assert len(stored) == 4 and sum("string" in schema for schema in stored) == 2
