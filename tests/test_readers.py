"""Importance, returning clients and similar titles against plain Python and exact SQL."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from trafficlens.operators import importance
from trafficlens.operators.importance import page_importance
from trafficlens.operators.materialize import materialize
from trafficlens.operators.similar import similar_titles, unit_vectors


def test_importance_solves_the_readers_rules(spark):
    rng = np.random.default_rng(6)
    views = rng.integers(1, 50, 30)
    steps = np.where(rng.random((30, 30)) < 0.15, rng.integers(1, 9, (30, 30)), 0)
    steps[:6] = 0                                                            # pages that no step leaves
    np.fill_diagonal(steps, 0)
    base, leaving = views / views.sum(), steps.sum(axis=1)
    follow = np.where(leaving[:, None] > 0, 0.85 * steps / np.maximum(leaving, 1)[:, None], 0)
    jump = np.where(leaving > 0, 0.15, 1.0)
    values, vectors = np.linalg.eig((follow + jump[:, None] * base).T)
    exact = np.real(vectors[:, np.argmax(np.real(values))])
    pages = spark.createDataFrame([(i, int(v)) for i, v in enumerate(views)], "page int, views long")
    links = spark.createDataFrame([(int(a), int(b), float(steps[a, b] / leaving[a])) for a, b in np.argwhere(steps)],
                                  "from int, to int, share double")
    found = {row.page: row.importance for row in page_importance(pages, links).collect()}
    assert [found[i] for i in range(30)] == pytest.approx((exact / exact.sum()).tolist(), rel=1e-3)
    alone = page_importance(pages, links.filter("false")).collect()
    assert {row.page: row.importance for row in alone} == pytest.approx(dict(enumerate(base)))
    assert page_importance(pages.filter("false"), links.filter("false")).collect() == []


def test_titles_stay_out_of_the_iterations(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(importance, "materialize", lambda rows: stored.append(rows.schema.simpleString()) or materialize(rows))
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "from string, to string, share double")
    found = page_importance(spark.createDataFrame([("a", 1), ("b", 1)], "page string, views long"), links).collect()
    assert {row.page: round(row.importance, 3) for row in found} == {"a": 0.5, "b": 0.5}
    assert len(stored) > 2 and sum("string" in schema for schema in stored) == 1


def test_similar_titles_match_all_cosines(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(60)]
    often = [1 / (i + 1) for i in range(60)]
    titles = {f"{i} " + " ".join(rng.choices(words, often, k=rng.randint(0, 6))): rng.randint(1, 9) for i in range(400)}
    rows = [(title, docs, title.split()[1:]) for title, docs in titles.items()]
    spread, total = Counter(), sum(titles.values())
    for _, docs, tokens in rows:
        spread.update(dict.fromkeys(tokens, docs))
    vectors = {}
    for title, _, tokens in rows:
        vector = {t: n * math.log((total + 1) / (spread[t] + 1)) for t, n in Counter(tokens).items()}
        length = math.sqrt(sum(v * v for v in vector.values()))
        if length:
            vectors[title] = {t: v / length for t, v in vector.items()}
    asked = [title for title, *_ in rows[:50]] + ["unknown"]
    expected = {}
    for title in set(asked) & set(vectors):
        near = sorted((-round(sum(v * other.get(t, 0) for t, v in vectors[title].items()), 6), name)
                      for name, other in vectors.items() if name != title)
        expected[title] = [-cosine for cosine, _ in near if cosine <= -0.5][:10]
    stored = unit_vectors(spark.createDataFrame(rows, "pagename string, docs long, tokens array<string>"))
    found: dict = {}
    for row in similar_titles(spark.createDataFrame([(t,) for t in asked], "pagename string"), stored).sort("similar_rank").collect():
        assert row.similarity == pytest.approx(sum(v * vectors[row.similar_pagename].get(t, 0) for t, v in vectors[row.pagename].items()))
        found.setdefault(row.pagename, []).append(round(row.similarity, 6))
    assert found == {title: cosines for title, cosines in expected.items() if cosines} and len(found) > 30
