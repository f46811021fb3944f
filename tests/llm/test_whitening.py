"""Whitened embeddings against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from trafficlens.llm.whitening import leading_pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up(count: int, width: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((count, width)) * np.linspace(0.2, 1.5, width)).astype(np.float32)


def test_coordinates_match_a_full_decomposition(spark):
    data = made_up(400, 12)
    data[7] = data[8]
    odd = [(None, [0.5] * 12), (900, None), (901, [0.1] * 11 + [None]), (902, [0.1] * 11 + [float("nan")]),
           (903, [float("inf")] * 12), (904, [0.1]), (905, [])]
    rows = [(i, row.tolist()) for i, row in enumerate(data)] + odd
    frame = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)
    found = whiten(frame, components=3).collect()
    grid = np.floor(1024 * np.vstack([data, np.full(12, 0.5)]).astype(float)).astype(int) + 100_000
    n, sums = len(grid), grid.sum(axis=0)
    assert len(found) == 3 * n and {row.n for row in found} == {n}
    centred = (n * grid - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for row in found:
        at = -row.component
        own = n - 1 if row.vec_id is None else row.vec_id
        assert int(row.deviation) == sum(int(v) ** 2 for v in n * grid[own] - sums)
        assert abs(row.whitened) == pytest.approx(abs(centred[own] @ axes[:, at]) / np.sqrt(values[at]), abs=1e-9)
        assert row.explained == pytest.approx(values[at] / values.sum())
        assert row.identity_error < 1e-12


@pytest.mark.parametrize("values", [[5.0] * 40, [9, 9, 9, 4, 4, *[0] * 35], [*range(40, 0, -1)],
                                    [1 + k / 1e6 for k in range(200)]])
def test_equal_and_close_eigenvalues_are_found(values):
    axes, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (axes * np.array(values)) @ axes.T
    found, vectors = leading_pairs(lambda columns: matrix @ columns, len(values), 5)
    assert found == pytest.approx(sorted(values, reverse=True)[:5], rel=1e-12, abs=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-12


def test_few_or_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(1, [0.5, 0.25], ""), (1, [0.5, 0.25], "")], SCHEMA)).collect()
    assert [(row.whitened, row.explained, row.deviation, row.identity_error) for row in same] == [(None, 0, 0, 0)] * 4
    line = whiten(spark.createDataFrame([(i, [i / 4, 0.5, 0.5], "") for i in range(3)], SCHEMA)).collect()
    assert sorted(round(row.explained, 9) for row in line) == [0] * 6 + [1] * 3
    assert all((row.whitened is None) == (row.component > 1) for row in line)
