"""Whitening against covariances computed in plain numpy, and the solver against known matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.bidiagonal import right_singular
from tallyhouse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("kind", ["plain", "graded", "repeated columns", "equal values", "zero"])
def test_right_singular(size, kind):
    noise = np.random.default_rng(size).standard_normal((size, size))
    turned = np.linalg.qr(noise)[0]
    matrix = {
        "plain": noise,
        "graded": noise * 10.0 ** -np.linspace(0, 9, size),
        "repeated columns": noise[:, np.arange(size) // 2],
        "equal values": turned @ np.diag(1.0 + (np.arange(size) > 2)) @ turned,
        "zero": np.zeros((size, size)),
    }[kind]
    values, vectors = right_singular(matrix, 16)
    np.testing.assert_allclose(values, np.linalg.svd(matrix, compute_uv=False) ** 2, atol=1e-13 * max(1, values[0]))
    rows = matrix @ vectors / np.sqrt(values[: vectors.shape[1]])
    np.testing.assert_allclose(rows.T @ rows, np.eye(vectors.shape[1]), atol=1e-10)
    assert vectors.shape[1] == min(16, np.linalg.matrix_rank(matrix, rtol=1e-14))


def expected(rows: list[tuple], size: int) -> tuple[dict, np.ndarray, int]:
    points = {
        i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v)
        for i, v, _ in rows
        if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)
    }
    fit = sorted(set(points.values()))
    n, sums = len(fit), [sum(x) for x in zip(*fit, strict=True)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums, strict=True)] for x in fit])
    apart = {i: sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True)) for i, x in points.items()}
    return apart, centred.T @ centred / n, n


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0.3, (1, 0.5, 0.25, 0.05), 4)], "own") for i in range(300)]
    rows += [(i, rows[7][1], None) for i in range(300, 420)]
    odd = [None, [], [1.0, None, 2.0, 3.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows += [(1000 + i, v, "odd") for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    apart, covariance, n = expected(rows, 4)
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in apart for c in range(1, 5)}
    assert all(r.deviation == apart[r.vec_id] and r.n == n and r.identity_error < 1e-9 for r in found)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    at = {(r.vec_id, r.component): r for r in found}
    for c in range(4):
        assert at[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    x = np.floor(64 * np.float32([r[1] for r in rows[:300]]).astype(float))
    mean = np.unique(x, axis=0).mean(axis=0)
    want = (x - mean) @ vectors / np.sqrt(values)
    got = np.array([[at[i, c + 1].whitened for c in range(4)] for i in range(300)])
    np.testing.assert_allclose(got * np.sign(got[0] * want[0]), want, atol=1e-7)


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_nothing_to_tell_apart(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def test_huge_entries(spark):
    rows = [(1, [3e38, 0.0], "x"), (2, [0.0, 1.0], "x"), (3, [0.0, 2.0], None), (None, [5.0, 0.0], "x")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3, None}
    assert all(r.deviation is None for r in found if r.vec_id == 1)
