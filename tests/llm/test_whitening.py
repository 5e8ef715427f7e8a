"""Whitening against plain integer arithmetic and its own definition."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tunestack.llm import whitening as W

VECTORS = "vec_id long, embedding array<float>"


def plain_polynomial(matrix: list[list[int]]) -> list[int]:
    """det(x - matrix) by Faddeev and LeVerrier's recurrence, in fractions."""
    size = len(matrix)
    whole = np.array(matrix, object)
    power, found = np.zeros((size, size), object), [Fraction(1)]
    for k in range(1, size + 1):
        power = whole @ power + found[-1] * np.eye(size, dtype=int).astype(object)
        found.append(Fraction(-(whole @ power).trace(), k))
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("size", [1, 2, 5, 12])
def test_polynomial_is_exact(spark, size):
    rows = np.random.default_rng(size).integers(-900, 900, (size + 2, size))
    matrix = (rows.T @ rows).tolist()
    assert W.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_roots_with_multiplicity_and_zero():
    # (x - 7)^2 (x - 3) x, and a pair too close for doubles: (x - 2^70) (x - 2^70 - 1)
    assert W.largest_roots([0, -147, 91, -17, 1], 4, 8) == [(7 << 8, 2), (3 << 8, 1)]
    high = 1 << 70
    assert W.largest_roots([high * (high + 1), -2 * high - 1, 1], 2, 4) == [((high + 1) << 4, 1), (high << 4, 1)]


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    data[:, 5] = 0.5  # a direction without variance
    # Made up for the test: rows that cannot be used, and a repeated one.
    bad = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(0, data[0].tolist())] + [(900 + i, v) for i, v in enumerate(bad)]
    vectors = W.integer_vectors(spark.createDataFrame(rows, VECTORS))
    by = W.fit(vectors)
    found = W.whiten(vectors, by)
    got = found.toPandas()
    x = np.vstack([np.floor(64 * data.astype(float)), np.floor(64 * data[:1].astype(float))]).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert by.n == n == len(got) and by.weights.shape == (6, 5)
    assert sorted(map(int, got.deviation)) == sorted(int(((n * v - total) ** 2).sum()) for v in x)
    whitened = np.stack(got.whitened)
    assert np.abs(whitened.T @ whitened / n - np.eye(5)).max() < 1e-12
    assert W.identity_error(found, n) < 1e-12
    values = np.linalg.eigvalsh(np.cov(x.T - 1_000_000, bias=True))[::-1]
    assert np.allclose(by.explained, values[:5] / values.sum(), rtol=1e-9)


def test_equal_eigenvalues_and_no_variance(spark):
    axes = [(i, [float(i == j) for j in range(4)]) for i in range(4)]
    vectors = W.integer_vectors(spark.createDataFrame(axes, VECTORS))
    by = W.fit(vectors)
    assert by.weights.shape == (4, 3) and np.allclose(by.explained, 1 / 3)
    assert W.identity_error(W.whiten(vectors, by), 4) < 1e-12
    same = W.integer_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, VECTORS))
    assert W.fit(same).explained == [] and [len(r.whitened) for r in W.whiten(same, W.fit(same)).collect()] == [0] * 3


def test_job_on_odd_and_empty_tables(spark, odd_dir, scratch):
    found = W.whitening_job(spark, odd_dir).toPandas()
    assert set(found.component) == set(range(1, 33)) and found.identity_error.max() < 1e-10
    spark.createDataFrame([], VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    assert W.whitening_job(spark, scratch).count() == 0
