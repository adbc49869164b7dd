"""Whitening against numpy's eigenvalues and exact integer sums."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ledgerlens.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_polynomial_and_roots_are_exact(spark):
    # Roots 0, 3, 3 and 9.
    matrix = np.array([[5, -2, 0, 2], [-2, 5, 0, -2], [0, 0, 0, 0], [2, -2, 0, 5]], object)
    polynomial = w.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -81, 63, -15, 1]
    assert [w.roots_above(polynomial, v) for v in (0, 2, 3, 8, 9)] == [3, 3, 1, 1, 0]
    roots = w.largest_roots(polynomial, 4)
    assert [round(float(r), 12) for r in roots] == [9, 3, 3]
    assert all(abs(r - e) < Fraction(1, 1 << 55) for r, e in zip(roots, (9, 3, 3), strict=True))
    vectors = w.null_vectors(matrix, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [9, 3, 3], atol=1e-11)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 20)) @ np.diag(np.linspace(2, 0.3, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    rows += [(2000, None, None), (2001, [float("nan")] * 20, None), (2002, [None] * 20, None), (2003, [], None), (2004, [1.0], None)]
    points = w.grid_points(spark.createDataFrame(rows, SCHEMA).repartition(7))
    got = w.whiten(points, w.fit_whitening(points)).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + w.ORIGIN
    distinct = np.unique(x, axis=0)
    n, s = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 500 * 16 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for row in got[got["vec_id"] < 300].itertuples():
        k, own = row.component - 1, x[row.vec_id]
        assert row.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(own, s, strict=True))
        assert abs(abs(row.whitened) - abs((own - s / n) @ axes[:, k] / values[k] ** 0.5)) < 1e-8
        assert abs(row.explained - values[k] / values.sum()) < 1e-12


def test_few_directions_large_entries_and_empty_table(spark):
    rows = [(1, [1e9, 0.0, 2.0], None), (2, [-1e9, 0.0, 2.0], None), (3, [1e9, 0.0, 2.0], None)]
    points = w.grid_points(spark.createDataFrame(rows, SCHEMA))
    got = w.whiten(points, w.fit_whitening(points)).toPandas().sort_values("vec_id")
    assert got["component"].tolist() == [1, 1, 1] and np.allclose(np.abs(got["whitened"]), 1)
    assert got["deviation"].isna().all()  # (2 x - S)^2 needs over 64 bits
    for rows in ([], [(1, [1.0, 2.0], None)]):
        points = w.grid_points(spark.createDataFrame(rows, SCHEMA))
        assert w.whiten(points, w.fit_whitening(points)).collect() == []
