"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm import nearest_vectors


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(nearest_vectors.hilbert_keys(cells, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(60, 6)).astype(np.float32)]
    vectors[10:40] = [vectors[10]] * 30
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [None] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest(rows, rows.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = np.array(vectors, float)
    expected = {q: sorted((i for i in range(60) if i != q), key=lambda i: (-round(float(x[q] @ x[i]), 9), i))[:5] for q in (0, 20, 40)}
    assert found == expected


def test_no_range_is_empty_when_many_vectors_share_a_key(spark):
    keys = [*range(100), *[100] * 150, *range(101, 150), *[150] * 60]
    placed = spark.createDataFrame([(0, k) for k in keys], "curve int, key long")
    (row,) = nearest_vectors.range_bounds(placed, 20).collect()
    filled = np.bincount(np.searchsorted(row.bounds, keys), minlength=len(row.bounds) + 1)
    assert len(filled) > 5 and (filled > 0).all()


def test_most_neighbours_are_found_in_a_table_with_all_ranges(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(nearest_vectors.RANGES * nearest_vectors.LEAST_RANGE, 8)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(rows, rows.where("vec_id % 200 = 0"), k=10).collect()
    hits = 0
    for q in range(0, len(x), 200):
        score = x.astype(float) @ x[q].astype(float)
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 10 * len(range(0, len(x), 200))


def test_no_vectors(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(rows, rows).collect() == []
