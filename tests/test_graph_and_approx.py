"""Network algorithms and approximate aggregates against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators.approx import approx_quantile, distinct_count
from ledgerlens.operators import ranks
from ledgerlens.operators.graph import _large_star, _small_star, connected_components, pagerank, undirected


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find_on_chains_stars_and_islands(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 140)]          # a long chain
    edges += [(500, j) for j in range(501, 560)]            # a hub
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges += [(7, 7), (8, 9), (9, 8), (8, 9)]               # self-loop, repeats
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = _union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_a_round_of_components_has_a_small_plan_without_broadcasts(spark, capsys):
    edges = undirected(spark.createDataFrame([(1, 2), (2, 3), (None, 3)], "a long, b long"), ("a", "b")).checkpoint()
    _small_star(_large_star(edges)).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert plan.count("Scan ExistingRDD") <= 4


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    rng = random.Random(11)
    nodes = list(range(30))
    edges = []
    for _ in range(90):
        a, b = rng.choice(nodes), rng.choice(nodes)
        if a != b and a < 25:                                # nodes 25..29 never pay: dangling
            edges.append((a, b, float(rng.randint(1, 50))))
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}

    present = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(present)}
    n = len(present)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    assert set(got) == set(present)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in present:
        assert abs(got[node] - x[idx[node]]) / x[idx[node]] < 1e-4


def test_pagerank_never_broadcasts_the_ranks(spark, monkeypatch):
    df = spark.createDataFrame([(i, (i * 7 + 1) % 50, 1.0) for i in range(40)], "src long, dst long, weight double")
    plans, checkpoint = [], type(df).checkpoint

    def watched(frame, *args):
        done = checkpoint(frame, *args)
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(type(df), "checkpoint", watched)
    pagerank(df)
    rounds = [p for p in plans if "prev#" in p]
    assert rounds and not any("Broadcast" in p for p in rounds)


def test_running_values_sort_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ranks, "PART_ROWS", 100)
    rows = spark.range(2000).select((F.col("id") % 1000 % 3).alias("g"), F.col("id").alias("at"), F.lit(1).alias("n"))
    parts = [r["count"] for r in ranks.sorted_parts(rows, "g", "at").groupBy("_part").count().collect()]
    assert sum(parts) == 2000 and max(parts) < 200
    got = {(r.g, r.at): r.n_upto for r in ranks.running_totals(rows, "g", "at", "n").collect()}
    seen = {0: 0, 1: 0, 2: 0}
    for i in range(2000):
        seen[i % 1000 % 3] += 1
        assert got[i % 1000 % 3, i] == seen[i % 1000 % 3]


def test_quantiles_are_exact_ranks_for_small_groups(spark):
    rows = [("a", float(v)) for v in [5, 1, 4, 2, 3]] + [("b", None), ("b", 7.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: (r.p50, r.p90) for r in df.groupBy("g").agg(
        approx_quantile("x", 0.5).alias("p50"), approx_quantile("x", 0.9).alias("p90")).collect()}
    assert out["a"] == (3.0, 5.0)          # ranks ceil(2.5) = 3 and ceil(4.5) = 5
    assert out["b"] == (7.0, 7.0)
    assert out["c"] == (None, None)


def test_distinct_count_is_exact_and_ignores_nulls(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (1, None), (2, "x")] + [(3, f"p{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.k: r.n for r in distinct_count(df, ("k",), "v", "n").collect()}
    assert got == {1: 2, 2: 1, 3: 500}


def test_distinct_count_spreads_a_hot_group(spark):
    df = spark.range(0, 20000).select(F.lit(1).alias("k"), (F.col("id") % 7000).alias("v"))
    plan = distinct_count(df, ("k",), "v", "n")._jdf.queryExecution().executedPlan().toString()
    # Two shuffles: the first keyed by group and value (splitting the hot
    # group over tasks), the second by group over already distinct values.
    assert plan.count("Exchange hashpartitioning") == 2
    assert distinct_count(df, ("k",), "v", "n").collect()[0].n == 7000
