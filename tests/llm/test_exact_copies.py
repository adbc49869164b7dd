"""Exact deduplication against plain grouping."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from ledgerlens.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_groups_equal_plain_ones(spark, keep):
    rows = [(i * 7 % 1000, "hot" if i % 3 else f"text {i % 60}", None, "clash") for i in range(1000)]
    rows += [(2000, None, None, None), (2001, "", None, None), (-5, "\U0001f600" * 50_000, None, None)]
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    best = max if keep == "largest" else min
    # Forty tasks exchange their runs in two rounds.
    got = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(40), keep).collect()
    assert {tuple(r) for r in got} == {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert len(got) == len(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a", None, None)] * 3 + [(None, "a", None, None), (None, "b", None, None), (None, "b", None, None)]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.keep_id, r.kept) for r in got if r.group_size == 4].count((1, True)) == 1
    assert sorted(r.kept for r in got if r.group_size == 2) == [False, True]
    assert {r.keep_id for r in got if r.group_size == 2} == {None}
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
