"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math
import os

from decimal import Decimal

import duckdb
import pandas as pd

from ledgerlens.sources.tables import SCHEMAS


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every source table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    if isinstance(v, float):
        return f"{v:.6e}"
    return str(v)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Multiset comparison of rows (order ignored); returns a list of problems."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    cols = list(got.columns)

    def rows(df):
        out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
        return sorted(out, key=lambda r: tuple((x is None, _key(x)) for x in r))

    g, e = rows(got), rows(expected)
    # Rows are matched on their leading text/date keys, then compared column by column.
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rel):
                problems.append(f"row {i} col {c}: {x!r} vs {y!r} (keys {a[:3]})")
                break
        if len(problems) > 20:
            break
    return problems
