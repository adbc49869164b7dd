"""Distribution aggregates: quantile sketches and distinct counts.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
and ``approx_distinct`` uses HyperLogLog++.  Both sketches are combined
map-side before the shuffle, so a single group holding a third of all rows
still sends one small sketch per task, never its rows.  ``distinct_count``
counts exactly in two stages, keyed by the counted value as well, which
suits many small groups, where a sketch's fixed register array would cost
more than the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantile(x: str | Column, q: float, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """A value of ``x`` whose rank is within ``n / accuracy`` of ``ceil(q * n)``; NULLs ignored."""
    return F.percentile_approx(x, q, accuracy)


def approx_distinct(x: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values of ``x``."""
    return F.approx_count_distinct(x, rsd)


def distinct_count(df: DataFrame, keys: tuple[str, ...], value: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``value`` per ``keys`` group, in two stages.

    The first stage de-duplicates ``(keys, value)`` (combined map-side and
    shuffled on all of them, so one huge group is spread over many tasks);
    the second counts per group.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
