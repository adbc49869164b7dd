"""Window operators over an entity's monthly rows.

Each function returns a Column built from Spark window functions, so a whole
family of features lands in one ``withColumns`` call and Catalyst fuses every
expression that shares the entity partitioning and month ordering into a
single Window operator.  The rows of one entity are already clustered by the
monthly roll-up, so none of these adds a shuffle.

Conventions (kept on purpose):

* frames are calendar-month RANGE frames (see :mod:`.horizons`); missing
  months are not filled in, and an average divides by the months present;
* an empty frame gives NULL, counts included (a count is a sum of 0/1);
* smoothing ``EPS`` is added to every row of a divisor, so a smoothed sum is
  ``sum(x) + EPS * rows``, not ``sum(x) + EPS``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ..functions.numeric import EPS, comparable, ratio
from .horizons import Horizon


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def masked(x: str | Column, month: str = "mth", masked_month: int = 1) -> Column:
    """``x`` with the masked calendar month (January) counted as 0.

    The masked month stays in the divisor of a mean: it is 0, not NULL.
    """
    return F.when(F.col(month) == masked_month, F.lit(0.0)).otherwise(_c(x))


def recency_rank(entity: str = "inn", period: str = "cutoff") -> Column:
    """1 on the entity's newest period, 2 on the next older, and so on, without gaps."""
    return F.row_number().over(Window.partitionBy(entity).orderBy(F.col(period).desc()))


def history_count(entity: str = "inn") -> Column:
    """Number of periods the entity has (looks ahead by design)."""
    return F.count(F.lit(1)).over(Window.partitionBy(entity))


def history_max(period: str = "cutoff", entity: str = "inn") -> Column:
    """The entity's newest period (looks ahead by design)."""
    return F.max(period).over(Window.partitionBy(entity))


def history_min(period: str = "cutoff", entity: str = "inn") -> Column:
    """The entity's oldest period."""
    return F.min(period).over(Window.partitionBy(entity))


def ever(condition: Column, direction: str = "past", entity: str = "inn",
         index: str = "idx") -> Column:
    """1 if ``condition`` held in some month of the chosen span, else 0.

    ``direction="past"`` spans the current and every earlier month;
    ``"future"`` spans strictly later months only and is NULL on the newest.
    A NULL condition counts as false.
    """
    w = Window.partitionBy(entity).orderBy(index)
    if direction == "past":
        w = w.rangeBetween(Window.unboundedPreceding, 0)
    elif direction == "future":
        w = w.rangeBetween(1, Window.unboundedFollowing)
    else:
        raise ValueError(direction)
    return F.max(F.when(condition, 1).otherwise(0)).over(w)


def rolling_sum(x: str | Column, h: Horizon) -> Column:
    """Sum over the horizon; NULL months are skipped."""
    return F.sum(_c(x)).over(h.frame())


def rolling_avg(x: str | Column, h: Horizon) -> Column:
    """Mean over the horizon's months with a non-NULL value."""
    return F.avg(_c(x)).over(h.frame())


def rolling_masked_avg(x: str | Column, h: Horizon, month: str = "mth") -> Column:
    """Mean over the horizon with January counted as 0 (kept in the divisor)."""
    return F.avg(masked(x, month)).over(h.frame())


def rolling_min(x: str | Column, h: Horizon) -> Column:
    """Smallest value over the horizon."""
    return F.min(_c(x)).over(h.frame())


def count_above(x: str | Column, threshold: float, h: Horizon) -> Column:
    """Months in the horizon whose value is strictly above ``threshold``.

    A NULL month counts 0 but keeps the horizon non-empty; an empty horizon
    gives NULL.  Monthly values are compared at six decimal places.
    """
    return F.sum(F.when(comparable(_c(x)) > threshold, 1).otherwise(0)).over(h.frame())


def rolling_ratio(x: str | Column, base: str | Column, h: Horizon, eps: float = EPS) -> Column:
    """``sum(x) / sum(base + eps)`` over one horizon; NULL on a zero divisor."""
    return ratio(rolling_sum(x, h), rolling_sum(_c(base) + eps, h))


def trend(x: str | Column, recent: Horizon, older: Horizon, eps: float = EPS) -> Column:
    """Recent mean over the older smoothed mean: ``avg_recent(x) / avg_older(x + eps)``."""
    return ratio(rolling_avg(x, recent), rolling_avg(_c(x) + eps, older))


def variation(x: str | Column, own_mean: str | Column, h: Horizon, eps: float = EPS) -> Column:
    """Coefficient of variation with each month measured against its own mean.

    Second pass of a two-pass computation: ``own_mean`` must already hold
    ``rolling_avg(x, h)`` on every row.  With ``p = (x - own_mean)^2`` the
    result is ``sqrt(sum_h p / (count_h p - 1)) / avg_h(x + eps)``, NULL with
    fewer than two ``p`` or a zero divisor.  Because each month uses its own
    rolling mean, the result reads back up to ``2 * last - 1`` months.
    """
    p = F.pow(_c(x) - _c(own_mean), 2)
    w = h.frame()
    n = F.count(p).over(w)
    spread = F.sqrt(F.try_divide(F.sum(p).over(w), (n - 1).cast("double")))
    return F.when(n >= 2, ratio(spread, F.avg(_c(x) + eps).over(w)))


def sample_variation(x: str | Column, h: Horizon, eps: float = EPS) -> Column:
    """One-pass alternative: sample standard deviation over the smoothed mean."""
    w = h.frame()
    return ratio(F.stddev_samp(_c(x)).over(w), F.avg(_c(x) + eps).over(w))


def deviation_extreme(x: str | Column, baseline: str | Column, scale: str | Column,
                      h: Horizon, how: str = "max", eps: float = EPS) -> Column:
    """Largest (or smallest) ``x - baseline`` in the horizon over ``sum_h(scale + eps)``.

    Each month is compared with its own baseline, which must already be a
    column (a rolling mean from an earlier layer).
    """
    diff = _c(x) - _c(baseline)
    agg = F.max(diff) if how == "max" else F.min(diff)
    return ratio(agg.over(h.frame()), rolling_sum(_c(scale) + eps, h))


def count_below(x: str | Column, baseline: str | Column, h: Horizon) -> Column:
    """Months in the horizon whose value is below their own baseline; NULL counts 0.

    The difference is compared at six decimal places.
    """
    below = comparable(_c(x) - _c(baseline)) < 0
    return F.sum(F.when(below, 1).otherwise(0)).over(h.frame())
