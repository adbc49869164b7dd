"""Company-month roll-up of daily cash flows.

One ``groupBy(inn, cutoff).agg(...)`` produces every monthly value: the sum of
each daily measure, the composite tax totals, the share of revenue earned on
a month's top days, the shortest long gap between revenue days and a few
ratios to smoothed revenue.  Daily rows arrive collapsed (one row per
distinct row with its copy count), so every sum weights a row by its copies.
``monthly_sums`` aggregates partially before its shuffle, so a company with
many daily rows sends one partial row per task.
Unused outputs are pruned by Catalyst, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import EPS, month_index, ratio, round_half_up, round_ratio
from ..sources.tables import DAILY_MEASURES
from .daily import COPIES, GAP_MEASURES, daily_signals

# Days substituted for a day outside a month's top decile of gaps.
GAP_DEFAULT_DAYS = 35
# Top-day thresholds on the rounded revenue distribution.
TOP_SHARES = {"sal_90": 0.9, "sal_95": 0.95}
# Outflows reported as a share of smoothed monthly revenue.
RATIO_MEASURES = ("cashout", "lo_adv_cash", "onacc_cash", "onacc", "onacc_back")

# The monthly panel's published columns (the monthly sums use the panel's
# names; ``cashin`` is the sum of the daily ``cash_in``).
PANEL_SUMS = (
    "sal", "cashin", "acq", "merch", "mbk", "inc_rent", "inc_trans", "wage",
    "selfcost", "transport", "rental", "ispoln", "pen_tax", "pen_oth", "tax_nds",
    "tax_oth", "tax_profit", "tax_simp", "tax_unit", "transin", "transout",
    "lo_receiv", "lo_repay", "lo_del_repay", "lo_early_repay", "lo_adv", "bus_out",
    "to_d", "to_c",
)
PANEL_COLUMNS = (
    ("inn", "cutoff", "mth") + PANEL_SUMS
    + ("tax_sum", "tax_inc", "sal_90", "sal_95", "gap_sal_90", "gap_sal_nonc_90",
       "gap_sal_rec_90")
    + tuple(f"{m}_r" for m in RATIO_MEASURES)
)


def _sum_terms(*names: str) -> Column:
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total


def _weighted(x: Column) -> Column:
    """``x`` counted once per copy of its collapsed daily row."""
    return x * F.col(COPIES)


def monthly_sums(daily: DataFrame, measures: tuple[str, ...] = DAILY_MEASURES) -> DataFrame:
    """Month totals of every measure per company: the input of the rolling operators.

    ``daily`` holds usable daily rows.  NULL cells are skipped; a month whose
    cells are all NULL gets NULL.  Adds ``mth`` and the month index ``idx``.
    """
    rows = daily.where(F.col("inn").isNotNull())
    return (
        rows.groupBy("inn", "cutoff")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumns({"mth": F.month("cutoff"), "idx": month_index(F.col("cutoff"))})
    )


def monthly_sums_with_taxes(daily: DataFrame) -> DataFrame:
    """:func:`monthly_sums` with the totals of all taxes and of taxes on income."""
    taxes = {"tax_sum": _sum_terms("tax_oth", "tax_unit", "tax_simp", "tax_profit"),
             "tax_inc": _sum_terms("tax_unit", "tax_simp", "tax_profit")}
    return monthly_sums(daily.withColumns(taxes), (*DAILY_MEASURES, *taxes))


def monthly_panel(daily: DataFrame, profile: str = "corrected",
                  measures: tuple[str, ...] = DAILY_MEASURES) -> DataFrame:
    """Roll usable daily rows up to one row per company and month.

    Only ``measures`` are read, and only the values that need no others are
    made.  Copies of a row are told by all columns that are read, so a caller
    that needs a few values has to name their measures; Spark can't prune here.

    Besides the sum of every daily measure (by its daily name) the row holds
    ``mth``, the month index ``idx``, ``tax_sum``, ``tax_inc``, ``sal_90``,
    ``sal_95``, ``gap_*_90`` and ``*_r``.  ``profile="literal"`` keeps the
    original formulas: profit tax counted twice in ``tax_inc``, the
    35-day default scaled to 35/86400, and ``gap_sal`` returned by all
    three gap minima.
    """
    literal = profile == "literal"
    signals = daily_signals(daily, profile, keep=measures)
    tax_inc_terms = ("tax_unit", "tax_simp", "tax_profit") + (("tax_profit",) if literal else ())
    aggs: list[Column] = [F.sum(_weighted(F.col(m))).alias(m) for m in measures]
    taxes = {"tax_sum": ("tax_oth", "tax_unit", "tax_simp", "tax_profit"), "tax_inc": tax_inc_terms}
    aggs += [F.sum(_weighted(_sum_terms(*terms))).alias(name) for name, terms in taxes.items() if set(terms) <= set(measures)]
    smoothed_sal = F.sum(_weighted(F.col("sal") + EPS))
    for name, q in TOP_SHARES.items() if "sal" in measures else ():
        top = F.sum(F.when(F.col("sal_dist") > q, _weighted(F.col("sal"))).otherwise(0.0))
        aggs.append(round_ratio(ratio(top, smoothed_sal), 2).alias(name))
    for m in GAP_MEASURES:
        if m not in measures:
            continue
        dist = F.col(f"gap_{m}_dist")
        if literal:
            gap = F.col("gap_sal").cast("double")
            default = F.lit(GAP_DEFAULT_DAYS / 86400.0)
        else:
            gap = F.col(f"gap_{m}")
            default = F.lit(GAP_DEFAULT_DAYS)
        aggs.append(F.min(F.when(dist > 0.9, gap).otherwise(default)).alias(f"gap_{m}_90"))
    for m in RATIO_MEASURES if "sal" in measures else ():
        if m not in measures:
            continue
        aggs.append(round_ratio(ratio(F.sum(_weighted(F.col(m))), smoothed_sal), 2).alias(f"{m}_r"))
    return (
        signals.groupBy("inn", "cutoff")
        .agg(*aggs)
        .withColumns({"mth": F.month("cutoff"), "idx": month_index(F.col("cutoff"))})
    )


def publishable_panel(panel: DataFrame) -> DataFrame:
    """The monthly panel under its published names and column order."""
    return panel.withColumnRenamed("cash_in", "cashin").select(*PANEL_COLUMNS)
