"""Feature families over the company-month panel, declared as data.

A family is a list of :class:`Step` entries: an output name, the Column that
computes it and the layer it belongs to.  Layer 0 holds per-row inputs
(masked values, differences), layer 1 the window features over monthly
values, layer 2 the features that need a layer-1 value on every row of
their frame (variation around each month's own mean, deviation from a
rolling baseline).  :func:`apply_steps` adds each layer with one
``withColumns`` call, so Catalyst builds one Window operator per layer
instead of one per feature; the monthly rows are already clustered by
company, so no layer adds a shuffle.

Duplicate output names are rejected: one family silently replacing
another's columns is exactly the kind of slip this layout exists to stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import comparable, maybe_round, round_half_up, round_ratio
from ..operators import rolling as R
from ..operators.horizons import FOUR, H1_3, H1_6, H1_12, H4_6, H7_12, H13_24, TREND_PAIRS, TWO, Horizon, trend_name


@dataclass(frozen=True)
class Step:
    """One derived column: ``name`` computed by ``expr`` in ``layer``."""

    name: str
    expr: Column
    layer: int = 1
    hidden: bool = False


def apply_steps(monthly: DataFrame, steps: Iterable[Step],
                keys: tuple[str, ...] = ("inn", "cutoff")) -> DataFrame:
    """Add every step to ``monthly`` layer by layer and keep keys plus outputs."""
    steps = list(steps)
    seen: set[str] = set()
    for s in steps:
        if s.name in seen:
            raise ValueError(f"feature {s.name!r} is defined twice")
        seen.add(s.name)
    out = monthly
    for layer in sorted({s.layer for s in steps}):
        out = out.withColumns({s.name: s.expr for s in steps if s.layer == layer})
    return out.select(*keys, *[s.name for s in steps if not s.hidden])


def _hidden(name: str, expr: Column, layer: int) -> Step:
    return Step(f"_{name}", expr, layer, hidden=True)


# ---------------------------------------------------------------- generic blocks


def count_sum_block(prefix: str, x: str, horizons: tuple[Horizon, ...] = FOUR,
                    with_five: bool = True) -> list[Step]:
    """Per horizon: months above 0, months above 5 (optional) and the unrounded sum."""
    steps: list[Step] = []
    for h in horizons:
        steps.append(Step(f"{prefix}_cnt_{h.name}", R.count_above(x, 0, h)))
        if with_five:
            five = prefix.replace("_", "5_", 1) if "_" in prefix else f"{prefix}5"
            steps.append(Step(f"{five}_cnt_{h.name}", R.count_above(x, 5, h)))
        steps.append(Step(f"{prefix}_sum_{h.name}", R.rolling_sum(x, h)))
    return steps


def count_avg_block(prefix: str, x: str | Column,
                    horizons: tuple[Horizon, ...] = FOUR) -> list[Step]:
    """Per horizon: months above 0 and the mean rounded to whole units."""
    steps: list[Step] = []
    for h in horizons:
        steps.append(Step(f"{prefix}_cnt_{h.name}", R.count_above(x, 0, h)))
        steps.append(Step(f"{prefix}_avg_{h.name}", round_half_up(R.rolling_avg(x, h), 0)))
    return steps


def variation_steps(name: str, x: str | Column, horizons: Iterable[Horizon],
                    places: int | None = 2, method: str = "two_pass") -> list[Step]:
    """Coefficient of variation of ``x`` for each horizon.

    ``method="two_pass"`` measures each month against its own rolling mean
    (the report's definition); ``"sample"`` uses the frame's sample standard
    deviation instead and gives different values.
    """
    if method == "sample":
        return [Step(f"{name}_{h.name}", maybe_round(R.sample_variation(x, h), places))
                for h in horizons]
    if method != "two_pass":
        raise ValueError(f"unknown variation method {method!r}")
    steps: list[Step] = []
    for h in horizons:
        own_mean = f"_{name}_mean_{h.name}"
        steps.append(Step(own_mean, R.rolling_avg(x, h), layer=1, hidden=True))
        steps.append(Step(f"{name}_{h.name}", maybe_round(R.variation(x, own_mean, h), places),
                          layer=2))
    return steps


def trend_steps(prefix: str, x: str, pairs=TREND_PAIRS, places: int | None = 2) -> list[Step]:
    """``prefix_RO`` = recent mean over older smoothed mean for each pair."""
    return [Step(f"{prefix}_{trend_name(r, o)}", maybe_round(R.trend(x, r, o), places))
            for r, o in pairs]


# ---------------------------------------------------------------- families


def tax_regime(profile: str = "corrected") -> list[Step]:
    """Whether profit, simplified or unified tax was ever paid up to each month.

    The original formulas looked only at strictly later months, which leaks
    the future into the row; ``profile="literal"`` keeps that.
    """
    direction = "future" if profile == "literal" else "past"
    return [Step(f"{t}_fl", R.ever(comparable(F.col(t)) > 0, direction))
            for t in ("tax_profit", "tax_simp", "tax_unit")]


def turnover_level(profile: str = "corrected") -> list[Step]:
    """Masked mean incoming turnover and net inflow over six and twelve months."""
    steps = [_hidden("delta", F.col("to_c") - F.col("to_d"), 0)]
    for h in TWO:
        steps.append(Step(f"toc_avg_{h.name}", round_half_up(R.rolling_masked_avg("to_c", h), 2)))
        steps.append(Step(f"delta_avg_{h.name}", round_half_up(R.rolling_masked_avg("_delta", h), 2)))
    return steps


def revenue_level(profile: str = "corrected") -> list[Step]:
    """Masked revenue means, revenue sums and the twelve-month minimum."""
    def avg(h: Horizon) -> Step:
        return Step(f"sal_avg_{h.name}", round_half_up(R.rolling_masked_avg("sal", h), 2))

    def total(h: Horizon) -> Step:
        return Step(f"sal_sum_{h.name}", round_half_up(R.rolling_sum("sal", h), 2))

    return [avg(H1_6), total(H1_6), avg(H7_12), total(H1_12), avg(H1_12),
            Step("sal_min_1_12", round_half_up(R.rolling_min("sal", H1_12), 0))]


def revenue_concentration(profile: str = "corrected") -> list[Step]:
    """Six-month masked mean of the monthly top-decile and top-5% revenue shares."""
    return [Step(f"{c}_1_6", round_half_up(R.rolling_masked_avg(c, H1_6), 2))
            for c in ("sal_90", "sal_95")]


def revenue_regularity(profile: str = "corrected") -> list[Step]:
    """Six-month masked mean of each month's shortest long gap between revenue days."""
    return [Step(f"{c}_1_6", round_half_up(R.rolling_masked_avg(c, H1_6), 2))
            for c in ("gap_sal_90", "gap_sal_nonc_90", "gap_sal_rec_90")]


# Revenue channels and the daily measure each one sums.
REVENUE_CHANNELS = (("cashin", "cash_in"), ("acq", "acq"), ("merch", "merch"),
                    ("mbk", "mbk"), ("inc_rent", "inc_rent"), ("inc_trans", "inc_trans"))


def revenue_mix(profile: str = "corrected") -> list[Step]:
    """Six-month share of each revenue channel in smoothed revenue."""
    return [Step(f"{name}_r_1_6", round_ratio(R.rolling_ratio(src, "sal", H1_6), 2))
            for name, src in REVENUE_CHANNELS]


def revenue_trend(profile: str = "corrected") -> list[Step]:
    """Recent over older mean monthly revenue for the five horizon pairs."""
    return trend_steps("sal_tr", "sal")


def revenue_volatility(profile: str = "corrected") -> list[Step]:
    """Coefficient of variation of masked monthly revenue over four horizons."""
    return [_hidden("sal_masked", R.masked("sal"), 0)] + variation_steps(
        "sal_stddev", "_sal_masked", FOUR)


def revenue_deviation(profile: str = "corrected") -> list[Step]:
    """Extreme deviations of revenue from its six- and twelve-month masked means.

    ``sal_6m_dev_*`` compare each month with its own six-month mean and scale
    by six months of that mean; ``sal_12m_dev_*`` compare with the twelve-month
    mean and scale by six months of revenue.  Both look at the last six months.
    """
    a6 = _hidden("a6", round_half_up(R.rolling_masked_avg("sal", H1_6), 2), 1)
    a12 = _hidden("a12", round_half_up(R.rolling_masked_avg("sal", H1_12), 2), 1)
    steps = [a6, a12]
    for tag, base, scale in (("6m", "_a6", "_a6"), ("12m", "_a12", "sal")):
        steps += [
            Step(f"sal_{tag}_dev_max",
                 round_ratio(R.deviation_extreme("sal", base, scale, H1_6, "max"), 2), 2),
            Step(f"sal_{tag}_dev_min",
                 round_ratio(R.deviation_extreme("sal", base, scale, H1_6, "min"), 2), 2),
            Step(f"sal_{tag}_dev_neg_cnt", R.count_below("sal", base, H1_6), 2),
        ]
    return steps


def payroll(profile: str = "corrected") -> list[Step]:
    """Six-month payroll sum, mean and months paid, three trends, two variations."""
    steps = [
        Step("wage_sum_1_6", R.rolling_sum("wage", H1_6)),
        Step("wage_avg_1_6", round_half_up(R.rolling_avg("wage", H1_6), 0)),
        Step("wage_cnt_1_6", R.count_above("wage", 0, H1_6)),
    ]
    steps += trend_steps("wage_tr", "wage", TREND_PAIRS[2:])
    steps += variation_steps("wage_stddev", "wage", TWO)
    return steps


def overdue_repayments(profile: str = "corrected") -> list[Step]:
    """Months with overdue loan repayments above 0 and 5, and their sums."""
    return count_sum_block("del_repay", "lo_del_repay")


def debt_service(profile: str = "corrected") -> list[Step]:
    """Loan repayment sums, means, months with repayments and variation."""
    steps: list[Step] = []
    for h in TWO:
        steps += [
            Step(f"repay_sum_{h.name}", R.rolling_sum("lo_repay", h)),
            Step(f"repay_avg_{h.name}", round_half_up(R.rolling_avg("lo_repay", h), 0)),
            Step(f"repay_cnt_{h.name}", R.count_above("lo_repay", 0, h)),
        ]
        steps += variation_steps("repay_stddev", "lo_repay", (h,))
    return steps


def loans_received(profile: str = "corrected") -> list[Step]:
    """Loans received: sums, means and months with receipts."""
    steps: list[Step] = []
    for h in TWO:
        steps += [
            Step(f"receiv_sum_{h.name}", R.rolling_sum("lo_receiv", h)),
            Step(f"receiv_avg_{h.name}", round_half_up(R.rolling_avg("lo_receiv", h), 0)),
            Step(f"receiv_cnt_{h.name}", R.count_above("lo_receiv", 0, h)),
        ]
    return steps


def net_repayment(profile: str = "corrected") -> list[Step]:
    """Repaid minus received, summed and averaged."""
    steps = [_hidden("lodelta", F.col("lo_repay") - F.col("lo_receiv"), 0)]
    for h in TWO:
        steps += [
            Step(f"lodelta_sum_{h.name}", R.rolling_sum("_lodelta", h)),
            Step(f"lodelta_avg_{h.name}", round_half_up(R.rolling_avg("_lodelta", h), 0)),
        ]
    return steps


def repayment_trend(profile: str = "corrected") -> list[Step]:
    """Recent over older mean loan repayments for the five horizon pairs."""
    return trend_steps("repay_tr", "lo_repay")


def enforcement(profile: str = "corrected") -> list[Step]:
    """Months with enforcement-order payments above 0 and 5, and their sums."""
    return count_sum_block("ispoln", "ispoln")


def tax_penalties(profile: str = "corrected") -> list[Step]:
    """Months with tax fines above 0 and 5, and their sums."""
    return count_sum_block("pentax", "pen_tax")


def other_penalties(profile: str = "corrected") -> list[Step]:
    """Months with other fines above 0 and 5, and their sums."""
    return count_sum_block("penoth", "pen_oth")


def vat(profile: str = "corrected") -> list[Step]:
    """Months with VAT payments and VAT paid."""
    return count_sum_block("nds", "tax_nds", with_five=False)


def profit_tax(profile: str = "corrected") -> list[Step]:
    """Months with profit tax and its mean."""
    return count_avg_block("taxprofit", "tax_profit")


def simplified_tax(profile: str = "corrected") -> list[Step]:
    """Months with simplified-regime tax and its mean.

    The original formulas computed these names from the unified tax
    (overwriting the simplified values); ``profile="literal"`` keeps that.
    """
    return count_avg_block("taxsimp", "tax_unit" if profile == "literal" else "tax_simp")


def unified_tax(profile: str = "corrected") -> list[Step]:
    """Months with unified imputed tax and its mean."""
    return count_avg_block("taxunit", "tax_unit")


def income_taxes(profile: str = "corrected") -> list[Step]:
    """Months with income-type taxes (unified, simplified, profit) and their mean.

    The original formulas read the unified tax alone; ``profile="literal"`` keeps that.
    """
    return count_avg_block("taxinc", "tax_unit" if profile == "literal" else "tax_inc")


def insurance_contributions(profile: str = "corrected") -> list[Step]:
    """Months with insurance contributions and their mean."""
    return count_avg_block("tax", "tax_oth")


def total_taxes(profile: str = "corrected") -> list[Step]:
    """Months with any non-VAT tax and the mean total of those taxes."""
    return count_avg_block("taxsum", "tax_sum")


def expense_profile(profile: str = "corrected") -> list[Step]:
    """Mean monthly operating costs, transport and rent."""
    steps = [_hidden("costs", F.col("selfcost") + F.col("transport") + F.col("rental"), 0)]
    for h in TWO:
        steps += [
            Step(f"selfcost_avg_{h.name}", round_half_up(R.rolling_avg("_costs", h), 0)),
            Step(f"transport_avg_{h.name}", round_half_up(R.rolling_avg("transport", h), 0)),
            Step(f"rental_avg_{h.name}", round_half_up(R.rolling_avg("rental", h), 0)),
        ]
    return steps


def profit_margin(profile: str = "corrected") -> list[Step]:
    """Revenue less costs, transport and rent over smoothed revenue.

    The original formula added transport and rent instead of subtracting
    them; ``profile="literal"`` keeps that.
    """
    sal, cost = F.col("sal"), F.col("selfcost")
    extra = F.col("transport") + F.col("rental")
    margin = sal - cost + extra if profile == "literal" else sal - cost - extra
    steps = [_hidden("margin", margin, 0)]
    steps += [Step(f"profit_r_{h.name}", round_ratio(R.rolling_ratio("_margin", "sal", h), 2))
              for h in TWO]
    return steps


def owner_withdrawals(profile: str = "corrected") -> list[Step]:
    """Mean monthly withdrawals by the owners."""
    return [Step(f"busout_avg_{h.name}", round_half_up(R.rolling_avg("bus_out", h), 0))
            for h in FOUR]


def loans_issued(profile: str = "corrected") -> list[Step]:
    """Mean monthly loans issued by the company."""
    return [Step(f"loadv_avg_{h.name}", round_half_up(R.rolling_avg("lo_adv", h), 0))
            for h in FOUR]


FAMILIES: dict[str, Callable[[str], list[Step]]] = {
    "tax_regime": tax_regime,
    "turnover_level": turnover_level,
    "revenue_level": revenue_level,
    "revenue_concentration": revenue_concentration,
    "revenue_regularity": revenue_regularity,
    "revenue_mix": revenue_mix,
    "revenue_trend": revenue_trend,
    "revenue_volatility": revenue_volatility,
    "revenue_deviation": revenue_deviation,
    "payroll": payroll,
    "overdue_repayments": overdue_repayments,
    "debt_service": debt_service,
    "loans_received": loans_received,
    "net_repayment": net_repayment,
    "repayment_trend": repayment_trend,
    "enforcement": enforcement,
    "tax_penalties": tax_penalties,
    "other_penalties": other_penalties,
    "vat": vat,
    "profit_tax": profit_tax,
    "simplified_tax": simplified_tax,
    "unified_tax": unified_tax,
    "income_taxes": income_taxes,
    "insurance_contributions": insurance_contributions,
    "total_taxes": total_taxes,
    "expense_profile": expense_profile,
    "profit_margin": profit_margin,
    "owner_withdrawals": owner_withdrawals,
    "loans_issued": loans_issued,
}


# ---------------------------------------------------------------- generic operator demos


def history_steps() -> list[Step]:
    """Recency rank and the whole-history extent of each company."""
    return [
        Step("n", R.recency_rank()),
        Step("cnt", R.history_count()),
        Step("cutoff_max", R.history_max()),
        Step("cutoff_min", R.history_min()),
    ]


# Horizons of the rolling-sum job, shortest first.
SUM_HORIZONS = (H1_3, H4_6, H1_6, H7_12, H1_12, H13_24)
