"""Jobs over the raw daily cash-flow table, one function per published result.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame; nothing is collected.  They share one shape: read the
raw daily table, parse its dates, roll it up by company and month, then add
a family of window features.  Every step is a built-in Spark expression, so
the plans stay in the JVM and Catalyst prunes whatever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import comparable, round_half_up, round_ratio
from ..operators import rolling as R
from ..operators.daily import GAP_MEASURES, daily_signals, expand_copies, normalise_daily
from ..operators.horizons import FOUR, H1_3, H1_6, H1_12, H4_6, TREND_PAIRS, TWO
from ..operators.monthly import monthly_panel, monthly_sums, monthly_sums_with_taxes, publishable_panel
from ..sources.sinks import publish, run_path, write_parquet
from ..sources.tables import read_table
from . import families as fam
from .families import Step, apply_steps
from .report import feature_report

# ------------------------------------------------------------------ inputs


def load_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable daily rows (valid dates) of the raw daily table."""
    good, _ = normalise_daily(read_table(spark, base_dir, "daily_flows"))
    return good


def daily_flow_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the daily table's text dates; rows with unusable dates go to quarantine.

    The quarantined raw rows are written as Parquet under the shared work
    folder (a new ``daily_flows_quarantine/run=...`` folder per run) so they
    can be inspected and fixed; the usable rows are returned.
    """
    good, bad = normalise_daily(read_table(spark, base_dir, "daily_flows"))
    write_parquet(bad, run_path(spark, "daily_flows_quarantine"))
    return good


def daily_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company-day revenue distribution and gaps between revenue days."""
    cols = ("inn", "DT", "cutoff", "sal", "sal_nonc", "sal_rec", "sal_dist", "sal_nonc_dist",
            "gap_sal", "gap_sal_nonc", "gap_sal_rec", "gap_sal_dist", "gap_sal_nonc_dist",
            "gap_sal_rec_dist")
    signals = daily_signals(load_daily(spark, base_dir), keep=("sal", "sal_nonc", "sal_rec"))
    return expand_copies(signals).select(*cols)


def monthly_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per company and month: totals, composite taxes, concentration, gaps, ratios."""
    return publishable_panel(monthly_panel(load_daily(spark, base_dir)))


def _sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sums(load_daily(spark, base_dir))


def _family(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One family's columns; only the two that describe days within a month need the whole panel."""
    daily = load_daily(spark, base_dir)
    by_day = {"revenue_concentration": ("sal",), "revenue_regularity": GAP_MEASURES}
    months = monthly_panel(daily, measures=by_day[name]) if name in by_day else monthly_sums_with_taxes(daily)
    return apply_steps(months, fam.FAMILIES[name]("corrected"))


# ------------------------------------------------------------------ generic operators


def recency_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each company's months from newest (1) to oldest."""
    return apply_steps(_sums(spark, base_dir), [Step("n", R.recency_rank())])


def history_extent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month with the company's number of months and newest and oldest month."""
    return apply_steps(_sums(spark, base_dir), [
        Step("cnt", R.history_count()),
        Step("cutoff_max", R.history_max()),
        Step("cutoff_min", R.history_min()),
    ])


def ever_flag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 from the first month with an enforcement order onwards."""
    return apply_steps(_sums(spark, base_dir), [Step("ispoln_ever", R.ever(comparable(F.col("ispoln")) > 0))])


def rolling_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling sums of outgoing turnover over six horizons."""
    return apply_steps(_sums(spark, base_dir),
                       [Step(f"to_d_sum_{h.name}", R.rolling_sum("to_d", h)) for h in fam.SUM_HORIZONS])


def rolling_avg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling means of outgoing own-account transfers."""
    return apply_steps(_sums(spark, base_dir),
                       [Step(f"transout_avg_{h.name}", R.rolling_avg("transout", h)) for h in FOUR])


def rolling_masked_avg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling means of cash deposits with January counted as zero."""
    return apply_steps(_sums(spark, base_dir),
                       [Step(f"cash_in_mavg_{h.name}", R.rolling_masked_avg("cash_in", h)) for h in TWO])


def rolling_min_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest monthly incoming turnover over six and twelve months."""
    return apply_steps(_sums(spark, base_dir),
                       [Step(f"to_c_min_{h.name}", R.rolling_min("to_c", h)) for h in TWO])


def rolling_count_above_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with staff advances above 0 and above 5."""
    steps = [Step(f"onacc_cnt_{h.name}", R.count_above("onacc", 0, h)) for h in FOUR]
    steps += [Step(f"onacc5_cnt_{h.name}", R.count_above("onacc", 5, h)) for h in FOUR]
    return apply_steps(_sums(spark, base_dir), steps)


def rolling_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of own-account transfers in smoothed incoming turnover."""
    return apply_steps(_sums(spark, base_dir),
                       [Step(f"transin_r_{h.name}", R.rolling_ratio("transin", "to_c", h)) for h in TWO])


def trend_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent over older mean incoming turnover for five horizon pairs."""
    return apply_steps(_sums(spark, base_dir), fam.trend_steps("to_c_tr", "to_c", TREND_PAIRS, None))


def rolling_variation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient of variation of incoming turnover around each month's own mean."""
    return apply_steps(_sums(spark, base_dir), fam.variation_steps("to_c_cv", "to_c", TWO, None))


def _baseline_steps() -> list[Step]:
    return [Step("_b", R.rolling_avg("to_c", H1_12), layer=1, hidden=True)]


def baseline_deviation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremes of turnover minus its own yearly mean, over six months of turnover."""
    steps = _baseline_steps() + [
        Step("to_c_dev_max", R.deviation_extreme("to_c", "_b", "to_c", H1_6, "max"), layer=2),
        Step("to_c_dev_min", R.deviation_extreme("to_c", "_b", "to_c", H1_6, "min"), layer=2),
    ]
    return apply_steps(_sums(spark, base_dir), steps)


def below_baseline_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent months whose incoming turnover fell below that month's yearly mean."""
    steps = _baseline_steps() + [Step("to_c_below_cnt", R.count_below("to_c", "_b", H1_6), layer=2)]
    return apply_steps(_sums(spark, base_dir), steps)


# ------------------------------------------------------------------ feature families


def tax_regime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether profit, simplified or unified tax was ever paid up to each month."""
    return _family(spark, base_dir, "tax_regime")


def turnover_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked mean incoming turnover and net inflow."""
    return _family(spark, base_dir, "turnover_level")


def revenue_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked revenue means, revenue sums and the twelve-month minimum."""
    return _family(spark, base_dir, "revenue_level")


def revenue_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month mean share of revenue earned on top days."""
    return _family(spark, base_dir, "revenue_concentration")


def revenue_regularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month mean of the shortest long gap between revenue days."""
    return _family(spark, base_dir, "revenue_regularity")


def revenue_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month share of revenue by channel."""
    return _family(spark, base_dir, "revenue_mix")


def revenue_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent versus older mean monthly revenue."""
    return _family(spark, base_dir, "revenue_trend")


def revenue_volatility_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient of variation of masked monthly revenue."""
    return _family(spark, base_dir, "revenue_volatility")


def revenue_deviation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme deviations of revenue from its rolling means, and months below them."""
    return _family(spark, base_dir, "revenue_deviation")


def payroll_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payroll sum, mean, months paid, trends and variation."""
    return _family(spark, base_dir, "payroll")


def overdue_repayments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with overdue loan repayments and their sums."""
    return _family(spark, base_dir, "overdue_repayments")


def debt_service_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan repayment sums, means, months and variation."""
    return _family(spark, base_dir, "debt_service")


def loans_received_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans received: sums, means and months with receipts."""
    return _family(spark, base_dir, "loans_received")


def net_repayment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net debt repayment summed and averaged."""
    return _family(spark, base_dir, "net_repayment")


def repayment_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent versus older mean loan repayments."""
    return _family(spark, base_dir, "repayment_trend")


def enforcement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with enforcement-order payments and their sums."""
    return _family(spark, base_dir, "enforcement")


def tax_penalties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with tax fines and their sums."""
    return _family(spark, base_dir, "tax_penalties")


def other_penalties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with other fines and their sums."""
    return _family(spark, base_dir, "other_penalties")


def vat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with VAT payments and VAT paid."""
    return _family(spark, base_dir, "vat")


def profit_tax_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with profit tax and its mean."""
    return _family(spark, base_dir, "profit_tax")


def simplified_tax_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with simplified-regime tax and its mean."""
    return _family(spark, base_dir, "simplified_tax")


def unified_tax_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with unified imputed tax and its mean."""
    return _family(spark, base_dir, "unified_tax")


def income_taxes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with income-type taxes and their mean."""
    return _family(spark, base_dir, "income_taxes")


def insurance_contributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with insurance contributions and their mean."""
    return _family(spark, base_dir, "insurance_contributions")


def total_taxes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with any non-VAT tax and the mean total of those taxes."""
    return _family(spark, base_dir, "total_taxes")


def expense_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly operating costs, transport and rent."""
    return _family(spark, base_dir, "expense_profile")


def profit_margin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue less costs over smoothed revenue."""
    return _family(spark, base_dir, "profit_margin")


def owner_withdrawals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly withdrawals by the owners."""
    return _family(spark, base_dir, "owner_withdrawals")


def loans_issued_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly loans issued by the company."""
    return _family(spark, base_dir, "loans_issued")


# ------------------------------------------------------------------ screening and report


def latest_company_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's newest month with a few headline risk features."""
    steps = [
        Step("n", R.recency_rank()),
        Step("months", R.history_count()),
        Step("sal_sum_1_12", round_half_up(R.rolling_sum("sal", H1_12), 2)),
        Step("sal_tr_13_46", round_ratio(R.trend("sal", H1_3, H4_6), 2)),
        Step("pentax_cnt_1_12", R.count_above("pen_tax", 0, H1_12)),
        Step("ispoln_cnt_1_12", R.count_above("ispoln", 0, H1_12)),
        Step("del_repay_cnt_1_12", R.count_above("lo_del_repay", 0, H1_12)),
    ]
    wide = apply_steps(_sums(spark, base_dir), steps)
    return wide.where(F.col("n") == 1).drop("n")


def _report(spark: SparkSession, base_dir: str, table: str, profile: str,
            extended: bool) -> DataFrame:
    report = feature_report(load_daily(spark, base_dir), profile, extended)
    return publish(report, table, run_path(spark, table))


def feature_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 215-column report (corrected formulas) as a Parquet table."""
    return _report(spark, base_dir, "feature_report", "corrected", False)


def feature_report_literal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 215-column report with the original formulas kept as written."""
    return _report(spark, base_dir, "feature_report_literal", "literal", False)


def feature_report_extended_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the corrected report plus unified-tax and deviation features (229 columns)."""
    return _report(spark, base_dir, "feature_report_extended", "corrected", True)
