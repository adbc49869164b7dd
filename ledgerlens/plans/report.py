"""The company-month feature report.

``feature_report`` turns usable daily cash-flow rows into one wide row per
company and month: the monthly values, the company's history extent and
every feature family.  The whole report is one Spark plan with two
shuffles: one collapses exact copies of daily rows (combined map-side), one
clusters them by company; the monthly roll-up and every window reuse that
clustering.

Profiles:

* ``"corrected"`` (default): formulas as intended.
* ``"literal"``: the original formulas kept as written, on month frames -
  gaps from an unguarded ``last``, a 35/86400 default gap, ``gap_sal``
  returned for all three gap minima, profit tax counted twice in
  ``tax_inc``, tax flags that look only at later months, simplified-tax and
  income-tax features read from the unified tax, and transport and rent
  added to profit.
* ``extended=True`` (corrected only) appends the unified-tax features and
  both revenue-deviation sets: 229 columns instead of 215.

``n``, ``cnt`` and ``cutoff_max_s`` depend on later months by design; do not
feed them to a model that must only see the past.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.horizons import FOUR
from ..operators.monthly import monthly_panel
from . import families as fam
from .families import Step, apply_steps


def _block(prefix: str, kinds: tuple[str, ...]) -> list[str]:
    out = []
    for h in FOUR:
        for k in kinds:
            out.append(k.format(p=prefix, h=h.name))
    return out


_CNT_CNT5_SUM = ("{p}_cnt_{h}", "{p}5_cnt_{h}", "{p}_sum_{h}")
_CNT_AVG = ("{p}_cnt_{h}", "{p}_avg_{h}")

# Published column order of the report.
REPORT_COLUMNS: tuple[str, ...] = tuple(
    ["inn", "sal_stddev_1_6", "sal_stddev_1_12", "sal_stddev_7_12", "sal_stddev_13_24",
     "wage_stddev_1_6", "wage_stddev_1_12", "repay_stddev_1_6", "repay_stddev_1_12",
     "cutoff_s", "mth", "sal", "sal_90", "sal_95", "gap_sal_90", "gap_sal_nonc_90",
     "tax_profit", "tax_simp", "tax_unit", "to_c", "to_d", "gap_sal_rec_90", "cashin", "acq",
     "merch", "mbk", "inc_rent", "inc_trans", "wage", "lo_del_repay", "lo_repay", "lo_receiv",
     "ispoln", "pen_tax", "pen_oth", "selfcost", "transport", "rental", "bus_out", "lo_adv",
     "tax_nds", "tax_oth", "tax_sum",
     "n", "cnt", "cutoff_max_s", "cutoff_min_s", "tax_profit_fl", "tax_simp_fl", "tax_unit_fl",
     "toc_avg_1_6", "delta_avg_1_6", "sal_avg_1_6", "sal_sum_1_6", "toc_avg_1_12",
     "delta_avg_1_12", "sal_avg_7_12", "sal_sum_1_12", "sal_avg_1_12", "sal_90_1_6",
     "sal_95_1_6", "gap_sal_90_1_6", "gap_sal_nonc_90_1_6", "gap_sal_rec_90_1_6",
     "cashin_r_1_6", "acq_r_1_6", "merch_r_1_6", "mbk_r_1_6", "inc_rent_r_1_6",
     "inc_trans_r_1_6", "sal_tr_13_46", "sal_tr_13_712", "sal_tr_16_712", "sal_tr_16_1324",
     "sal_tr_112_1324", "sal_min_1_12",
     "wage_sum_1_6", "wage_avg_1_6", "wage_cnt_1_6", "wage_tr_16_712", "wage_tr_16_1324",
     "wage_tr_112_1324"]
    + ["del_repay_cnt_1_6", "del5_repay_cnt_1_6", "del_repay_sum_1_6",
       "del_repay_cnt_7_12", "del5_repay_cnt_7_12", "del_repay_sum_7_12",
       "del_repay_cnt_1_12", "del5_repay_cnt_1_12", "del_repay_sum_1_12",
       "del_repay_cnt_13_24", "del5_repay_cnt_13_24", "del_repay_sum_13_24"]
    + ["repay_sum_1_6", "repay_avg_1_6", "repay_cnt_1_6", "repay_sum_1_12", "repay_avg_1_12",
       "repay_cnt_1_12", "receiv_sum_1_6", "receiv_avg_1_6", "receiv_cnt_1_6",
       "receiv_sum_1_12", "receiv_avg_1_12", "receiv_cnt_1_12",
       "lodelta_sum_1_6", "lodelta_avg_1_6", "lodelta_sum_1_12", "lodelta_avg_1_12",
       "repay_tr_13_46", "repay_tr_13_712", "repay_tr_16_712", "repay_tr_16_1324",
       "repay_tr_112_1324"]
    + _block("ispoln", _CNT_CNT5_SUM)
    + _block("pentax", _CNT_CNT5_SUM)
    + _block("penoth", _CNT_CNT5_SUM)
    + _block("nds", ("{p}_cnt_{h}", "{p}_sum_{h}"))
    + _block("taxprofit", _CNT_AVG)
    + _block("taxsimp", _CNT_AVG)
    + _block("taxinc", _CNT_AVG)
    + _block("tax", _CNT_AVG)
    + _block("taxsum", _CNT_AVG)
    + ["selfcost_avg_1_6", "transport_avg_1_6", "rental_avg_1_6", "profit_r_1_6",
       "selfcost_avg_1_12", "transport_avg_1_12", "rental_avg_1_12", "profit_r_1_12"]
    + [f"busout_avg_{h.name}" for h in FOUR]
    + [f"loadv_avg_{h.name}" for h in FOUR]
)

# Columns appended by the extended report.
EXTENDED_COLUMNS: tuple[str, ...] = tuple(
    _block("taxunit", _CNT_AVG)
    + ["sal_6m_dev_max", "sal_6m_dev_min", "sal_6m_dev_neg_cnt",
       "sal_12m_dev_max", "sal_12m_dev_min", "sal_12m_dev_neg_cnt"]
)

# Families in the base report; the extended report adds the other two.
_BASE_FAMILIES = tuple(n for n in fam.FAMILIES if n not in ("unified_tax", "revenue_deviation"))


def report_steps(profile: str = "corrected", extended: bool = False) -> list[Step]:
    """Every feature step of the report for the given profile."""
    return list(_report_steps(profile, extended))


@lru_cache(maxsize=None)
def _report_steps(profile: str, extended: bool) -> tuple[Step, ...]:
    # Column expressions name their inputs and bind to no DataFrame, so the
    # few hundred of them are built once per process and shared by every run.
    names = _BASE_FAMILIES + (("unified_tax", "revenue_deviation") if extended else ())
    steps = fam.history_steps()
    for n in names:
        steps += fam.FAMILIES[n](profile)
    return tuple(steps)


def feature_report(daily: DataFrame, profile: str = "corrected",
                   extended: bool = False) -> DataFrame:
    """The company-month feature report from usable daily rows.

    ``daily`` holds ``inn``, ``DT``, ``cutoff`` and the daily measures (as
    produced by ``normalise_daily`` or ``daily_flows_from_ledger``).
    """
    if extended and profile != "corrected":
        raise ValueError("the extended report exists for the corrected profile only")
    panel = monthly_panel(daily, profile)
    steps = report_steps(profile, extended)
    keys = ("inn", "cutoff", "mth", "idx") + tuple(panel.columns[2:])
    wide = apply_steps(panel, steps, keys=tuple(dict.fromkeys(keys)))
    wide = wide.withColumns({
        "cashin": F.col("cash_in"),
        "cutoff_s": F.col("cutoff").cast("string"),
        "cutoff_max_s": F.col("cutoff_max").cast("string"),
        "cutoff_min_s": F.col("cutoff_min").cast("string"),
    })
    columns = REPORT_COLUMNS + (EXTENDED_COLUMNS if extended else ())
    return wide.select(*columns)
