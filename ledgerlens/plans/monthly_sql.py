"""Reference SQL (DuckDB dialect) for the daily-table jobs.

Each constant is a complete query over the source tables registered as views
under their own names.  They restate what each job returns in plain SQL,
written independently of the DataFrame code, and the tests compare the two.
Rounding follows the same rule on both sides: cast to a six-place decimal,
then round half away from zero.
"""

from __future__ import annotations

# Usable daily rows: both text dates valid as yyyy-MM-dd in their first ten
# characters, a company named.
_DAILY = """
daily AS (
  SELECT *,
         CAST(try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') AS DATE) AS DT,
         CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cutoff
  FROM daily_flows
),
usable AS (
  SELECT * FROM daily WHERE inn IS NOT NULL AND DT IS NOT NULL AND cutoff IS NOT NULL
)"""

# Monthly values are compared with thresholds at six decimal places, so the
# last-bit noise of a floating-point sum never flips a comparison.

# Monthly sums of every measure, with the month and the month index.
_MONTHLY = _DAILY + """,
m AS (
  SELECT inn, cutoff,
         CAST(month(cutoff) AS INTEGER) AS mth,
         year(cutoff) * 12 + month(cutoff) AS idx,
         sum(to_d) AS to_d, sum(to_c) AS to_c, sum(sal) AS sal, sum(cash_in) AS cash_in,
         sum(acq) AS acq, sum(merch) AS merch, sum(mbk) AS mbk, sum(inc_rent) AS inc_rent,
         sum(inc_trans) AS inc_trans, sum(transin) AS transin, sum(transout) AS transout,
         sum(lo_receiv) AS lo_receiv, sum(onacc) AS onacc, sum(selfcost) AS selfcost,
         sum(transport) AS transport, sum(rental) AS rental, sum(wage) AS wage,
         sum(tax_nds) AS tax_nds, sum(tax_profit) AS tax_profit, sum(tax_simp) AS tax_simp,
         sum(tax_unit) AS tax_unit, sum(tax_oth) AS tax_oth, sum(lo_adv) AS lo_adv,
         sum(bus_out) AS bus_out, sum(lo_repay) AS lo_repay, sum(lo_del_repay) AS lo_del_repay,
         sum(ispoln) AS ispoln, sum(pen_tax) AS pen_tax, sum(pen_oth) AS pen_oth,
         sum(tax_oth + tax_unit + tax_simp + tax_profit) AS tax_sum,
         sum(tax_unit + tax_simp + tax_profit) AS tax_inc
  FROM usable GROUP BY inn, cutoff
)"""

# Daily signals: gaps first, then within-month distributions.
_SIGNALS = _DAILY + """,
g AS (
  SELECT *, (DT - DATE '1970-01-01') AS dnum FROM usable
),
gaps AS (
  SELECT *,
    DT - max(CASE WHEN sal > 0 THEN DT END) OVER (PARTITION BY inn ORDER BY dnum
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_sal,
    DT - max(CASE WHEN sal_nonc > 0 THEN DT END) OVER (PARTITION BY inn ORDER BY dnum
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_sal_nonc,
    DT - max(CASE WHEN sal_rec > 0 THEN DT END) OVER (PARTITION BY inn ORDER BY dnum
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_sal_rec
  FROM g
),
sig AS (
  SELECT *,
    CAST(round(CAST(cume_dist() OVER (PARTITION BY inn, cutoff ORDER BY sal ASC NULLS FIRST) AS DECIMAL(38,9)), 2) AS DOUBLE) AS sal_dist,
    CAST(round(CAST(cume_dist() OVER (PARTITION BY inn, cutoff ORDER BY sal_nonc ASC NULLS FIRST) AS DECIMAL(38,9)), 2) AS DOUBLE) AS sal_nonc_dist,
    CAST(round(CAST(cume_dist() OVER (PARTITION BY inn, cutoff ORDER BY gap_sal ASC NULLS FIRST) AS DECIMAL(38,9)), 2) AS DOUBLE) AS gap_sal_dist,
    CAST(round(CAST(cume_dist() OVER (PARTITION BY inn, cutoff ORDER BY gap_sal_nonc ASC NULLS FIRST) AS DECIMAL(38,9)), 2) AS DOUBLE) AS gap_sal_nonc_dist,
    CAST(round(CAST(cume_dist() OVER (PARTITION BY inn, cutoff ORDER BY gap_sal_rec ASC NULLS FIRST) AS DECIMAL(38,9)), 2) AS DOUBLE) AS gap_sal_rec_dist
  FROM gaps
)"""

DAILY_NORMALISATION_SQL = _DAILY.replace("daily AS (", "WITH daily AS (", 1) + """
SELECT inn, DT, cutoff, to_d, to_c, sal0, sal, cash_in, sal_nonc, acq, merch, mbk, inc_rent,
       inc_trans, sal_rec, transin, lo_receiv, onacc_back, in1, in2, in4, in5_inc, selfcost,
       transport, rental, wage, tax_nds, tax_profit, tax_simp, tax_unit, tax_oth, transout,
       cashout, lo_adv_cash, lo_adv, onacc_cash, onacc, bus_out, lo_repay, lo_early_repay,
       lo_del_repay, ispoln, pen_tax, pen_oth
FROM daily WHERE DT IS NOT NULL AND cutoff IS NOT NULL
"""

DAILY_SIGNALS_SQL = "WITH" + _SIGNALS + """
SELECT inn, DT, cutoff, sal, sal_nonc, sal_rec, sal_dist, sal_nonc_dist,
       CAST(gap_sal AS INTEGER) AS gap_sal, CAST(gap_sal_nonc AS INTEGER) AS gap_sal_nonc,
       CAST(gap_sal_rec AS INTEGER) AS gap_sal_rec,
       gap_sal_dist, gap_sal_nonc_dist, gap_sal_rec_dist
FROM sig
"""

MONTHLY_PANEL_SQL = "WITH" + _SIGNALS + """
SELECT inn, cutoff, CAST(month(cutoff) AS INTEGER) AS mth,
  sum(sal) AS sal, sum(cash_in) AS cashin, sum(acq) AS acq, sum(merch) AS merch,
  sum(mbk) AS mbk, sum(inc_rent) AS inc_rent, sum(inc_trans) AS inc_trans, sum(wage) AS wage,
  sum(selfcost) AS selfcost, sum(transport) AS transport, sum(rental) AS rental,
  sum(ispoln) AS ispoln, sum(pen_tax) AS pen_tax, sum(pen_oth) AS pen_oth,
  sum(tax_nds) AS tax_nds, sum(tax_oth) AS tax_oth, sum(tax_profit) AS tax_profit,
  sum(tax_simp) AS tax_simp, sum(tax_unit) AS tax_unit, sum(transin) AS transin,
  sum(transout) AS transout, sum(lo_receiv) AS lo_receiv, sum(lo_repay) AS lo_repay,
  sum(lo_del_repay) AS lo_del_repay, sum(lo_early_repay) AS lo_early_repay,
  sum(lo_adv) AS lo_adv, sum(bus_out) AS bus_out, sum(to_d) AS to_d, sum(to_c) AS to_c,
  sum(tax_oth + tax_unit + tax_simp + tax_profit) AS tax_sum,
  sum(tax_unit + tax_simp + tax_profit) AS tax_inc,
  CAST(round(CAST(sum(CASE WHEN sal_dist > 0.9 THEN sal ELSE 0 END)
        / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS sal_90,
  CAST(round(CAST(sum(CASE WHEN sal_dist > 0.95 THEN sal ELSE 0 END)
        / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS sal_95,
  CAST(min(CASE WHEN gap_sal_dist > 0.9 THEN gap_sal ELSE 35 END) AS INTEGER) AS gap_sal_90,
  CAST(min(CASE WHEN gap_sal_nonc_dist > 0.9 THEN gap_sal_nonc ELSE 35 END) AS INTEGER) AS gap_sal_nonc_90,
  CAST(min(CASE WHEN gap_sal_rec_dist > 0.9 THEN gap_sal_rec ELSE 35 END) AS INTEGER) AS gap_sal_rec_90,
  CAST(round(CAST(sum(cashout) / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS cashout_r,
  CAST(round(CAST(sum(lo_adv_cash) / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS lo_adv_cash_r,
  CAST(round(CAST(sum(onacc_cash) / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS onacc_cash_r,
  CAST(round(CAST(sum(onacc) / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS onacc_r,
  CAST(round(CAST(sum(onacc_back) / NULLIF(sum(sal + 0.1), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS onacc_back_r
FROM sig GROUP BY inn, cutoff
"""


def _frame(a: int, b: int) -> str:
    """Window clause for months a..b back (1 = current) over the month index."""
    hi = "CURRENT ROW" if a == 1 else f"{a - 1} PRECEDING"
    return f"OVER (PARTITION BY inn ORDER BY idx RANGE BETWEEN {b - 1} PRECEDING AND {hi})"


# The frames used below, spelled out once.
F1_3, F4_6, F1_6 = _frame(1, 3), _frame(4, 6), _frame(1, 6)
F7_12, F1_12, F13_24 = _frame(7, 12), _frame(1, 12), _frame(13, 24)


def _r(expr: str, places: int) -> str:
    digits = 9 if "/" in expr else 6  # quotients must not be rounded twice
    return f"CAST(round(CAST({expr} AS DECIMAL(38,{digits})), {places}) AS DOUBLE)"


RECENCY_RANK_SQL = "WITH" + _MONTHLY + """
SELECT inn, cutoff, CAST(row_number() OVER (PARTITION BY inn ORDER BY cutoff DESC) AS INTEGER) AS n
FROM m
"""

HISTORY_EXTENT_SQL = "WITH" + _MONTHLY + """
SELECT inn, cutoff, count(*) OVER (PARTITION BY inn) AS cnt,
       max(cutoff) OVER (PARTITION BY inn) AS cutoff_max,
       min(cutoff) OVER (PARTITION BY inn) AS cutoff_min
FROM m
"""

EVER_FLAG_SQL = "WITH" + _MONTHLY + """
SELECT a.inn, a.cutoff,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM m b WHERE b.inn = a.inn AND b.idx <= a.idx
                               AND CAST(b.ispoln AS DECIMAL(38,6)) > 0) THEN 1 ELSE 0 END AS INTEGER) AS ispoln_ever
FROM m a
"""

ROLLING_SUM_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  sum(to_d) {F1_3} AS to_d_sum_1_3, sum(to_d) {F4_6} AS to_d_sum_4_6,
  sum(to_d) {F1_6} AS to_d_sum_1_6, sum(to_d) {F7_12} AS to_d_sum_7_12,
  sum(to_d) {F1_12} AS to_d_sum_1_12, sum(to_d) {F13_24} AS to_d_sum_13_24
FROM m
"""

ROLLING_AVG_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  avg(transout) {F1_6} AS transout_avg_1_6, avg(transout) {F7_12} AS transout_avg_7_12,
  avg(transout) {F1_12} AS transout_avg_1_12, avg(transout) {F13_24} AS transout_avg_13_24
FROM m
"""

ROLLING_MASKED_AVG_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  avg(CASE WHEN mth = 1 THEN 0 ELSE cash_in END) {F1_6} AS cash_in_mavg_1_6,
  avg(CASE WHEN mth = 1 THEN 0 ELSE cash_in END) {F1_12} AS cash_in_mavg_1_12
FROM m
"""

ROLLING_MIN_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff, min(to_c) {F1_6} AS to_c_min_1_6, min(to_c) {F1_12} AS to_c_min_1_12
FROM m
"""

ROLLING_COUNT_ABOVE_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS onacc_cnt_1_6,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F7_12} AS BIGINT) AS onacc_cnt_7_12,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS onacc_cnt_1_12,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F13_24} AS BIGINT) AS onacc_cnt_13_24,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 5 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS onacc5_cnt_1_6,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 5 THEN 1 ELSE 0 END) {F7_12} AS BIGINT) AS onacc5_cnt_7_12,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 5 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS onacc5_cnt_1_12,
  CAST(sum(CASE WHEN CAST(onacc AS DECIMAL(38,6)) > 5 THEN 1 ELSE 0 END) {F13_24} AS BIGINT) AS onacc5_cnt_13_24
FROM m
"""

ROLLING_RATIO_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  sum(transin) {F1_6} / NULLIF(sum(to_c + 0.1) {F1_6}, 0) AS transin_r_1_6,
  sum(transin) {F1_12} / NULLIF(sum(to_c + 0.1) {F1_12}, 0) AS transin_r_1_12
FROM m
"""

TREND_RATIO_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  avg(to_c) {F1_3} / NULLIF(avg(to_c + 0.1) {F4_6}, 0) AS to_c_tr_13_46,
  avg(to_c) {F1_3} / NULLIF(avg(to_c + 0.1) {F7_12}, 0) AS to_c_tr_13_712,
  avg(to_c) {F1_6} / NULLIF(avg(to_c + 0.1) {F7_12}, 0) AS to_c_tr_16_712,
  avg(to_c) {F1_6} / NULLIF(avg(to_c + 0.1) {F13_24}, 0) AS to_c_tr_16_1324,
  avg(to_c) {F1_12} / NULLIF(avg(to_c + 0.1) {F13_24}, 0) AS to_c_tr_112_1324
FROM m
"""

ROLLING_VARIATION_SQL = "WITH" + _MONTHLY + f""",
mm AS (SELECT *, avg(to_c) {F1_6} AS mu6, avg(to_c) {F1_12} AS mu12 FROM m),
pp AS (SELECT *, (to_c - mu6) * (to_c - mu6) AS p6, (to_c - mu12) * (to_c - mu12) AS p12 FROM mm)
SELECT inn, cutoff,
  CASE WHEN count(p6) {F1_6} >= 2 THEN
    sqrt(sum(p6) {F1_6} / (count(p6) {F1_6} - 1)) / NULLIF(avg(to_c + 0.1) {F1_6}, 0) END AS to_c_cv_1_6,
  CASE WHEN count(p12) {F1_12} >= 2 THEN
    sqrt(sum(p12) {F1_12} / (count(p12) {F1_12} - 1)) / NULLIF(avg(to_c + 0.1) {F1_12}, 0) END AS to_c_cv_1_12
FROM pp
"""

BASELINE_DEVIATION_SQL = "WITH" + _MONTHLY + f""",
bb AS (SELECT *, avg(to_c) {F1_12} AS b FROM m)
SELECT inn, cutoff,
  max(to_c - b) {F1_6} / NULLIF(sum(to_c + 0.1) {F1_6}, 0) AS to_c_dev_max,
  min(to_c - b) {F1_6} / NULLIF(sum(to_c + 0.1) {F1_6}, 0) AS to_c_dev_min
FROM bb
"""

BELOW_BASELINE_COUNT_SQL = "WITH" + _MONTHLY + f""",
bb AS (SELECT *, avg(to_c) {F1_12} AS b FROM m)
SELECT inn, cutoff,
  CAST(sum(CASE WHEN CAST(to_c - b AS DECIMAL(38,6)) < 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS to_c_below_cnt
FROM bb
"""


def _count_sum(prefix: str, five: str, x: str) -> str:
    cols = []
    for name, fr in (("1_6", F1_6), ("7_12", F7_12), ("1_12", F1_12), ("13_24", F13_24)):
        cols.append(f"CAST(sum(CASE WHEN CAST({x} AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {fr} AS BIGINT) AS {prefix}_cnt_{name}")
        if five:
            cols.append(f"CAST(sum(CASE WHEN CAST({x} AS DECIMAL(38,6)) > 5 THEN 1 ELSE 0 END) {fr} AS BIGINT) AS {five}_cnt_{name}")
        cols.append(f"sum({x}) {fr} AS {prefix}_sum_{name}")
    return "WITH" + _MONTHLY + "\nSELECT inn, cutoff,\n  " + ",\n  ".join(cols) + "\nFROM m\n"


def _count_avg(prefix: str, x: str) -> str:
    cols = []
    for name, fr in (("1_6", F1_6), ("7_12", F7_12), ("1_12", F1_12), ("13_24", F13_24)):
        cols.append(f"CAST(sum(CASE WHEN CAST({x} AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {fr} AS BIGINT) AS {prefix}_cnt_{name}")
        cols.append(f"{_r(f'avg({x}) {fr}', 0)} AS {prefix}_avg_{name}")
    return "WITH" + _MONTHLY + "\nSELECT inn, cutoff,\n  " + ",\n  ".join(cols) + "\nFROM m\n"


OVERDUE_REPAYMENTS_SQL = _count_sum("del_repay", "del5_repay", "lo_del_repay")
ENFORCEMENT_SQL = _count_sum("ispoln", "ispoln5", "ispoln")
TAX_PENALTIES_SQL = _count_sum("pentax", "pentax5", "pen_tax")
OTHER_PENALTIES_SQL = _count_sum("penoth", "penoth5", "pen_oth")
VAT_SQL = _count_sum("nds", "", "tax_nds")
PROFIT_TAX_SQL = _count_avg("taxprofit", "tax_profit")
SIMPLIFIED_TAX_SQL = _count_avg("taxsimp", "tax_simp")
UNIFIED_TAX_SQL = _count_avg("taxunit", "tax_unit")
INCOME_TAXES_SQL = _count_avg("taxinc", "tax_inc")
INSURANCE_CONTRIBUTIONS_SQL = _count_avg("tax", "tax_oth")
TOTAL_TAXES_SQL = _count_avg("taxsum", "tax_sum")

OWNER_WITHDRAWALS_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  {_r(f'avg(bus_out) {F1_6}', 0)} AS busout_avg_1_6, {_r(f'avg(bus_out) {F7_12}', 0)} AS busout_avg_7_12,
  {_r(f'avg(bus_out) {F1_12}', 0)} AS busout_avg_1_12, {_r(f'avg(bus_out) {F13_24}', 0)} AS busout_avg_13_24
FROM m
"""

LOANS_ISSUED_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  {_r(f'avg(lo_adv) {F1_6}', 0)} AS loadv_avg_1_6, {_r(f'avg(lo_adv) {F7_12}', 0)} AS loadv_avg_7_12,
  {_r(f'avg(lo_adv) {F1_12}', 0)} AS loadv_avg_1_12, {_r(f'avg(lo_adv) {F13_24}', 0)} AS loadv_avg_13_24
FROM m
"""

TAX_REGIME_SQL = "WITH" + _MONTHLY + """
SELECT inn, cutoff,
  CAST(max(CASE WHEN CAST(tax_profit AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS tax_profit_fl,
  CAST(max(CASE WHEN CAST(tax_simp AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS tax_simp_fl,
  CAST(max(CASE WHEN CAST(tax_unit AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS tax_unit_fl
FROM m
WINDOW w AS (PARTITION BY inn ORDER BY idx RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TURNOVER_LEVEL_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, CASE WHEN mth = 1 THEN 0 ELSE to_c END AS mc,
             CASE WHEN mth = 1 THEN 0 ELSE to_c - to_d END AS md FROM m)
SELECT inn, cutoff,
  {_r(f'avg(mc) {F1_6}', 2)} AS toc_avg_1_6, {_r(f'avg(md) {F1_6}', 2)} AS delta_avg_1_6,
  {_r(f'avg(mc) {F1_12}', 2)} AS toc_avg_1_12, {_r(f'avg(md) {F1_12}', 2)} AS delta_avg_1_12
FROM x
"""

REVENUE_LEVEL_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, CASE WHEN mth = 1 THEN 0 ELSE sal END AS ms FROM m)
SELECT inn, cutoff,
  {_r(f'avg(ms) {F1_6}', 2)} AS sal_avg_1_6, {_r(f'sum(sal) {F1_6}', 2)} AS sal_sum_1_6,
  {_r(f'avg(ms) {F7_12}', 2)} AS sal_avg_7_12, {_r(f'sum(sal) {F1_12}', 2)} AS sal_sum_1_12,
  {_r(f'avg(ms) {F1_12}', 2)} AS sal_avg_1_12, {_r(f'min(sal) {F1_12}', 0)} AS sal_min_1_12
FROM x
"""

_PANEL = "WITH p AS (" + MONTHLY_PANEL_SQL + "),\npm AS (SELECT *, year(cutoff) * 12 + month(cutoff) AS idx FROM p)"

REVENUE_CONCENTRATION_SQL = _PANEL + f"""
SELECT inn, cutoff,
  {_r(f'avg(CASE WHEN mth = 1 THEN 0 ELSE sal_90 END) {F1_6}', 2)} AS sal_90_1_6,
  {_r(f'avg(CASE WHEN mth = 1 THEN 0 ELSE sal_95 END) {F1_6}', 2)} AS sal_95_1_6
FROM pm
"""

REVENUE_REGULARITY_SQL = _PANEL + f"""
SELECT inn, cutoff,
  {_r(f'avg(CASE WHEN mth = 1 THEN 0 ELSE gap_sal_90 END) {F1_6}', 2)} AS gap_sal_90_1_6,
  {_r(f'avg(CASE WHEN mth = 1 THEN 0 ELSE gap_sal_nonc_90 END) {F1_6}', 2)} AS gap_sal_nonc_90_1_6,
  {_r(f'avg(CASE WHEN mth = 1 THEN 0 ELSE gap_sal_rec_90 END) {F1_6}', 2)} AS gap_sal_rec_90_1_6
FROM pm
"""

REVENUE_MIX_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  {_r(f'sum(cash_in) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS cashin_r_1_6,
  {_r(f'sum(acq) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS acq_r_1_6,
  {_r(f'sum(merch) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS merch_r_1_6,
  {_r(f'sum(mbk) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS mbk_r_1_6,
  {_r(f'sum(inc_rent) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS inc_rent_r_1_6,
  {_r(f'sum(inc_trans) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS inc_trans_r_1_6
FROM m
"""


def _trends(prefix: str, x: str, pairs: tuple[tuple[str, str, str], ...]) -> str:
    cols = [f"{_r(f'avg({x}) {r} / NULLIF(avg({x} + 0.1) {o}, 0)', 2)} AS {prefix}_{n}"
            for n, r, o in pairs]
    return ",\n  ".join(cols)


_ALL_PAIRS = (("13_46", F1_3, F4_6), ("13_712", F1_3, F7_12), ("16_712", F1_6, F7_12),
              ("16_1324", F1_6, F13_24), ("112_1324", F1_12, F13_24))

REVENUE_TREND_SQL = "WITH" + _MONTHLY + "\nSELECT inn, cutoff,\n  " + _trends("sal_tr", "sal", _ALL_PAIRS) + "\nFROM m\n"
REPAYMENT_TREND_SQL = "WITH" + _MONTHLY + "\nSELECT inn, cutoff,\n  " + _trends("repay_tr", "lo_repay", _ALL_PAIRS) + "\nFROM m\n"


def _cv(x: str, mean_col: str, fr: str) -> str:
    p = f"({x} - {mean_col}) * ({x} - {mean_col})"
    return (f"CASE WHEN count({p}) {fr} >= 2 THEN {_r(f'sqrt(sum({p}) {fr} / (count({p}) {fr} - 1)) / NULLIF(avg({x} + 0.1) {fr}, 0)', 2)} END")


REVENUE_VOLATILITY_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, CASE WHEN mth = 1 THEN 0 ELSE sal END AS ms FROM m),
y AS (SELECT *, avg(ms) {F1_6} AS a1, avg(ms) {F7_12} AS a2, avg(ms) {F1_12} AS a3, avg(ms) {F13_24} AS a4 FROM x)
SELECT inn, cutoff,
  {_cv('ms', 'a1', F1_6)} AS sal_stddev_1_6,
  {_cv('ms', 'a2', F7_12)} AS sal_stddev_7_12,
  {_cv('ms', 'a3', F1_12)} AS sal_stddev_1_12,
  {_cv('ms', 'a4', F13_24)} AS sal_stddev_13_24
FROM y
"""

REVENUE_DEVIATION_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, CASE WHEN mth = 1 THEN 0 ELSE sal END AS ms FROM m),
y AS (SELECT *, {_r(f'avg(ms) {F1_6}', 2)} AS a6, {_r(f'avg(ms) {F1_12}', 2)} AS a12 FROM x)
SELECT inn, cutoff,
  {_r(f'max(sal - a6) {F1_6} / NULLIF(sum(a6 + 0.1) {F1_6}, 0)', 2)} AS sal_6m_dev_max,
  {_r(f'min(sal - a6) {F1_6} / NULLIF(sum(a6 + 0.1) {F1_6}, 0)', 2)} AS sal_6m_dev_min,
  CAST(sum(CASE WHEN CAST(sal - a6 AS DECIMAL(38,6)) < 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS sal_6m_dev_neg_cnt,
  {_r(f'max(sal - a12) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS sal_12m_dev_max,
  {_r(f'min(sal - a12) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS sal_12m_dev_min,
  CAST(sum(CASE WHEN CAST(sal - a12 AS DECIMAL(38,6)) < 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS sal_12m_dev_neg_cnt
FROM y
"""

PAYROLL_SQL = "WITH" + _MONTHLY + f""",
y AS (SELECT *, avg(wage) {F1_6} AS a6, avg(wage) {F1_12} AS a12 FROM m)
SELECT inn, cutoff,
  sum(wage) {F1_6} AS wage_sum_1_6,
  {_r(f'avg(wage) {F1_6}', 0)} AS wage_avg_1_6,
  CAST(sum(CASE WHEN CAST(wage AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS wage_cnt_1_6,
  {_trends("wage_tr", "wage", _ALL_PAIRS[2:])},
  {_cv('wage', 'a6', F1_6)} AS wage_stddev_1_6,
  {_cv('wage', 'a12', F1_12)} AS wage_stddev_1_12
FROM y
"""

DEBT_SERVICE_SQL = "WITH" + _MONTHLY + f""",
y AS (SELECT *, avg(lo_repay) {F1_6} AS a6, avg(lo_repay) {F1_12} AS a12 FROM m)
SELECT inn, cutoff,
  sum(lo_repay) {F1_6} AS repay_sum_1_6, {_r(f'avg(lo_repay) {F1_6}', 0)} AS repay_avg_1_6,
  CAST(sum(CASE WHEN CAST(lo_repay AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS repay_cnt_1_6,
  {_cv('lo_repay', 'a6', F1_6)} AS repay_stddev_1_6,
  sum(lo_repay) {F1_12} AS repay_sum_1_12, {_r(f'avg(lo_repay) {F1_12}', 0)} AS repay_avg_1_12,
  CAST(sum(CASE WHEN CAST(lo_repay AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS repay_cnt_1_12,
  {_cv('lo_repay', 'a12', F1_12)} AS repay_stddev_1_12
FROM y
"""

LOANS_RECEIVED_SQL = "WITH" + _MONTHLY + f"""
SELECT inn, cutoff,
  sum(lo_receiv) {F1_6} AS receiv_sum_1_6, {_r(f'avg(lo_receiv) {F1_6}', 0)} AS receiv_avg_1_6,
  CAST(sum(CASE WHEN CAST(lo_receiv AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_6} AS BIGINT) AS receiv_cnt_1_6,
  sum(lo_receiv) {F1_12} AS receiv_sum_1_12, {_r(f'avg(lo_receiv) {F1_12}', 0)} AS receiv_avg_1_12,
  CAST(sum(CASE WHEN CAST(lo_receiv AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS receiv_cnt_1_12
FROM m
"""

NET_REPAYMENT_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, lo_repay - lo_receiv AS d FROM m)
SELECT inn, cutoff,
  sum(d) {F1_6} AS lodelta_sum_1_6, {_r(f'avg(d) {F1_6}', 0)} AS lodelta_avg_1_6,
  sum(d) {F1_12} AS lodelta_sum_1_12, {_r(f'avg(d) {F1_12}', 0)} AS lodelta_avg_1_12
FROM x
"""

EXPENSE_PROFILE_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, selfcost + transport + rental AS c FROM m)
SELECT inn, cutoff,
  {_r(f'avg(c) {F1_6}', 0)} AS selfcost_avg_1_6, {_r(f'avg(transport) {F1_6}', 0)} AS transport_avg_1_6,
  {_r(f'avg(rental) {F1_6}', 0)} AS rental_avg_1_6,
  {_r(f'avg(c) {F1_12}', 0)} AS selfcost_avg_1_12, {_r(f'avg(transport) {F1_12}', 0)} AS transport_avg_1_12,
  {_r(f'avg(rental) {F1_12}', 0)} AS rental_avg_1_12
FROM x
"""

PROFIT_MARGIN_SQL = "WITH" + _MONTHLY + f""",
x AS (SELECT *, sal - selfcost - transport - rental AS pm FROM m)
SELECT inn, cutoff,
  {_r(f'sum(pm) {F1_6} / NULLIF(sum(sal + 0.1) {F1_6}, 0)', 2)} AS profit_r_1_6,
  {_r(f'sum(pm) {F1_12} / NULLIF(sum(sal + 0.1) {F1_12}, 0)', 2)} AS profit_r_1_12
FROM x
"""

LATEST_COMPANY_SNAPSHOT_SQL = "WITH" + _MONTHLY + f""",
x AS (
  SELECT inn, cutoff,
    row_number() OVER (PARTITION BY inn ORDER BY cutoff DESC) AS n,
    count(*) OVER (PARTITION BY inn) AS months,
    {_r(f'sum(sal) {F1_12}', 2)} AS sal_sum_1_12,
    {_r(f'avg(sal) {F1_3} / NULLIF(avg(sal + 0.1) {F4_6}, 0)', 2)} AS sal_tr_13_46,
    CAST(sum(CASE WHEN CAST(pen_tax AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS pentax_cnt_1_12,
    CAST(sum(CASE WHEN CAST(ispoln AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS ispoln_cnt_1_12,
    CAST(sum(CASE WHEN CAST(lo_del_repay AS DECIMAL(38,6)) > 0 THEN 1 ELSE 0 END) {F1_12} AS BIGINT) AS del_repay_cnt_1_12
  FROM m
)
SELECT inn, cutoff, months, sal_sum_1_12, sal_tr_13_46, pentax_cnt_1_12, ispoln_cnt_1_12,
       del_repay_cnt_1_12
FROM x WHERE n = 1
"""
