"""Reference SQL (DuckDB dialect) for the single-operator jobs."""

from __future__ import annotations

from .ledger_sql import LEDGER_ASSEMBLY_SQL, PERIOD_SCAN_SQL
from .monthly_sql import DAILY_NORMALISATION_SQL, DAILY_SIGNALS_SQL, MONTHLY_PANEL_SQL


def _subset(sql: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({sql}) q"


_KNOWN = ("inn, currency_id, is_debit, purpose, amount, payment_type_id, branch_id, "
          "debit_account, credit_account, payee_client_id, posted_at")

TABLE_SCAN_SQL = "SELECT client_id, inn, kpp AS registration_code FROM companies"
PARQUET_SINK_SQL = PERIOD_SCAN_SQL
EXTERNAL_TABLE_SQL = PERIOD_SCAN_SQL
DAILY_NORMALISE_SQL = DAILY_NORMALISATION_SQL

JOIN_ACCOUNTS_SQL = """
SELECT c.client_id, c.inn, c.kpp, a.ledger_id, a.currency_id
FROM companies c JOIN accounts a ON a.client_id = c.client_id
"""

JOIN_POSTINGS_SQL = """
SELECT c.client_id, c.inn, c.kpp, a.ledger_id, a.currency_id, s.posting_id, s.payment_id,
       s.is_debit, s.booked_at
FROM companies c
JOIN accounts a ON a.client_id = c.client_id
JOIN postings s ON s.ledger_id = a.ledger_id
WHERE s.booked_at > TIMESTAMP '2016-06-01 00:00:01' AND s.booked_at < TIMESTAMP '2017-05-31 23:59:59'
"""

JOIN_PAYMENTS_SQL = LEDGER_ASSEMBLY_SQL

KNOWN_ENTITIES_SQL = _subset(LEDGER_ASSEMBLY_SQL, _KNOWN) + " WHERE inn IS NOT NULL"

LOOKUP_BRANCH_SQL = f"""
SELECT k.*, b.branch_code FROM ({KNOWN_ENTITIES_SQL}) k JOIN branches b ON b.branch_id = k.branch_id
"""

LOOKUP_PAYMENT_TYPE_SQL = f"""
SELECT k.*, t.type_code FROM ({KNOWN_ENTITIES_SQL}) k
JOIN payment_types t ON t.payment_type_id = k.payment_type_id
"""

LOOKUP_CURRENCY_SQL = f"""
SELECT k.*, c.iso_code FROM ({KNOWN_ENTITIES_SQL}) k JOIN currencies c ON c.currency_id = k.currency_id
"""

VALUE_DISTRIBUTION_SQL = _subset(DAILY_SIGNALS_SQL,
                                 "inn, DT, cutoff, sal, sal_nonc, sal_dist, sal_nonc_dist")
ACTIVITY_GAP_SQL = _subset(DAILY_SIGNALS_SQL,
                           "inn, DT, cutoff, sal, sal_nonc, sal_rec, gap_sal, gap_sal_nonc, gap_sal_rec")
GAP_DISTRIBUTION_SQL = _subset(DAILY_SIGNALS_SQL,
                               "inn, DT, cutoff, gap_sal, gap_sal_nonc, gap_sal_rec, gap_sal_dist, "
                               "gap_sal_nonc_dist, gap_sal_rec_dist")

MONTHLY_TOTALS_SQL = _subset(MONTHLY_PANEL_SQL, (
    "inn, cutoff, sal, cashin, acq, merch, mbk, inc_rent, inc_trans, wage, selfcost, transport, "
    "rental, ispoln, pen_tax, pen_oth, tax_nds, tax_oth, tax_profit, tax_simp, tax_unit, transin, "
    "transout, lo_receiv, lo_repay, lo_del_repay, lo_early_repay, lo_adv, bus_out, to_d, to_c"))
COMPOSITE_TOTALS_SQL = _subset(MONTHLY_PANEL_SQL, "inn, cutoff, tax_sum, tax_inc")
TOP_DAY_SHARE_SQL = _subset(MONTHLY_PANEL_SQL, "inn, cutoff, sal_90, sal_95")
TAIL_GAP_SQL = _subset(MONTHLY_PANEL_SQL, "inn, cutoff, gap_sal_90, gap_sal_nonc_90, gap_sal_rec_90")
MONTHLY_RATIOS_SQL = _subset(MONTHLY_PANEL_SQL,
                             "inn, cutoff, cashout_r, lo_adv_cash_r, onacc_cash_r, onacc_r, onacc_back_r")
