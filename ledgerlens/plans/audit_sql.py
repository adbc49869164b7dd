"""Reference SQL (DuckDB dialect) for the audits, over the source tables as views."""

from __future__ import annotations

from ..sources.tables import DAILY_MEASURES

_MEASURES = ", ".join(DAILY_MEASURES)

LATE_POSTING_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT posting_id, ledger_id, booked_at, loaded_at FROM postings),
o AS (
  SELECT c.inn, p.*, epoch_us(p.loaded_at) - epoch_us(p.booked_at) AS delay
  FROM p JOIN accounts a ON a.ledger_id = p.ledger_id
         JOIN companies c ON c.client_id = a.client_id
  WHERE c.inn IS NOT NULL
)
SELECT inn, CAST(date_trunc('month', booked_at) AS DATE) AS month,
       count(*) AS postings,
       CAST(sum(CASE WHEN delay > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_postings,
       CAST(coalesce(max(CASE WHEN delay > 86400000000 THEN floor(delay / 86400000000) END), 0) AS INTEGER)
         AS max_delay_days
FROM o GROUP BY inn, CAST(date_trunc('month', booked_at) AS DATE)
"""

DATA_QUALITY_AUDIT_SQL = """
WITH d AS (
  SELECT *, CAST(try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') AS DATE) AS DT,
            CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cut
  FROM daily_flows
),
v AS (SELECT * FROM d WHERE DT IS NOT NULL AND cut IS NOT NULL),
grp AS (
  SELECT inn, DT, count(*) AS n, count(DISTINCT ROW(inn, pre_DT, pre_cutoff, """ + _MEASURES + """)) AS variants
  FROM v GROUP BY inn, DT
)
SELECT 'daily_bad_date' AS "check", CAST(count(*) AS BIGINT) AS bad_rows FROM d WHERE DT IS NULL OR cut IS NULL
UNION ALL SELECT 'daily_null_inn', count(*) FROM daily_flows WHERE inn IS NULL
UNION ALL SELECT 'daily_repeat', (SELECT count(*) FROM daily_flows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_flows))
UNION ALL SELECT 'daily_conflict', CAST(coalesce(sum(n), 0) AS BIGINT) FROM grp WHERE variants > 1
UNION ALL SELECT 'posting_repeat', (SELECT count(*) FROM postings) - (SELECT count(DISTINCT posting_id) FROM postings)
UNION ALL SELECT 'posting_orphan', count(*) FROM postings p WHERE NOT EXISTS (SELECT 1 FROM payments x WHERE x.payment_id = p.payment_id)
UNION ALL SELECT 'account_orphan', count(*) FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.client_id = a.client_id)
UNION ALL SELECT 'payment_unknown_type', count(*) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM payment_types t WHERE t.payment_type_id = p.payment_type_id)
UNION ALL SELECT 'payment_unknown_branch', count(*) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = p.branch_id)
UNION ALL SELECT 'company_null_inn', count(*) FROM companies WHERE inn IS NULL
"""

LEDGER_RECONCILIATION_SQL = """
WITH e AS (
  SELECT DISTINCT s.posting_id, s.payment_id, s.is_debit, a.client_id AS owner
  FROM postings s LEFT JOIN accounts a ON a.ledger_id = s.ledger_id
),
x AS (
  SELECT coalesce(p.payment_id, e.payment_id) AS payment_id, p.payment_id IS NOT NULL AS has_document, p.amount,
         p.payer_client_id AS payer, p.payee_client_id AS payee, e.posting_id,
         coalesce(e.is_debit AND e.owner = p.payer_client_id, false) AS debit,
         coalesce(NOT e.is_debit AND e.owner = p.payee_client_id, false) AS credit
  FROM payments p FULL JOIN e ON e.payment_id = p.payment_id
),
g AS (
  SELECT payment_id, has_document, any_value(payer) IS NOT NULL AND NOT bool_or(debit) AS missing_debit,
         any_value(payee) IS NOT NULL AND NOT bool_or(credit) AS missing_credit,
         count(posting_id) - CAST(bool_or(debit) AS INTEGER) - CAST(bool_or(credit) AS INTEGER) AS extra_entries, any_value(amount) AS amount
  FROM x GROUP BY payment_id, has_document
)
SELECT * FROM g WHERE missing_debit OR missing_credit OR extra_entries > 0
"""
