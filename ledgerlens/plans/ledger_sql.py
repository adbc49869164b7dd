"""Reference SQL (DuckDB dialect) for the ledger jobs, over the source tables as views."""

from __future__ import annotations

from ..sources.tables import DAILY_MEASURES

PERIOD_SCAN_SQL = """
SELECT posting_id, ledger_id, payment_id, is_debit, booked_at, loaded_at
FROM postings
WHERE booked_at > TIMESTAMP '2016-06-01 00:00:01' AND booked_at < TIMESTAMP '2017-05-31 23:59:59'
"""

DOCUMENT_LOOKUPS_SQL = """
SELECT p.payment_id, p.payment_type_id, t.type_code, p.branch_id, b.branch_code
FROM payments p
JOIN payment_types t ON t.payment_type_id = p.payment_type_id
JOIN branches b ON b.branch_id = p.branch_id
"""

_STAGED = """
SELECT c.client_id, c.inn, c.kpp, a.ledger_id, a.currency_id, s.posting_id, s.payment_id,
       s.is_debit, s.booked_at, p.purpose, p.amount, p.payment_type_id, p.branch_id,
       p.debit_account, p.credit_account, p.payee_client_id, p.posted_at
FROM companies c
JOIN accounts a ON a.client_id = c.client_id
JOIN postings s ON s.ledger_id = a.ledger_id
JOIN payments p ON p.payment_id = s.payment_id
WHERE s.booked_at > TIMESTAMP '2016-06-01 00:00:01' AND s.booked_at < TIMESTAMP '2017-05-31 23:59:59'
"""

LEDGER_ASSEMBLY_SQL = _STAGED

ENRICHED_LEDGER_SQL = f"""
WITH staged AS ({_STAGED})
SELECT s.inn, s.currency_id, s.is_debit, s.purpose, s.amount, s.posted_at, s.payment_type_id,
       s.branch_id, s.debit_account, s.credit_account, s.payee_client_id, b.branch_code,
       t.type_code, cur.iso_code
FROM staged s
JOIN branches b ON b.branch_id = s.branch_id
JOIN payment_types t ON t.payment_type_id = s.payment_type_id
JOIN currencies cur ON cur.currency_id = s.currency_id
WHERE s.inn IS NOT NULL
"""

_MEASURE_SUMS = ",\n  ".join(
    f"CAST(coalesce(sum(l.amount) FILTER (WHERE h.measure = '{m}'), 0) AS DECIMAL(28,2)) AS {m}"
    for m in DAILY_MEASURES
)

DAILY_FLOWS_FROM_LEDGER_SQL = f"""
WITH staged AS ({_STAGED}),
l AS (
  SELECT row_number() OVER () AS rid, inn, is_debit, purpose, amount, payment_type_id,
         CAST(posted_at AS DATE) AS DT
  FROM staged WHERE inn IS NOT NULL
),
hits AS (
  SELECT DISTINCT l.rid, r.measure
  FROM l JOIN flow_rules r
    ON r.side = CASE WHEN l.is_debit THEN 'D' ELSE 'C' END
   AND (r.type_code IS NULL OR EXISTS (
          SELECT 1 FROM payment_types pt
          WHERE pt.payment_type_id = l.payment_type_id AND trim(pt.type_code) = r.type_code))
   AND (r.keyword IS NULL OR coalesce(contains(lower(l.purpose), r.keyword), false))
)
SELECT l.inn, l.DT, CAST(last_day(l.DT) AS DATE) AS cutoff,
  {_MEASURE_SUMS}
FROM l LEFT JOIN hits h ON h.rid = l.rid
GROUP BY l.inn, l.DT
"""
