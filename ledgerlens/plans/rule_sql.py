"""Reference SQL (DuckDB dialect) for the jobs on flow rules."""

from __future__ import annotations

from .ledger_sql import LEDGER_ASSEMBLY_SQL

_HITS = f"""
WITH l AS (
  SELECT row_number() OVER () AS rid, CASE WHEN is_debit THEN 'D' ELSE 'C' END AS side, purpose, amount, payment_type_id
  FROM ({LEDGER_ASSEMBLY_SQL}) WHERE inn IS NOT NULL
),
h AS (
  SELECT l.rid, r.rule_id, r.measure, r.type_code IS NOT NULL OR r.keyword IS NOT NULL AS specific
  FROM l JOIN flow_rules r ON r.side = l.side
   AND (r.type_code IS NULL OR EXISTS (SELECT 1 FROM payment_types t
        WHERE t.payment_type_id = l.payment_type_id AND trim(t.type_code) = r.type_code))
   AND (r.keyword IS NULL OR coalesce(contains(lower(l.purpose), r.keyword), false))
)"""

FLOW_RULE_COVERAGE_SQL = _HITS + """,
s AS (SELECT rid, measure, count(*) AS n FROM h GROUP BY 1, 2)
SELECT r.rule_id, r.measure, r.side, count(h.rid) AS ledger_rows, count(h.rid) FILTER (WHERE s.n = 1) AS sole_rows,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS amount
FROM flow_rules r LEFT JOIN h ON h.rule_id = r.rule_id LEFT JOIN l ON l.rid = h.rid
LEFT JOIN s ON s.rid = h.rid AND s.measure = h.measure
GROUP BY 1, 2, 3
"""

PURPOSE_WORDINGS_SQL = _HITS + r"""
SELECT side, trim(regexp_replace(regexp_replace(lower(purpose), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g')) AS wording,
       count(*) AS ledger_rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE rid NOT IN (SELECT rid FROM h WHERE specific)) AS unruled_rows, min(purpose) AS example
FROM l GROUP BY 1, 2
"""
