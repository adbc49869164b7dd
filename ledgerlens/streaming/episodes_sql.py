"""Reference SQL (DuckDB dialect) for the episodes of enforcement orders."""

from __future__ import annotations

ENFORCEMENT_EPISODES_SQL = """
WITH s AS (SELECT DISTINCT posting_id, ledger_id, payment_id, is_debit, booked_at FROM postings),
o AS (
  SELECT c.inn, s.booked_at, p.amount
  FROM s JOIN accounts a ON a.ledger_id = s.ledger_id JOIN companies c ON c.client_id = a.client_id JOIN payments p ON p.payment_id = s.payment_id
  WHERE c.inn IS NOT NULL AND EXISTS (
    SELECT 1 FROM flow_rules r WHERE r.measure = 'ispoln' AND r.side = CASE WHEN s.is_debit THEN 'D' ELSE 'C' END
      AND (r.type_code IS NULL OR EXISTS (SELECT 1 FROM payment_types t
           WHERE t.payment_type_id = p.payment_type_id AND trim(t.type_code) = r.type_code))
      AND (r.keyword IS NULL OR coalesce(contains(lower(p.purpose), r.keyword), false)))
),
n AS (SELECT *, coalesce(booked_at - lag(booked_at) OVER w > INTERVAL 840 HOURS, true) AS new FROM o WINDOW w AS (PARTITION BY inn ORDER BY booked_at)),
e AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY inn ORDER BY booked_at) AS episode FROM n)
SELECT inn, min(booked_at) AS first_order, max(booked_at) AS last_order, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM e GROUP BY inn, episode
"""
