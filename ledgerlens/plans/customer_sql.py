"""Reference SQL (DuckDB dialect) for the jobs on customers."""

from __future__ import annotations

CUSTOMER_IDENTITY_SQL = """
WITH m AS (
  SELECT client_id, number, count(*) AS n FROM (
    SELECT payer_client_id AS client_id, nullif(trim(payer_inn), '') AS number FROM payments
    UNION ALL SELECT payee_client_id, nullif(trim(payee_inn), '') FROM payments)
  WHERE client_id IS NOT NULL AND number IS NOT NULL GROUP BY 1, 2
),
best AS (
  SELECT client_id, any_value(number) AS number FROM m WHERE n = (SELECT max(n) FROM m o WHERE o.client_id = m.client_id)
  GROUP BY 1 HAVING count(*) = 1
),
c AS (
  SELECT r.client_id, nullif(trim(r.inn), '') AS own, coalesce(nullif(trim(r.inn), ''), best.number) AS inn
  FROM companies r LEFT JOIN best USING (client_id)
)
SELECT c.client_id, c.inn, CASE WHEN own IS NOT NULL THEN 'register' WHEN c.inn IS NOT NULL THEN 'documents' END AS source,
       CAST(coalesce((SELECT sum(n) FROM m WHERE m.client_id = c.client_id AND m.number = c.inn), 0) AS BIGINT) AS agreeing,
       CAST(coalesce((SELECT sum(n) FROM m WHERE m.client_id = c.client_id AND m.number IS DISTINCT FROM c.inn), 0) AS BIGINT) AS differing,
       CASE WHEN c.inn IS NULL THEN c.client_id ELSE min(c.client_id) OVER (PARTITION BY c.inn) END AS master_id
FROM c
"""

CONNECTED_BORROWERS_SQL = """
WITH RECURSIVE p AS (
  SELECT payee_client_id AS dst, payer_client_id AS src, sum(amount) AS paid FROM payments
  WHERE amount > 0 AND payee_client_id IS NOT NULL AND payer_client_id IS DISTINCT FROM payee_client_id
    AND posted_at > TIMESTAMP '2016-06-01 00:00:01' AND posted_at < TIMESTAMP '2017-05-31 23:59:59'
  GROUP BY 1, 2
),
e AS (
  SELECT a.client_id AS a, b.client_id AS b FROM companies a JOIN companies b ON a.inn = b.inn AND a.inn <> '' AND a.client_id <> b.client_id
  UNION SELECT src, dst FROM p WHERE src IS NOT NULL AND 2 * paid >= (SELECT sum(paid) FROM p q WHERE q.dst = p.dst)
),
links AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT a AS id FROM links UNION SELECT client_id FROM credit_outcomes),
reach(id, other) AS (
  SELECT id, id FROM nodes UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
),
g AS (SELECT id, min(other) AS group_id FROM reach GROUP BY 1),
asked AS (SELECT client_id, count(*) AS n, sum(requested_amount) AS amount, count(*) FILTER (WHERE defaulted = 1) AS bad FROM credit_outcomes GROUP BY 1)
SELECT group_id, count(*) AS members, count(client_id) AS applicants, CAST(sum(n) AS BIGINT) AS applications,
       CAST(sum(amount) AS DECIMAL(28,2)) AS requested_amount, CAST(sum(bad) AS BIGINT) AS defaults
FROM g LEFT JOIN asked ON asked.client_id = g.id GROUP BY 1 HAVING count(client_id) > 0
"""
