"""Reference SQL (DuckDB dialect) for the network and distribution jobs."""

from __future__ import annotations

# Connected groups by exhaustive reachability (fine for test-sized graphs).
COUNTERPARTY_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT payer_client_id AS a, payee_client_id AS b FROM payments
  WHERE payer_client_id IS NOT NULL AND payee_client_id IS NOT NULL AND payer_client_id <> payee_client_id
  UNION
  SELECT payee_client_id, payer_client_id FROM payments
  WHERE payer_client_id IS NOT NULL AND payee_client_id IS NOT NULL AND payer_client_id <> payee_client_id
),
reach(node, seen) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT e.b, r.seen FROM reach r JOIN e ON e.a = r.node
),
comp AS (SELECT node, min(seen) AS group_id FROM reach GROUP BY node)
SELECT node AS client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""

APPROX_DISTINCT_PAYERS_SQL = """
SELECT payee_client_id, CAST(date_trunc('month', posted_at) AS DATE) AS month,
       count(DISTINCT payer_inn) AS payers
FROM payments WHERE payee_client_id IS NOT NULL AND payer_inn IS NOT NULL
GROUP BY 1, 2
"""

# Exact ranks ceil(q * n); the sketch is exact for groups this small.
APPROX_DAILY_REVENUE_QUANTILES_SQL = """
WITH d AS (
  SELECT inn, sal, CAST(try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') AS DATE) AS DT,
         CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cutoff
  FROM daily_flows
),
g AS (
  SELECT inn, cutoff, count(sal) AS days, list_sort(list(sal) FILTER (WHERE sal IS NOT NULL)) AS v
  FROM d WHERE inn IS NOT NULL AND DT IS NOT NULL AND cutoff IS NOT NULL GROUP BY inn, cutoff
)
SELECT inn, cutoff, days,
       CASE WHEN days > 0 THEN v[CAST(ceil(0.5 * days) AS BIGINT)] END AS sal_p50,
       CASE WHEN days > 0 THEN v[CAST(ceil(0.9 * days) AS BIGINT)] END AS sal_p90
FROM g
"""

APPROX_PEER_REVENUE_PERCENTILES_SQL = """
WITH d AS (
  SELECT inn, sal, CAST(try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') AS DATE) AS DT,
         CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cutoff
  FROM daily_flows
),
m AS (
  SELECT inn, cutoff, sum(sal) AS sal FROM d
  WHERE inn IS NOT NULL AND DT IS NOT NULL AND cutoff IS NOT NULL GROUP BY inn, cutoff
),
g AS (
  SELECT cutoff, count(sal) AS companies, list_sort(list(sal) FILTER (WHERE sal IS NOT NULL)) AS v
  FROM m GROUP BY cutoff
)
SELECT cutoff, companies,
       CASE WHEN companies > 0 THEN v[CAST(ceil(0.1 * companies) AS BIGINT)] END AS sal_p10,
       CASE WHEN companies > 0 THEN v[CAST(ceil(0.5 * companies) AS BIGINT)] END AS sal_p50,
       CASE WHEN companies > 0 THEN v[CAST(ceil(0.9 * companies) AS BIGINT)] END AS sal_p90
FROM g
"""

# Streaming turnover, stated as its final batch result.
POSTINGS_STREAM_TURNOVER_SQL = """
WITH p AS (SELECT DISTINCT * FROM postings),
k AS (
  SELECT c.inn, p.* FROM p
  JOIN accounts a ON a.ledger_id = p.ledger_id
  JOIN companies c ON c.client_id = a.client_id
  WHERE c.inn IS NOT NULL
)
SELECT k.inn, CAST(k.booked_at AS DATE) AS day,
  count(*) FILTER (WHERE is_debit) AS debit_count,
  count(*) FILTER (WHERE NOT is_debit) AS credit_count,
  CAST(coalesce(sum(pay.amount) FILTER (WHERE is_debit), 0) AS DECIMAL(28,2)) AS debit_amount,
  CAST(coalesce(sum(pay.amount) FILTER (WHERE NOT is_debit), 0) AS DECIMAL(28,2)) AS credit_amount,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM k LEFT JOIN payments pay ON pay.payment_id = k.payment_id
GROUP BY k.inn, CAST(k.booked_at AS DATE)
"""

PAYER_CONCENTRATION_SQL = """
WITH p AS (
  SELECT payee_client_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, payer_inn,
         sum(amount) AS paid
  FROM payments
  WHERE payee_client_id IS NOT NULL AND payer_inn IS NOT NULL AND amount > 0
  GROUP BY 1, 2, 3
)
SELECT payee_client_id, month, count(*) AS payers, CAST(sum(paid) AS DECIMAL(28,2)) AS received,
       CAST(round(CAST(CAST(max(paid) AS DOUBLE) / CAST(sum(paid) AS DOUBLE) AS DECIMAL(38,9)), 4) AS DOUBLE) AS top_payer_share,
       CAST(round(CAST(sum(CAST(paid AS DOUBLE) * CAST(paid AS DOUBLE))
                       / (CAST(sum(paid) AS DOUBLE) * CAST(sum(paid) AS DOUBLE)) AS DECIMAL(38,9)), 4)
            AS DOUBLE) AS hhi
FROM p GROUP BY 1, 2
"""

CIRCULAR_FLOWS_SQL = """
WITH f AS (
  SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, payer_client_id AS a, payee_client_id AS b, sum(amount) AS amount
  FROM payments WHERE amount > 0 AND payer_client_id <> payee_client_id GROUP BY 1, 2, 3
)
SELECT x.month, x.a || '>' || x.b AS ring, 2 AS size, CAST(least(x.amount, y.amount) AS DECIMAL(28,2)) AS amount
FROM f x JOIN f y ON y.month = x.month AND y.a = x.b AND y.b = x.a WHERE x.a < x.b
UNION ALL
SELECT x.month, x.a || '>' || x.b || '>' || y.b, 3, CAST(least(x.amount, y.amount, z.amount) AS DECIMAL(28,2))
FROM f x JOIN f y ON y.month = x.month AND y.a = x.b JOIN f z ON z.month = x.month AND z.a = y.b AND z.b = x.a
WHERE x.a < x.b AND x.a < y.b
"""

PAYER_DISTRESS_EXPOSURE_SQL = """
WITH m AS (
  SELECT inn, CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cutoff,
         sum(ispoln) AS ispoln, sum(lo_del_repay) AS overdue
  FROM daily_flows WHERE inn IS NOT NULL AND try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
),
bad AS (
  SELECT inn, date_trunc('month', cutoff) AS month FROM m
  WHERE cutoff IS NOT NULL AND (round(ispoln, 6) > 0 OR round(overdue, 6) > 0)
),
p AS (
  SELECT payee_client_id, date_trunc('month', posted_at) AS month, payer_inn, amount,
         EXISTS (SELECT 1 FROM bad WHERE bad.inn = payments.payer_inn
                 AND date_diff('month', bad.month, date_trunc('month', posted_at)) BETWEEN 0 AND 5) AS distressed
  FROM payments WHERE payee_client_id IS NOT NULL AND amount > 0 AND payer_inn IS DISTINCT FROM payee_inn OR
    (payee_client_id IS NOT NULL AND amount > 0 AND payer_inn IS NULL)
)
SELECT payee_client_id, CAST(month AS DATE) AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS income,
       count(DISTINCT payer_inn) FILTER (WHERE distressed) AS distressed_payers,
       CAST(coalesce(sum(amount) FILTER (WHERE distressed), 0) AS DECIMAL(28,2)) AS distressed_income,
       CAST(coalesce(sum(amount) FILTER (WHERE distressed), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS distressed_share
FROM p GROUP BY 1, 2
"""

TRANSIT_MONEY_SQL = """
WITH p AS (SELECT * FROM payments WHERE amount > 0 AND payer_client_id IS DISTINCT FROM payee_client_id),
e AS (
  SELECT client_id, happened, sum(came) AS came, sum(went) AS went FROM (
    SELECT payee_client_id AS client_id, posted_at AS happened, amount AS came, 0 AS went FROM p
    UNION ALL SELECT payer_client_id, posted_at, 0, amount FROM p)
  WHERE client_id IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT *, sum(came) OVER w AS i, sum(went) OVER w AS o FROM e WINDOW w AS (PARTITION BY client_id ORDER BY happened)),
u AS (SELECT *, o - greatest(0, max(o - i) OVER (PARTITION BY client_id ORDER BY happened)) AS s FROM t),
v AS (SELECT *, coalesce(lag(s) OVER (PARTITION BY client_id ORDER BY happened), 0) AS s0 FROM u),
m AS (
  SELECT x.client_id, x.happened, least(x.s, y.i) - greatest(x.s0, y.i - y.came) AS amount, date_diff('microsecond', y.happened, x.happened) / 86400000000.0 AS days
  FROM v x JOIN v y ON y.client_id = x.client_id AND y.i > x.s0 AND y.i - y.came < x.s WHERE x.s > x.s0 AND y.came > 0
),
g AS (
  SELECT client_id, date_trunc('month', happened) AS month, sum(amount) AS sourced, sum(amount) FILTER (WHERE days <= 2) AS quick,
         sum(CAST(amount AS DOUBLE) * days) AS amount_days FROM m GROUP BY 1, 2
),
b AS (SELECT client_id, date_trunc('month', happened) AS month, sum(went) AS paid_out FROM e WHERE went > 0 GROUP BY 1, 2)
SELECT client_id, CAST(month AS DATE) AS month, CAST(paid_out AS DECIMAL(28,2)) AS paid_out, CAST(coalesce(sourced, 0) AS DECIMAL(28,2)) AS sourced,
       CAST(coalesce(quick, 0) AS DECIMAL(28,2)) AS quick, CAST(coalesce(quick, 0) AS DOUBLE) / CAST(paid_out AS DOUBLE) AS quick_share,
       amount_days / CAST(sourced AS DOUBLE) AS hold_days
FROM b LEFT JOIN g USING (client_id, month)
"""
