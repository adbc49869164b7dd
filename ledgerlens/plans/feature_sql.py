"""Reference SQL (DuckDB dialect) for the jobs that judge features."""

from __future__ import annotations

from .feature_jobs import NO_FEATURES
from .monthly_sql import MONTHLY_PANEL_SQL
from .report import REPORT_COLUMNS
from .report_sql import FEATURE_REPORT_SQL

FEATURE_STABILITY_SQL = f"""
WITH panel AS ({MONTHLY_PANEL_SQL}),
v AS (
  SELECT feature, cutoff, CAST(round(CAST(value AS DECIMAL(38,6)), 2) AS DOUBLE) AS value,
         cutoff BETWEEN DATE '2016-06-30' AND DATE '2017-05-31' AS base
  FROM (SELECT cutoff, CAST(COLUMNS(* EXCLUDE (inn, cutoff, mth)) AS DOUBLE) FROM panel)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cutoff))))
),
r AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS i, count(*) OVER (PARTITION BY feature) AS n
  FROM v WHERE base AND value IS NOT NULL
),
e AS (SELECT feature, value AS edge FROM r JOIN range(1, 10) t(k) ON i = (k * n + 9) // 10),
b AS (
  SELECT *, CASE WHEN value IS NULL THEN 10 ELSE (SELECT count(*) FROM e WHERE e.feature = v.feature AND edge < v.value) END AS bin FROM v
),
m AS (SELECT feature, cutoff, count(*) AS companies, count(*) FILTER (WHERE value IS NULL) AS missing FROM v GROUP BY 1, 2),
p AS (SELECT feature, cutoff, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
q AS (SELECT feature, bin, count(*) / (SELECT count(*) FROM v w WHERE w.base AND w.feature = b.feature) AS q FROM b WHERE base GROUP BY 1, 2),
s AS (
  SELECT m.*, greatest(coalesce(p.c, 0) / companies, 0.0001) AS p, greatest(coalesce(q.q, 0), 0.0001) AS q
  FROM m CROSS JOIN range(0, 11) t(bin) LEFT JOIN p ON p.feature = m.feature AND p.cutoff = m.cutoff AND p.bin = t.bin
  LEFT JOIN q ON q.feature = m.feature AND q.bin = t.bin
)
SELECT feature, cutoff, companies, missing,
       CASE WHEN EXISTS (SELECT 1 FROM v WHERE base) THEN sum((p - q) * ln(p / q)) END AS psi
FROM s GROUP BY 1, 2, 3, 4
"""

_FEATURES = [c for c in REPORT_COLUMNS if c not in NO_FEATURES]
FEATURE_DEFAULT_POWER_SQL = f"""
WITH report AS (SELECT *, CAST(cutoff_s AS DATE) AS cutoff FROM ({FEATURE_REPORT_SQL})),
k AS (
  SELECT c.defaulted, {", ".join(f"CAST(r.{c} AS DOUBLE) AS {c}" for c in _FEATURES)}
  FROM credit_outcomes c LEFT JOIN report r ON r.inn = c.inn
   AND r.cutoff = (SELECT max(o.cutoff) FROM report o WHERE o.inn = c.inn AND o.cutoff < c.applied_on)
  WHERE c.defaulted IN (0, 1)
),
v AS (
  SELECT feature, defaulted, CAST(round(CAST(value AS DECIMAL(38,6)), 2) AS DOUBLE) AS value
  FROM k UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (defaulted))))
)
SELECT feature, count(*) AS applications, count(*) FILTER (WHERE value IS NULL) AS missing,
       (SELECT avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END) FROM v a JOIN v b
        ON a.feature = b.feature WHERE a.feature = v.feature AND a.defaulted = 1 AND b.defaulted = 0
          AND a.value IS NOT NULL AND b.value IS NOT NULL) AS auc
FROM v GROUP BY feature
"""
