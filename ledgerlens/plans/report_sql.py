"""Reference SQL (DuckDB dialect) for the feature report, composed from the family queries.

Each family's reference query is joined on (inn, cutoff) to the monthly
panel and the history extent, and the published columns are picked in order.
"""

from __future__ import annotations

from ..sources.tables import DAILY_MEASURES
from . import monthly_sql as m
from .ledger_sql import DAILY_FLOWS_FROM_LEDGER_SQL
from .report import EXTENDED_COLUMNS, REPORT_COLUMNS

_HISTORY = """
WITH d AS (
  SELECT inn, CAST(try_strptime(substr(pre_DT, 1, 10), '%Y-%m-%d') AS DATE) AS DT,
         CAST(try_strptime(substr(pre_cutoff, 1, 10), '%Y-%m-%d') AS DATE) AS cutoff
  FROM daily_flows
),
k AS (SELECT DISTINCT inn, cutoff FROM d WHERE inn IS NOT NULL AND DT IS NOT NULL AND cutoff IS NOT NULL)
SELECT inn, cutoff,
       CAST(row_number() OVER (PARTITION BY inn ORDER BY cutoff DESC) AS INTEGER) AS n,
       count(*) OVER (PARTITION BY inn) AS cnt,
       CAST(max(cutoff) OVER (PARTITION BY inn) AS VARCHAR) AS cutoff_max_s,
       CAST(min(cutoff) OVER (PARTITION BY inn) AS VARCHAR) AS cutoff_min_s
FROM k
"""

_PARTS = {
    "hist": _HISTORY,
    "tax_regime": m.TAX_REGIME_SQL,
    "turnover_level": m.TURNOVER_LEVEL_SQL,
    "revenue_level": m.REVENUE_LEVEL_SQL,
    "revenue_concentration": m.REVENUE_CONCENTRATION_SQL,
    "revenue_regularity": m.REVENUE_REGULARITY_SQL,
    "revenue_mix": m.REVENUE_MIX_SQL,
    "revenue_trend": m.REVENUE_TREND_SQL,
    "revenue_volatility": m.REVENUE_VOLATILITY_SQL,
    "payroll": m.PAYROLL_SQL,
    "overdue_repayments": m.OVERDUE_REPAYMENTS_SQL,
    "debt_service": m.DEBT_SERVICE_SQL,
    "loans_received": m.LOANS_RECEIVED_SQL,
    "net_repayment": m.NET_REPAYMENT_SQL,
    "repayment_trend": m.REPAYMENT_TREND_SQL,
    "enforcement": m.ENFORCEMENT_SQL,
    "tax_penalties": m.TAX_PENALTIES_SQL,
    "other_penalties": m.OTHER_PENALTIES_SQL,
    "vat": m.VAT_SQL,
    "profit_tax": m.PROFIT_TAX_SQL,
    "simplified_tax": m.SIMPLIFIED_TAX_SQL,
    "income_taxes": m.INCOME_TAXES_SQL,
    "insurance_contributions": m.INSURANCE_CONTRIBUTIONS_SQL,
    "total_taxes": m.TOTAL_TAXES_SQL,
    "expense_profile": m.EXPENSE_PROFILE_SQL,
    "profit_margin": m.PROFIT_MARGIN_SQL,
    "owner_withdrawals": m.OWNER_WITHDRAWALS_SQL,
    "loans_issued": m.LOANS_ISSUED_SQL,
}
_EXTENDED_PARTS = {"unified_tax": m.UNIFIED_TAX_SQL, "revenue_deviation": m.REVENUE_DEVIATION_SQL}


def _compose(parts: dict[str, str], columns: tuple[str, ...]) -> str:
    ctes = [f"p AS ({m.MONTHLY_PANEL_SQL})"] + [f"{name} AS ({sql})" for name, sql in parts.items()]
    joins = " ".join(f"JOIN {name} USING (inn, cutoff)" for name in parts)
    cols = ", ".join("CAST(cutoff AS VARCHAR) AS cutoff_s" if c == "cutoff_s" else c for c in columns)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {cols}\nFROM p {joins}\n"


FEATURE_REPORT_SQL = _compose(_PARTS, REPORT_COLUMNS)
FEATURE_REPORT_EXTENDED_SQL = _compose({**_PARTS, **_EXTENDED_PARTS},
                                       REPORT_COLUMNS + EXTENDED_COLUMNS)

# The whole chain: the categorised daily flows stand in for the raw daily table.
LEDGER_TO_REPORT_SQL = (
    "WITH daily_flows AS (SELECT inn, CAST(DT AS VARCHAR) AS pre_DT, "
    "CAST(cutoff AS VARCHAR) AS pre_cutoff, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DAILY_MEASURES)
    + f" FROM ({DAILY_FLOWS_FROM_LEDGER_SQL}) flows)\nSELECT * FROM ({FEATURE_REPORT_SQL}) report\n"
)
