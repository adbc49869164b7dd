"""Each job against its reference SQL (DuckDB) on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from sample_tables import data_dir
from ledgerlens.plans import audit_jobs, audit_sql, customer_jobs, customer_sql, feature_jobs, feature_sql
from ledgerlens.plans import ledger_jobs, ledger_sql, monthly_jobs as mj
from ledgerlens.plans import monthly_sql as msql, network_jobs, network_sql
from ledgerlens.plans import operator_jobs as ops, operator_sql as osql, report_sql, rule_jobs, rule_sql
from ledgerlens.streaming import episodes, episodes_sql
from oracle import compare, duckdb_result

PAIRS = {
    "daily_flow_normalisation": (mj.daily_flow_normalisation, msql.DAILY_NORMALISATION_SQL),
    "daily_signals": (mj.daily_signals_job, msql.DAILY_SIGNALS_SQL),
    "monthly_panel": (mj.monthly_panel_job, msql.MONTHLY_PANEL_SQL),
    "recency_rank": (mj.recency_rank_job, msql.RECENCY_RANK_SQL),
    "history_extent": (mj.history_extent_job, msql.HISTORY_EXTENT_SQL),
    "ever_flag": (mj.ever_flag_job, msql.EVER_FLAG_SQL),
    "rolling_sum": (mj.rolling_sum_job, msql.ROLLING_SUM_SQL),
    "rolling_avg": (mj.rolling_avg_job, msql.ROLLING_AVG_SQL),
    "rolling_masked_avg": (mj.rolling_masked_avg_job, msql.ROLLING_MASKED_AVG_SQL),
    "rolling_min": (mj.rolling_min_job, msql.ROLLING_MIN_SQL),
    "rolling_count_above": (mj.rolling_count_above_job, msql.ROLLING_COUNT_ABOVE_SQL),
    "rolling_ratio": (mj.rolling_ratio_job, msql.ROLLING_RATIO_SQL),
    "trend_ratio": (mj.trend_ratio_job, msql.TREND_RATIO_SQL),
    "rolling_variation": (mj.rolling_variation_job, msql.ROLLING_VARIATION_SQL),
    "baseline_deviation": (mj.baseline_deviation_job, msql.BASELINE_DEVIATION_SQL),
    "below_baseline_count": (mj.below_baseline_count_job, msql.BELOW_BASELINE_COUNT_SQL),
    "tax_regime": (mj.tax_regime_job, msql.TAX_REGIME_SQL),
    "turnover_level": (mj.turnover_level_job, msql.TURNOVER_LEVEL_SQL),
    "revenue_level": (mj.revenue_level_job, msql.REVENUE_LEVEL_SQL),
    "revenue_concentration": (mj.revenue_concentration_job, msql.REVENUE_CONCENTRATION_SQL),
    "revenue_regularity": (mj.revenue_regularity_job, msql.REVENUE_REGULARITY_SQL),
    "revenue_mix": (mj.revenue_mix_job, msql.REVENUE_MIX_SQL),
    "revenue_trend": (mj.revenue_trend_job, msql.REVENUE_TREND_SQL),
    "revenue_volatility": (mj.revenue_volatility_job, msql.REVENUE_VOLATILITY_SQL),
    "revenue_deviation": (mj.revenue_deviation_job, msql.REVENUE_DEVIATION_SQL),
    "payroll": (mj.payroll_job, msql.PAYROLL_SQL),
    "overdue_repayments": (mj.overdue_repayments_job, msql.OVERDUE_REPAYMENTS_SQL),
    "debt_service": (mj.debt_service_job, msql.DEBT_SERVICE_SQL),
    "loans_received": (mj.loans_received_job, msql.LOANS_RECEIVED_SQL),
    "net_repayment": (mj.net_repayment_job, msql.NET_REPAYMENT_SQL),
    "repayment_trend": (mj.repayment_trend_job, msql.REPAYMENT_TREND_SQL),
    "enforcement": (mj.enforcement_job, msql.ENFORCEMENT_SQL),
    "tax_penalties": (mj.tax_penalties_job, msql.TAX_PENALTIES_SQL),
    "other_penalties": (mj.other_penalties_job, msql.OTHER_PENALTIES_SQL),
    "vat": (mj.vat_job, msql.VAT_SQL),
    "profit_tax": (mj.profit_tax_job, msql.PROFIT_TAX_SQL),
    "simplified_tax": (mj.simplified_tax_job, msql.SIMPLIFIED_TAX_SQL),
    "unified_tax": (mj.unified_tax_job, msql.UNIFIED_TAX_SQL),
    "income_taxes": (mj.income_taxes_job, msql.INCOME_TAXES_SQL),
    "insurance_contributions": (mj.insurance_contributions_job, msql.INSURANCE_CONTRIBUTIONS_SQL),
    "total_taxes": (mj.total_taxes_job, msql.TOTAL_TAXES_SQL),
    "expense_profile": (mj.expense_profile_job, msql.EXPENSE_PROFILE_SQL),
    "profit_margin": (mj.profit_margin_job, msql.PROFIT_MARGIN_SQL),
    "owner_withdrawals": (mj.owner_withdrawals_job, msql.OWNER_WITHDRAWALS_SQL),
    "loans_issued": (mj.loans_issued_job, msql.LOANS_ISSUED_SQL),
    "latest_company_snapshot": (mj.latest_company_snapshot, msql.LATEST_COMPANY_SNAPSHOT_SQL),
    "period_scan": (ledger_jobs.period_scan, ledger_sql.PERIOD_SCAN_SQL),
    "document_lookups": (ledger_jobs.document_lookups, ledger_sql.DOCUMENT_LOOKUPS_SQL),
    "ledger_assembly": (ledger_jobs.ledger_assembly, ledger_sql.LEDGER_ASSEMBLY_SQL),
    "enriched_ledger_build": (ledger_jobs.enriched_ledger_build, ledger_sql.ENRICHED_LEDGER_SQL),
    "daily_flows_from_ledger": (ledger_jobs.daily_flows_from_ledger,
                                ledger_sql.DAILY_FLOWS_FROM_LEDGER_SQL),
    "late_posting_audit": (audit_jobs.late_posting_audit, audit_sql.LATE_POSTING_AUDIT_SQL),
    "data_quality_audit": (audit_jobs.data_quality_audit, audit_sql.DATA_QUALITY_AUDIT_SQL),
    "approx_daily_revenue_quantiles": (network_jobs.approx_daily_revenue_quantiles,
                                       network_sql.APPROX_DAILY_REVENUE_QUANTILES_SQL),
    "approx_distinct_payers": (network_jobs.approx_distinct_payers,
                               network_sql.APPROX_DISTINCT_PAYERS_SQL),
    "approx_peer_revenue_percentiles": (network_jobs.approx_peer_revenue_percentiles,
                                        network_sql.APPROX_PEER_REVENUE_PERCENTILES_SQL),
    "counterparty_groups": (network_jobs.counterparty_groups, network_sql.COUNTERPARTY_GROUPS_SQL),
    "payer_concentration": (network_jobs.payer_concentration, network_sql.PAYER_CONCENTRATION_SQL),
    "payer_distress_exposure": (network_jobs.payer_distress_exposure, network_sql.PAYER_DISTRESS_EXPOSURE_SQL),
    "circular_flows": (network_jobs.circular_flows, network_sql.CIRCULAR_FLOWS_SQL),
    "transit_money": (network_jobs.transit_money, network_sql.TRANSIT_MONEY_SQL),
    "ledger_reconciliation": (audit_jobs.ledger_reconciliation, audit_sql.LEDGER_RECONCILIATION_SQL),
    "flow_rule_coverage": (rule_jobs.flow_rule_coverage, rule_sql.FLOW_RULE_COVERAGE_SQL),
    "purpose_wordings": (rule_jobs.purpose_wordings, rule_sql.PURPOSE_WORDINGS_SQL),
    "customer_identity": (customer_jobs.customer_identity, customer_sql.CUSTOMER_IDENTITY_SQL),
    "connected_borrowers": (customer_jobs.connected_borrowers, customer_sql.CONNECTED_BORROWERS_SQL),
    "feature_stability": (feature_jobs.feature_stability, feature_sql.FEATURE_STABILITY_SQL),
    "feature_default_power": (feature_jobs.feature_default_power, feature_sql.FEATURE_DEFAULT_POWER_SQL),
    "enforcement_episodes": (episodes.enforcement_episodes, episodes_sql.ENFORCEMENT_EPISODES_SQL),
    "feature_report": (mj.feature_report_job, report_sql.FEATURE_REPORT_SQL),
    "feature_report_extended": (mj.feature_report_extended_job, report_sql.FEATURE_REPORT_EXTENDED_SQL),
    "ledger_to_report": (ledger_jobs.ledger_to_report, report_sql.LEDGER_TO_REPORT_SQL),
    "table_scan": (ops.table_scan, osql.TABLE_SCAN_SQL),
    "parquet_sink": (ops.parquet_sink, osql.PARQUET_SINK_SQL),
    "external_table": (ops.external_table, osql.EXTERNAL_TABLE_SQL),
    "daily_normalise": (ops.daily_normalise, osql.DAILY_NORMALISE_SQL),
    "join_accounts": (ops.join_accounts, osql.JOIN_ACCOUNTS_SQL),
    "join_postings": (ops.join_postings, osql.JOIN_POSTINGS_SQL),
    "join_payments": (ops.join_payments, osql.JOIN_PAYMENTS_SQL),
    "known_entities": (ops.known_entities, osql.KNOWN_ENTITIES_SQL),
    "lookup_branch": (ops.lookup_branch, osql.LOOKUP_BRANCH_SQL),
    "lookup_payment_type": (ops.lookup_payment_type, osql.LOOKUP_PAYMENT_TYPE_SQL),
    "lookup_currency": (ops.lookup_currency, osql.LOOKUP_CURRENCY_SQL),
    "value_distribution": (ops.value_distribution, osql.VALUE_DISTRIBUTION_SQL),
    "activity_gap": (ops.activity_gap, osql.ACTIVITY_GAP_SQL),
    "gap_distribution": (ops.gap_distribution, osql.GAP_DISTRIBUTION_SQL),
    "monthly_totals": (ops.monthly_totals, osql.MONTHLY_TOTALS_SQL),
    "composite_totals": (ops.composite_totals, osql.COMPOSITE_TOTALS_SQL),
    "top_day_share": (ops.top_day_share, osql.TOP_DAY_SHARE_SQL),
    "tail_gap": (ops.tail_gap, osql.TAIL_GAP_SQL),
    "monthly_ratios": (ops.monthly_ratios, osql.MONTHLY_RATIOS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    job, sql = PAIRS[name]
    problems = compare(job(spark, base), duckdb_result(sql, base))
    assert not problems, problems[:5]
