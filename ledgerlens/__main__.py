"""Command line: run one job over a folder of source tables.

    python -m ledgerlens JOB BASE_DIR [--output PATH] [--master URL]

The result is written as Parquet to ``--output`` (a new folder), or, without
it, only counted.  ``spark.checkpoint.dir`` must name a folder shared by the
cluster (set it in spark-defaults or with ``--conf``).
"""

from __future__ import annotations

import argparse
import sys

from .plans import (
    audit_jobs, customer_jobs, feature_jobs, ledger_jobs, model_jobs, monthly_jobs, network_jobs, operator_jobs, rule_jobs,
)
from .session import get_session
from .sources.sinks import write_parquet
from .streaming import episodes, turnover

JOBS = {
    "daily_flow_normalisation": monthly_jobs.daily_flow_normalisation,
    "daily_signals": monthly_jobs.daily_signals_job,
    "monthly_panel": monthly_jobs.monthly_panel_job,
    "latest_company_snapshot": monthly_jobs.latest_company_snapshot,
    "feature_report": monthly_jobs.feature_report_job,
    "feature_report_literal": monthly_jobs.feature_report_literal_job,
    "feature_report_extended": monthly_jobs.feature_report_extended_job,
    "period_scan": ledger_jobs.period_scan,
    "document_lookups": ledger_jobs.document_lookups,
    "ledger_assembly": ledger_jobs.ledger_assembly,
    "enriched_ledger_build": ledger_jobs.enriched_ledger_build,
    "daily_flows_from_ledger": ledger_jobs.daily_flows_from_ledger,
    "ledger_to_report": ledger_jobs.ledger_to_report,
    "data_quality_audit": audit_jobs.data_quality_audit,
    "late_posting_audit": audit_jobs.late_posting_audit,
    "ledger_reconciliation": audit_jobs.ledger_reconciliation,
    "flow_rule_coverage": rule_jobs.flow_rule_coverage,
    "purpose_wordings": rule_jobs.purpose_wordings,
    "customer_identity": customer_jobs.customer_identity,
    "connected_borrowers": customer_jobs.connected_borrowers,
    "feature_stability": feature_jobs.feature_stability,
    "feature_default_power": feature_jobs.feature_default_power,
    "counterparty_groups": network_jobs.counterparty_groups,
    "counterparty_rank": network_jobs.counterparty_rank,
    "payer_concentration": network_jobs.payer_concentration,
    "payer_distress_exposure": network_jobs.payer_distress_exposure,
    "circular_flows": network_jobs.circular_flows,
    "transit_money": network_jobs.transit_money,
    "approx_daily_revenue_quantiles": network_jobs.approx_daily_revenue_quantiles,
    "approx_distinct_payers": network_jobs.approx_distinct_payers,
    "approx_peer_revenue_percentiles": network_jobs.approx_peer_revenue_percentiles,
    "default_risk_model": model_jobs.default_risk_model,
    "revenue_forecast": model_jobs.revenue_forecast,
    "postings_stream_turnover": turnover.postings_stream_turnover,
    "ledger_stream_daily_flows": turnover.ledger_stream_daily_flows,
    "enforcement_episodes": episodes.enforcement_episodes,
}
# Every feature family also runs on its own.
JOBS.update({name: getattr(monthly_jobs, f"{name}_job") for name in (
    "tax_regime", "turnover_level", "revenue_level", "revenue_concentration",
    "revenue_regularity", "revenue_mix", "revenue_trend", "revenue_volatility",
    "revenue_deviation", "payroll", "overdue_repayments", "debt_service", "loans_received",
    "net_repayment", "repayment_trend", "enforcement", "tax_penalties", "other_penalties",
    "vat", "profit_tax", "simplified_tax", "unified_tax", "income_taxes",
    "insurance_contributions", "total_taxes", "expense_profile", "profit_margin",
    "owner_withdrawals", "loans_issued")})


# And every building block on its own.
JOBS.update({name: getattr(operator_jobs, name) for name in (
    "table_scan", "parquet_sink", "external_table", "daily_normalise", "join_accounts",
    "join_postings", "join_payments", "known_entities", "lookup_branch", "lookup_payment_type",
    "lookup_currency", "value_distribution", "activity_gap", "gap_distribution",
    "monthly_totals", "composite_totals", "top_day_share", "tail_gap", "monthly_ratios")})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding one Parquet table per source")
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting, may repeat")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = get_session(args.master, f"ledgerlens-{args.job}", conf)
    result = JOBS[args.job](spark, args.base_dir)
    if args.output:
        write_parquet(result, args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
