"""Ledger jobs: from the banking tables to the enriched ledger and daily flows.

Every stage that other jobs consume is written as Parquet under the shared
work folder and registered as a catalog table.  Each run writes each stage
to a fresh folder and re-points the table, so no write ever touches files a
plan is still reading, and rerunning after a stop publishes a complete new
copy of every stage with the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..operators.categorise import daily_flows, load_rules
from ..sources.sinks import publish, run_path
from ..sources.tables import DAILY_MEASURES, between_times, read_table
from .report import feature_report

# Columns of the staged ledger, in order.
STAGED_COLUMNS = (
    "client_id", "inn", "kpp", "ledger_id", "currency_id", "posting_id", "payment_id",
    "is_debit", "booked_at", "purpose", "amount", "payment_type_id", "branch_id",
    "debit_account", "credit_account", "payee_client_id", "posted_at",
)
# Payment columns the ledger carries.
PAYMENT_COLUMNS = ("payment_id", "purpose", "amount", "payment_type_id", "branch_id",
                   "debit_account", "credit_account", "payee_client_id", "posted_at")
# Columns of the enriched ledger, in order.
ENRICHED_COLUMNS = (
    "inn", "currency_id", "is_debit", "purpose", "amount", "posted_at", "payment_type_id",
    "branch_id", "debit_account", "credit_account", "payee_client_id", "branch_code",
    "type_code", "iso_code",
)


def period_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings booked strictly inside the reporting period, all columns."""
    return between_times(read_table(spark, base_dir, "postings"), "booked_at")


def document_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment documents with their payment-type and branch codes (inner matches)."""
    payments = read_table(spark, base_dir, "payments").select("payment_id", "payment_type_id", "branch_id")
    typed = L.with_payment_type(payments, read_table(spark, base_dir, "payment_types"))
    coded = L.with_branch(typed, read_table(spark, base_dir, "branches"))
    return coded.select("payment_id", "payment_type_id", "type_code", "branch_id", "branch_code")


def staged_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers x accounts x postings of the period x payments, not yet written."""
    companies = read_table(spark, base_dir, "companies").select("client_id", "inn", "kpp")
    accounts = read_table(spark, base_dir, "accounts").select("ledger_id", "client_id", "currency_id")
    postings = period_scan(spark, base_dir).select(
        "posting_id", "ledger_id", "payment_id", "is_debit", "booked_at")
    payments = read_table(spark, base_dir, "payments").select(*PAYMENT_COLUMNS)
    owners = L.with_accounts(companies, accounts)
    ledger = L.with_payments(L.with_postings(owners, postings), payments)
    return ledger.select(*STAGED_COLUMNS)


def ledger_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged ledger as Parquet and register it as ``staged_ledger``."""
    return publish(staged_ledger(spark, base_dir), "staged_ledger",
                   run_path(spark, "ledger", "staged"))


def enriched_rows(spark: SparkSession, base_dir: str, staged: DataFrame, profile: str = "corrected",
                  stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Known taxpayers only, with branch, payment-type and currency codes.

    ``stage`` receives the rows after the first and the second lookup with a
    name, and returns what the next lookup reads.  ``profile="literal"``
    matches the branch on the account's currency id, as the original job did.
    """
    known = L.known_entities(staged).select(
        "inn", "currency_id", "is_debit", *PAYMENT_COLUMNS[1:])
    branch_key = "currency_id" if profile == "literal" else "branch_id"
    with_branch = stage(L.with_branch(known, read_table(spark, base_dir, "branches"), branch_key), "with_branch")
    with_type = stage(L.with_payment_type(with_branch, read_table(spark, base_dir, "payment_types")), "with_type")
    return L.with_currency(with_type, read_table(spark, base_dir, "currencies")).select(*ENRICHED_COLUMNS)


def enrich_ledger(spark: SparkSession, base_dir: str, staged: DataFrame,
                  profile: str = "corrected") -> DataFrame:
    """:func:`enriched_rows`, each lookup written and registered before the next one reads it."""
    def written(df: DataFrame, name: str) -> DataFrame:
        return publish(df, f"ledger_{name}", run_path(spark, "ledger", name))

    return publish(enriched_rows(spark, base_dir, staged, profile, written), "enriched_ledger",
                   run_path(spark, "ledger", "enriched"))


def enriched_ledger_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four-stage enriched ledger build; returns the registered final table."""
    return enrich_ledger(spark, base_dir, ledger_assembly(spark, base_dir))


def categorised_ledger(spark: SparkSession, base_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Ledger rows of known taxpayers with their payment type's trimmed codes."""
    if staged is None:
        staged = staged_ledger(spark, base_dir)
    codes = L.payment_type_codes(read_table(spark, base_dir, "payment_types"))
    return (L.known_entities(staged)
            .select("inn", "is_debit", "purpose", "amount", "posted_at", "payment_type_id")
            .join(codes, "payment_type_id", "left"))


def daily_flows_frame(spark: SparkSession, base_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """The categorised daily flows as a plan (not written)."""
    rules = load_rules(read_table(spark, base_dir, "flow_rules"))
    return daily_flows(categorised_ledger(spark, base_dir, staged), rules)


def daily_flows_from_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorise the period's ledger into daily measures; written for the report job."""
    return publish(daily_flows_frame(spark, base_dir), "ledger_daily_flows",
                   run_path(spark, "ledger", "daily_flows"))


def ledger_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain as one job: banking tables to the published feature report.

    Written and registered on the way: the staged ledger, the enriched ledger
    (its three lookups in one pass), the categorised daily flows of the staged
    ledger, and the corrected 215-column report over those flows.
    """
    staged = ledger_assembly(spark, base_dir)
    publish(enriched_rows(spark, base_dir, staged), "enriched_ledger", run_path(spark, "ledger", "enriched"))
    daily = publish(daily_flows_frame(spark, base_dir, staged), "ledger_daily_flows",
                    run_path(spark, "ledger", "daily_flows"))
    as_double = daily.select("inn", "DT", "cutoff",
                             *[F.col(m).cast("double").alias(m) for m in DAILY_MEASURES])
    return publish(feature_report(as_double), "ledger_feature_report",
                   run_path(spark, "ledger", "feature_report"))
