"""Single-operator jobs: each building block of the ledger and report run alone.

The full jobs chain these operators; running one on its own over the source
tables is how a data team checks a step in isolation (a join's row count, a
lookup's drops, one group of monthly aggregates) without the rest of the
chain.  Every job still reads the whole tables and does its work on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as L
from ..operators.daily import GAP_MEASURES, daily_signals, expand_copies, normalise_daily
from ..operators.monthly import PANEL_SUMS, RATIO_MEASURES, monthly_panel, monthly_sums, monthly_sums_with_taxes
from ..sources.sinks import publish, run_path, write_parquet
from ..sources.tables import read_table, scan
from .ledger_jobs import PAYMENT_COLUMNS, period_scan, staged_ledger
from .monthly_jobs import load_daily

# Columns of the ledger narrowed to known taxpayers, in order.
KNOWN_COLUMNS = ("inn", "currency_id", "is_debit") + PAYMENT_COLUMNS[1:]


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with their taxpayer and registration numbers, chosen and renamed at the scan."""
    return scan(spark, base_dir, "companies",
                {"client_id": "client_id", "inn": "inn", "kpp": "registration_code"})


def parquet_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period's postings written as Parquet to a new folder and read back."""
    path = write_parquet(period_scan(spark, base_dir), run_path(spark, "period_postings"))
    return spark.read.parquet(path)


def external_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period's postings published as the catalog table ``period_postings``."""
    return publish(period_scan(spark, base_dir), "period_postings",
                   run_path(spark, "period_postings_table"))


def daily_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw daily table with its text dates parsed; unusable rows left out."""
    good, _ = normalise_daily(read_table(spark, base_dir, "daily_flows"))
    return good


def join_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with each of its accounts."""
    companies = read_table(spark, base_dir, "companies").select("client_id", "inn", "kpp")
    accounts = read_table(spark, base_dir, "accounts").select("ledger_id", "client_id", "currency_id")
    return L.with_accounts(companies, accounts).select(
        "client_id", "inn", "kpp", "ledger_id", "currency_id")


def join_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's postings of the reporting period."""
    postings = period_scan(spark, base_dir).select(
        "posting_id", "ledger_id", "payment_id", "is_debit", "booked_at")
    return L.with_postings(join_accounts(spark, base_dir), postings).select(
        "client_id", "inn", "kpp", "ledger_id", "currency_id", "posting_id", "payment_id",
        "is_debit", "booked_at")


def join_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each posting with its payment document: the staged ledger, not written."""
    return staged_ledger(spark, base_dir)


def known_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged ledger narrowed to 11 columns and to customers with a taxpayer number."""
    return L.known_entities(staged_ledger(spark, base_dir)).select(*KNOWN_COLUMNS)


def lookup_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-taxpayer ledger rows with the processing branch's code."""
    return L.with_branch(known_entities(spark, base_dir),
                         read_table(spark, base_dir, "branches")).select(*KNOWN_COLUMNS, "branch_code")


def lookup_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-taxpayer ledger rows with the payment type's code (as stored)."""
    return L.with_payment_type(known_entities(spark, base_dir),
                               read_table(spark, base_dir, "payment_types")).select(
        *KNOWN_COLUMNS, "type_code")


def lookup_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-taxpayer ledger rows with the account currency's ISO code."""
    return L.with_currency(known_entities(spark, base_dir),
                           read_table(spark, base_dir, "currencies")).select(*KNOWN_COLUMNS, "iso_code")


def _signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_copies(daily_signals(load_daily(spark, base_dir),
                                       keep=("sal", "sal_nonc", "sal_rec")))


def value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each daily row's revenue distribution within its company-month."""
    return _signals(spark, base_dir).select(
        "inn", "DT", "cutoff", "sal", "sal_nonc", "sal_dist", "sal_nonc_dist")


def activity_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since the company's previous revenue day, for three revenue kinds."""
    return _signals(spark, base_dir).select(
        "inn", "DT", "cutoff", "sal", "sal_nonc", "sal_rec", "gap_sal", "gap_sal_nonc",
        "gap_sal_rec")


def gap_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gap's distribution within the company-month (missing gaps first)."""
    return _signals(spark, base_dir).select(
        "inn", "DT", "cutoff", "gap_sal", "gap_sal_nonc", "gap_sal_rec", "gap_sal_dist",
        "gap_sal_nonc_dist", "gap_sal_rec_dist")


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 29 monthly measure totals per company and month."""
    read = tuple("cash_in" if m == "cashin" else m for m in PANEL_SUMS)
    return monthly_sums(load_daily(spark, base_dir), read).withColumnRenamed("cash_in", "cashin").select("inn", "cutoff", *PANEL_SUMS)


def composite_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly non-VAT and income-type tax totals (a day with a missing term is skipped)."""
    return monthly_sums_with_taxes(load_daily(spark, base_dir)).select("inn", "cutoff", "tax_sum", "tax_inc")


def top_day_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of monthly revenue earned on the month's top-decile and top-5% days."""
    return monthly_panel(load_daily(spark, base_dir), measures=("sal",)).select("inn", "cutoff", "sal_90", "sal_95")


def tail_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest gap among each month's longest gaps (35 days when there is none)."""
    return monthly_panel(load_daily(spark, base_dir), measures=GAP_MEASURES).select(
        "inn", "cutoff", "gap_sal_90", "gap_sal_nonc_90", "gap_sal_rec_90")


def monthly_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly outflows as shares of smoothed monthly revenue."""
    return monthly_panel(load_daily(spark, base_dir), measures=("sal", *RATIO_MEASURES)).select(
        "inn", "cutoff", *[f"{m}_r" for m in RATIO_MEASURES])
