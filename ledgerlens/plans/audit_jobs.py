"""Audits of the inputs and of late ledger deliveries.

``data_quality_audit`` counts, before the ledger and report jobs run, the rows
that break each expectation those jobs rely on, one row per named check, so
a bad delivery is visible as numbers instead of as silently dropped rows.
``late_posting_audit`` measures how late postings reach the warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.daily import parse_daily_dates
from ..sources.tables import read_table

_DAY_MICROS = 86_400 * 1_000_000


def _owned_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings (once per posting id) with the taxpayer number of their account's owner."""
    postings = read_table(spark, base_dir, "postings").select(
        "posting_id", "ledger_id", "booked_at", "loaded_at")
    accounts = read_table(spark, base_dir, "accounts").select("ledger_id", "client_id")
    companies = read_table(spark, base_dir, "companies").select("client_id", "inn").where(
        F.col("inn").isNotNull())
    owners = accounts.join(companies, "client_id").select("ledger_id", "inn")
    # Repeated deliveries are identical copies; keep one per posting id.
    return postings.join(owners, "ledger_id").dropDuplicates(["posting_id"])


def late_posting_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and booking month: postings, late postings and the longest delay in days.

    A posting is late when it reached the warehouse more than 24 hours after
    booking; the delay is counted in whole days, rounded down.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("loaded_at"))
    late = delay > _DAY_MICROS
    return (
        _owned_postings(spark, base_dir)
        .withColumn("month", F.trunc(F.col("booked_at").cast("date"), "month"))
        .groupBy("inn", "month")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_postings"),
            F.coalesce(F.max(F.when(late, F.floor(delay / _DAY_MICROS))), F.lit(0))
            .cast("int").alias("max_delay_days"),
        )
    )


def _unpivot(counts: DataFrame, names: list[str]) -> DataFrame:
    """One-row DataFrame of named counts -> one ``(check, bad_rows)`` row per name."""
    pairs = ", ".join(f"'{n}', CAST(coalesce({n}, 0) AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (check, bad_rows)")


def _daily_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All daily-table checks from one scan and one grouping by the whole row."""
    raw = read_table(spark, base_dir, "daily_flows")
    valid = F.col("DT").isNotNull() & F.col("cutoff").isNotNull()
    rows = (parse_daily_dates(raw)
            .groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.first("DT").alias("DT"), F.first(valid).alias("valid")))
    per_day = (rows.groupBy("inn", "DT", "valid")
               .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")))
    counts = per_day.agg(
        F.sum(F.when(~F.col("valid"), F.col("rows"))).alias("daily_bad_date"),
        F.sum(F.when(F.col("inn").isNull(), F.col("rows"))).alias("daily_null_inn"),
        F.sum(F.col("rows") - F.col("variants")).alias("daily_repeat"),
        F.sum(F.when(F.col("valid") & (F.col("variants") > 1), F.col("rows"))).alias("daily_conflict"))
    return _unpivot(counts, ["daily_bad_date", "daily_null_inn", "daily_repeat", "daily_conflict"])


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per named input check with the number of offending rows.

    Each large table is scanned once: the daily table for its four checks,
    postings (grouped by posting id, then matched to payment ids) for
    repeats and orphans, and payments (against the two code tables, which
    are broadcast after a size check) for unknown types and branches.
    """
    postings = read_table(spark, base_dir, "postings")
    payments = read_table(spark, base_dir, "payments")
    accounts = read_table(spark, base_dir, "accounts")
    companies = read_table(spark, base_dir, "companies")
    type_ids = (read_table(spark, base_dir, "payment_types").select("payment_type_id").distinct()
                .withColumn("_type_known", F.lit(True)))
    branch_ids = (read_table(spark, base_dir, "branches").select("branch_id").distinct()
                  .withColumn("_branch_known", F.lit(True)))

    copies = (postings.groupBy("posting_id")
              .agg(F.count(F.lit(1)).alias("n"), F.first("payment_id").alias("payment_id")))
    matched = copies.join(payments.select("payment_id", F.lit(True).alias("_paid")),
                          "payment_id", "left")
    posting_counts = matched.agg(
        F.sum(F.col("n") - 1).alias("posting_repeat"),
        F.sum(F.when(F.col("_paid").isNull(), F.col("n"))).alias("posting_orphan"))

    coded = (payments.select("payment_type_id", "branch_id")
             .join(type_ids, "payment_type_id", "left")
             .join(branch_ids, "branch_id", "left"))
    payment_counts = coded.agg(
        F.sum(F.when(F.col("_type_known").isNull(), 1)).alias("payment_unknown_type"),
        F.sum(F.when(F.col("_branch_known").isNull(), 1)).alias("payment_unknown_branch"))

    owners = accounts.select("client_id").join(
        companies.select("client_id", F.lit(True).alias("_owned")).distinct(), "client_id", "left")
    account_counts = owners.agg(F.sum(F.when(F.col("_owned").isNull(), 1)).alias("account_orphan"))
    company_counts = companies.agg(
        F.sum(F.when(F.col("inn").isNull(), 1)).alias("company_null_inn"))

    return reduce(DataFrame.unionByName, [
        _daily_checks(spark, base_dir),
        _unpivot(posting_counts, ["posting_repeat", "posting_orphan"]),
        _unpivot(account_counts, ["account_orphan"]),
        _unpivot(payment_counts, ["payment_unknown_type", "payment_unknown_branch"]),
        _unpivot(company_counts, ["company_null_inn"]),
    ])


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment documents whose ledger entries don't match their customers, and entries without a document.

    A document requires one debit entry on an account of its payer and one
    credit entry on an account of its payee, where these are customers, and
    allows no others.  Repeated deliveries of an entry count once.  Each entry
    is compared with its document, which keeps the join free of list columns;
    documents without any entry are added afterwards.
    """
    accounts = read_table(spark, base_dir, "accounts").select("ledger_id", F.col("client_id").alias("owner"))
    entries = (read_table(spark, base_dir, "postings").select("posting_id", "payment_id", "ledger_id", "is_debit").distinct()
               .join(accounts, "ledger_id", "left"))
    documents = read_table(spark, base_dir, "payments").select(
        "payment_id", "amount", F.col("payer_client_id").alias("payer"), F.col("payee_client_id").alias("payee"), F.lit(True).alias("has_document"))

    def required(is_debit: bool, party: str) -> Column:
        return F.coalesce((F.col("is_debit") == is_debit) & (F.col("owner") == F.col(party)), F.lit(False))

    known = F.coalesce("has_document", F.lit(False))
    posted = (entries.join(documents, "payment_id", "left").groupBy("payment_id")
              .agg(F.max(known).alias("has_document"), F.count("*").alias("entries"), F.max("amount").alias("amount"),
                   F.max(F.col("payer").isNotNull()).alias("needs_debit"), F.max(F.col("payee").isNotNull()).alias("needs_credit"),
                   F.max(required(True, "payer")).alias("debit"), F.max(required(False, "payee")).alias("credit")))
    silent = documents.where("payer is not null or payee is not null").join(entries.select("payment_id").distinct(), "payment_id", "left_anti")
    found = posted.select(
        "payment_id", "has_document", (F.col("needs_debit") & ~F.col("debit")).alias("missing_debit"),
        (F.col("needs_credit") & ~F.col("credit")).alias("missing_credit"),
        (F.col("entries") - F.col("debit").cast("int") - F.col("credit").cast("int")).alias("extra_entries"), "amount")
    return found.where("missing_debit or missing_credit or extra_entries > 0").unionByName(silent.select(
        "payment_id", "has_document", F.col("payer").isNotNull().alias("missing_debit"), F.col("payee").isNotNull().alias("missing_credit"),
        F.lit(0).cast("bigint").alias("extra_entries"), "amount"))
