"""Ledger joins: customers, accounts, postings, payment documents and code tables.

All matches are inner equi-joins on one key: a NULL or unmatched key drops the
row, a repeated key multiplies it, and nothing is de-duplicated afterwards.

Join strategy.  No hints are given.  The code tables (branches, payment types,
currencies) are small by nature, and Spark broadcasts them by their size.
Customers and accounts are dimensions that can be large: Spark broadcasts them when its size estimate, or adaptive execution's
measured size, is under the broadcast threshold, and otherwise uses a
sort-merge join whose skewed partitions (one merchant's ledger can hold a
tenth of all postings) adaptive execution splits.  Postings and payments are
both facts and always meet in a shuffle join on the payment id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_accounts(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer with each of its accounts (customer id = account owner)."""
    return companies.join(accounts, "client_id", "inner")


def with_postings(owners: DataFrame, postings: DataFrame) -> DataFrame:
    """Each account's postings (matched on the ledger id)."""
    return postings.join(owners, "ledger_id", "inner")


def with_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Each posting with its payment document (matched on the payment id)."""
    return df.join(payments, "payment_id", "inner")


def with_branch(df: DataFrame, branches: DataFrame, key: str = "branch_id") -> DataFrame:
    """Add ``branch_code``, matching ``df[key]`` to the branch id."""
    b = branches.select(F.col("branch_id").alias("_branch_key"), "branch_code")
    return df.join(b, F.col(key) == F.col("_branch_key"), "inner").drop("_branch_key")


def with_payment_type(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``type_code`` (as stored) by the payment-type id."""
    t = payment_types.select("payment_type_id", "type_code")
    return df.join(t, "payment_type_id", "inner")


def with_currency(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the ISO currency code by the account's currency id; amounts are not converted."""
    c = currencies.select("currency_id", "iso_code")
    return df.join(c, "currency_id", "inner")


def known_entities(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose customer has a taxpayer number."""
    return ledger.where(F.col("inn").isNotNull())


def payment_type_codes(payment_types: DataFrame) -> DataFrame:
    """One row per payment-type id with the set of its trimmed codes.

    A type listed twice would otherwise multiply every payment of that type;
    collapsing the lookup first keeps each payment once.
    """
    return (payment_types.groupBy("payment_type_id")
            .agg(F.collect_set(F.trim("type_code")).alias("type_codes")))
