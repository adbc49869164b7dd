"""Reading the banking source tables with their declared schemas.

Every table is read with an explicit schema rather than inferred one, so a
delivery whose column types drift fails at the scan instead of silently
changing the meaning of a later aggregate.  Column pruning and predicate
pushdown still apply: callers select and filter on the returned DataFrame and
Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 41 daily cash-flow measures in the order the raw daily table stores them.
DAILY_MEASURES: tuple[str, ...] = (
    "to_d", "to_c", "sal0", "sal", "cash_in", "sal_nonc", "acq", "merch", "mbk",
    "inc_rent", "inc_trans", "sal_rec", "transin", "lo_receiv", "onacc_back",
    "in1", "in2", "in4", "in5_inc", "selfcost", "transport", "rental", "wage",
    "tax_nds", "tax_profit", "tax_simp", "tax_unit", "tax_oth", "transout",
    "cashout", "lo_adv_cash", "lo_adv", "onacc_cash", "onacc", "bus_out",
    "lo_repay", "lo_early_repay", "lo_del_repay", "ispoln", "pen_tax", "pen_oth",
)

_MONEY = "decimal(18,2)"
_TS = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "companies": (
        "client_id bigint, inn string, kpp string, short_name string, "
        "registered_on date, branch_id int"
    ),
    "accounts": (
        f"ledger_id bigint, client_id bigint, currency_id int, account_number string, "
        f"opened_at {_TS}, closed_at {_TS}"
    ),
    "payments": (
        f"payment_id bigint, debit_account string, credit_account string, purpose string, "
        f"amount {_MONEY}, payment_type_id int, branch_id int, payer_client_id bigint, "
        f"payee_client_id bigint, payer_inn string, payee_inn string, posted_at {_TS}"
    ),
    "postings": (
        f"posting_id bigint, ledger_id bigint, payment_id bigint, is_debit boolean, "
        f"booked_at {_TS}, loaded_at {_TS}"
    ),
    "daily_flows": "inn string, pre_DT string, pre_cutoff string, "
    + ", ".join(f"{m} double" for m in DAILY_MEASURES),
    "credit_outcomes": (
        "application_id bigint, client_id bigint, inn string, applied_on date, "
        f"product string, requested_amount {_MONEY}, defaulted int"
    ),
    "branches": "branch_id int, branch_code string, branch_name string",
    "payment_types": "payment_type_id int, type_code string, type_name string",
    "currencies": "currency_id int, iso_code string, numeric_code string",
    "flow_rules": "rule_id int, measure string, side string, type_code string, keyword string",
}

# Reporting period of the ledger jobs.  Both bounds are exclusive, so an
# entry booked exactly on either instant is outside the period.
PERIOD_AFTER = "2016-06-01 00:00:01"
PERIOD_BEFORE = "2017-05-31 23:59:59"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan(spark: SparkSession, base_dir: str, name: str, columns: dict[str, str]) -> DataFrame:
    """Read ``name`` keeping only ``columns``, a mapping of source name to output name."""
    df = read_table(spark, base_dir, name)
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def between_times(df: DataFrame, ts: str | Column, after: str | None = PERIOD_AFTER,
                  before: str | None = PERIOD_BEFORE) -> DataFrame:
    """Keep rows whose timestamp lies strictly between ``after`` and ``before``.

    The bounds are cast to the column's own type (a timestamp without time
    zone here), so they compare wall-clock values and reach the Parquet scan as
    pushed filters.  Either bound may be ``None`` to leave that side open.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if after is not None:
        cond = cond & (col > F.lit(after).cast(_TS))
    if before is not None:
        cond = cond & (col < F.lit(before).cast(_TS))
    return df.where(cond)


def period_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger postings booked strictly inside the reporting period, all columns kept."""
    return between_times(read_table(spark, base_dir, "postings"), "booked_at")
