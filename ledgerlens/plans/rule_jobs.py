"""What the flow rules catch in the ledger, and what they miss.

Both jobs start from the period's ledger rows with the rules that match each,
so that whoever maintains the rules can see the effect of every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.categorise import is_specific, with_matched_rules
from ..sources.sinks import publish, run_path
from ..sources.tables import read_table
from .ledger_jobs import categorised_ledger


def _ruled_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows with their matching ``rules`` and whether a specific one is among them (``ruled``)."""
    rows = with_matched_rules(categorised_ledger(spark, base_dir), read_table(spark, base_dir, "flow_rules"))
    return rows.select("side", "payment_type_id", "purpose", "amount", "rules", F.exists("rules", is_specific).alias("ruled"))


def flow_rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and money that each rule catches, and the rows that no other rule of its measure catches.

    The ledger rows that no specific rule catches are written to the table
    ``unruled_ledger``.  Rules that catch nothing are listed with zeros.
    """
    rows = publish(_ruled_ledger(spark, base_dir), "ruled_ledger", run_path(spark, "ledger", "ruled"))
    publish(rows.where("not ruled").select("side", "payment_type_id", "purpose", "amount"), "unruled_ledger",
            run_path(spark, "ledger", "unruled"))
    hits = rows.select("amount", F.explode(F.transform("rules", lambda r: F.struct(
        r["rule_id"].alias("rule_id"),
        (F.size(F.filter("rules", lambda other: other["measure"] == r["measure"])) == 1).alias("sole")))).alias("hit"))
    caught = hits.groupBy("hit.rule_id").agg(
        F.count("*").alias("ledger_rows"), F.count(F.when(F.col("hit.sole"), 1)).alias("sole_rows"), F.sum("amount").alias("amount"))
    zero = F.lit(0)
    return (read_table(spark, base_dir, "flow_rules").select("rule_id", "measure", "side").join(caught, "rule_id", "left")
            .select("rule_id", "measure", "side", F.coalesce("ledger_rows", zero).cast("bigint").alias("ledger_rows"),
                    F.coalesce("sole_rows", zero).cast("bigint").alias("sole_rows"), F.coalesce("amount", zero).cast("decimal(28,2)").alias("amount")))


def purpose_wordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wordings that recur in payment purposes, the money behind them and the rows no specific rule catches.

    A wording is the purpose in lower case, with every number as ``#`` and
    every gap as one space, so that invoices of one kind fall together.
    """
    wording = F.trim(F.regexp_replace(F.regexp_replace(F.lower("purpose"), "[0-9]+", "#"), "[ \\t\\r\\n]+", " "))
    return (_ruled_ledger(spark, base_dir).groupBy("side", wording.alias("wording"))
            .agg(F.count("*").alias("ledger_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
                 F.count(F.when(~F.col("ruled"), 1)).alias("unruled_rows"), F.min("purpose").alias("example")))
