"""Who a bank's customers are and whom they depend on.

Customer records of one company are found by their taxpayer number, completed
from payment documents where the register lacks it.  Applicants for loans are
grouped with the customers whose trouble would become theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.sinks import ensure_checkpoint_dir
from ..sources.tables import between_times, read_table


def _number(name: str) -> Column:
    """A taxpayer number without surrounding spaces; empty text is NULL."""
    return F.nullif(F.trim(name), F.lit(""))


def customer_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer record with its taxpayer number, what payments say about it and the company's first record.

    A record without a number takes the one that payments mention most for
    it, unless several are mentioned equally often.
    """
    payments = read_table(spark, base_dir, "payments")
    mentions = (payments.select(F.col("payer_client_id").alias("client_id"), _number("payer_inn").alias("number"))
                .unionByName(payments.select(F.col("payee_client_id").alias("client_id"), _number("payee_inn").alias("number")))
                .where("client_id is not null and number is not null").groupBy("client_id", "number").agg(F.count("*").alias("n")))
    records = read_table(spark, base_dir, "companies").select("client_id", _number("inn").alias("own"))
    # Numbers mentioned equally often are first put together, so a tie shows as several in one row.
    ties = (mentions.join(records, "client_id").groupBy("client_id", "n")
            .agg(F.count("*").alias("several"), F.min("number").alias("number"), F.sum(F.when(F.col("number") == F.col("own"), F.col("n"))).alias("same")))
    told = ties.groupBy("client_id").agg(
        F.sum(F.col("n") * F.col("several")).alias("mentions"), F.sum("same").alias("same"), F.max(F.struct("n", "several", "number")).alias("top"))
    found = F.when(F.col("top.several") == 1, F.col("top.number"))
    agreeing = F.coalesce(F.when(F.col("own").isNotNull(), F.col("same")).when(found.isNotNull(), F.col("top.n")), F.lit(0))
    ensure_checkpoint_dir(spark)
    completed = records.join(told, "client_id", "left").select(
        "client_id", F.coalesce("own", found).alias("inn"),
        F.when(F.col("own").isNotNull(), F.lit("register")).when(found.isNotNull(), F.lit("documents")).alias("source"),
        agreeing.alias("agreeing"), (F.coalesce("mentions", F.lit(0)) - agreeing).alias("differing")).checkpoint()
    masters = completed.where("inn is not null").groupBy("inn").agg(F.min("client_id").alias("first"))
    return completed.join(masters, "inn", "left").select(
        "client_id", "inn", "source", "agreeing", "differing", F.coalesce("first", "client_id").alias("master_id"))


def connected_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers that stand or fall together, with what their members have asked to borrow.

    Two customers are linked if they are one company by taxpayer number, or if
    one paid at least half of the other's income in the reporting period.
    """
    companies = read_table(spark, base_dir, "companies").where("inn <> ''").select("client_id", "inn")
    first = companies.groupBy("inn").agg(F.min("client_id").alias("src"))
    same = companies.join(first, "inn").select("src", F.col("client_id").alias("dst"))
    payer, payee = F.col("payer_client_id"), F.col("payee_client_id")
    paid = (between_times(read_table(spark, base_dir, "payments"), "posted_at")
            .where((F.col("amount") > 0) & payee.isNotNull() & ~F.coalesce(payer == payee, F.lit(False)))
            .groupBy(payer.alias("src"), payee.alias("dst")).agg(F.sum("amount").alias("paid")))
    income = paid.groupBy("dst").agg(F.sum("paid").alias("income"))
    supported = paid.where("src is not null").join(income, "dst").where("2 * paid >= income").select("src", "dst")
    groups = connected_components(same.unionByName(supported))
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    asked = (read_table(spark, base_dir, "credit_outcomes").groupBy("client_id")
             .agg(F.count("*").alias("applications"), F.sum("requested_amount").alias("requested"), F.count(F.when(F.col("defaulted") == 1, 1)).alias("defaults")))
    named = asked.join(groups, asked["client_id"] == groups["node"], "left").withColumn("group_id", F.coalesce("component", "client_id"))
    return (named.groupBy("group_id").agg(
        F.count("*").alias("applicants"), F.sum("applications").alias("applications"),
        F.coalesce(F.sum("requested"), F.lit(0)).cast("decimal(28,2)").alias("requested_amount"), F.sum("defaults").alias("defaults"))
        .join(members, F.col("group_id") == F.col("component"), "left")
        .select("group_id", F.coalesce("members", F.lit(1)).cast("bigint").alias("members"), "applicants", "applications", "requested_amount", "defaults"))
