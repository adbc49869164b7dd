"""Counterparty network and approximate distribution jobs.

Customers that pay each other form a network; the jobs here group them into
connected groups, rank them by the money flowing to them and measure how
much each depends on its largest payers.  The distribution jobs give peer
benchmarks (percentiles of revenue, from mergeable quantile sketches) and
payer counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import comparable, ratio, round_ratio
from ..operators.approx import approx_quantile, distinct_count
from ..operators.daily import known_daily
from ..operators.graph import connected_components, pagerank, rings
from ..operators.monthly import monthly_sums
from ..operators.spending import spent_income
from ..sources.tables import read_table
from .monthly_jobs import load_daily


def _customer_edges(spark: SparkSession, base_dir: str, *more: str) -> DataFrame:
    return (read_table(spark, base_dir, "payments")
            .select(F.col("payer_client_id").alias("src"), F.col("payee_client_id").alias("dst"),
                    "amount", *more)
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                   & (F.col("src") != F.col("dst"))))


def counterparty_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer on a customer-to-customer payment with its connected group and size."""
    comp = connected_components(_customer_edges(spark, base_dir).select("src", "dst"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"), "group_size")


def counterparty_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of customers in the payment network, edges weighted by money paid."""
    edges = (_customer_edges(spark, base_dir).where(F.col("amount") > 0)
             .select("src", "dst", F.col("amount").cast("double").alias("weight")))
    return pagerank(edges).select(F.col("node").alias("client_id"), "rank")


def approx_daily_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily revenue per company-month."""
    return (known_daily(load_daily(spark, base_dir))
            .groupBy("inn", "cutoff")
            .agg(F.count("sal").alias("days"),
                 approx_quantile("sal", 0.5).alias("sal_p50"),
                 approx_quantile("sal", 0.9).alias("sal_p90")))


def approx_distinct_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct paying taxpayers per receiving customer and month.

    A receiving customer has few payers in most months, and a HyperLogLog
    sketch allocates its full register array per group, so at this grain the
    two-stage distinct count (distinct triples, then a count per group) is
    both smaller on the wire and exact.  The shuffle is keyed by the payer as
    well, so a merchant paid by a third of all payers is spread over many
    tasks.  ``approx_distinct`` remains the tool for few, huge groups.
    """
    payments = (read_table(spark, base_dir, "payments")
                .where(F.col("payee_client_id").isNotNull() & F.col("payer_inn").isNotNull())
                .withColumn("month", F.trunc(F.col("posted_at").cast("date"), "month")))
    return distinct_count(payments, ("payee_client_id", "month"), "payer_inn", "payers")


def approx_peer_revenue_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of monthly revenue across companies."""
    return (monthly_sums(load_daily(spark, base_dir), ("sal",))
            .groupBy("cutoff")
            .agg(F.count("sal").alias("companies"),
                 approx_quantile("sal", 0.1).alias("sal_p10"),
                 approx_quantile("sal", 0.5).alias("sal_p50"),
                 approx_quantile("sal", 0.9).alias("sal_p90")))


def payer_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How dependent each receiving customer is on its largest payers, month by month.

    Per payee and month over payments with a known payer taxpayer number and
    a positive amount: ``payers`` (distinct payers), ``received`` (total
    amount), ``top_payer_share`` (largest single payer's share of the total)
    and ``hhi`` (Herfindahl index, the sum of squared payer shares, 1 when a
    single payer pays everything).  The first aggregation is keyed by the
    payer as well, so a merchant paid by a third of all payers is spread over
    many tasks; the second works on one row per payer.
    """
    payments = (read_table(spark, base_dir, "payments")
                .where(F.col("payee_client_id").isNotNull() & F.col("payer_inn").isNotNull()
                       & (F.col("amount") > 0))
                .withColumn("month", F.trunc(F.col("posted_at").cast("date"), "month")))
    per_payer = (payments.groupBy("payee_client_id", "month", "payer_inn")
                 .agg(F.sum("amount").alias("paid")))
    per_payee = (per_payer.groupBy("payee_client_id", "month")
                 .agg(F.count(F.lit(1)).alias("payers"),
                      F.sum("paid").alias("received"),
                      F.max("paid").alias("top_paid"),
                      F.sum(F.col("paid").cast("double") * F.col("paid").cast("double"))
                      .alias("sum_sq")))
    received = F.col("received").cast("double")
    return per_payee.select(
        "payee_client_id", "month", "payers", "received",
        round_ratio(ratio(F.col("top_paid"), received), 4).alias("top_payer_share"),
        round_ratio(ratio(F.col("sum_sq"), received * received), 4).alias("hhi"))


def circular_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of two or three customers that passed money round within a month.

    Such rings inflate turnover.  ``ring`` lists the customers in paying
    direction from the smallest id on, and ``amount`` is the smallest flow in it.
    """
    payments = (_customer_edges(spark, base_dir, "posted_at").where(F.col("amount") > 0)
                .withColumn("month", F.trunc(F.col("posted_at").cast("date"), "month")))
    return rings(payments.groupBy("month", "src", "dst").agg(F.sum("amount").alias("amount")), "month")


def payer_distress_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each customer's monthly income that comes from payers in distress.

    A payer is in distress in the months in which it paid an enforcement order
    or an overdue loan, and in the five months after each.  Those months are
    listed once per payer, so a payment meets at most one of them.
    """
    paid = (read_table(spark, base_dir, "payments")
            .where(F.col("payee_client_id").isNotNull() & (F.col("amount") > 0)
                   & ~F.coalesce(F.col("payer_inn") == F.col("payee_inn"), F.lit(False)))
            .withColumn("month", F.trunc(F.col("posted_at").cast("date"), "month"))
            .groupBy("payee_client_id", "month", "payer_inn").agg(F.sum("amount").alias("paid")))
    sums = monthly_sums(load_daily(spark, base_dir), ("ispoln", "lo_del_repay"))
    distressed = (sums.where((comparable(F.col("ispoln")) > 0) | (comparable(F.col("lo_del_repay")) > 0))
                  .select(F.col("inn").alias("payer_inn"), F.explode(F.sequence(F.lit(0), F.lit(5))).alias("later"), "cutoff")
                  .select("payer_inn", F.add_months(F.trunc("cutoff", "month"), F.col("later")).alias("month"))
                  .distinct().withColumn("distressed", F.lit(True)))
    share = F.when(F.col("distressed"), F.col("paid"))
    return (paid.join(distressed, ["payer_inn", "month"], "left").groupBy("payee_client_id", "month")
            .agg(F.sum("paid").cast("decimal(28,2)").alias("income"), F.count(share).alias("distressed_payers"),
                 F.coalesce(F.sum(share), F.lit(0)).cast("decimal(28,2)").alias("distressed_income"))
            .withColumn("distressed_share", ratio(F.col("distressed_income"), F.col("income"))))


def transit_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon each customer pays incoming money on, month by month.

    Accounts that money only passes through spend it within hours.  Every
    outgoing payment spends the customer's oldest income; ``sourced`` is the
    part of ``paid_out`` that income covers, ``quick`` what came in at most 48
    hours earlier, and ``hold_days`` the mean time in between, weighted by amount.
    """
    none = F.lit(0).cast("decimal(18,2)")
    sides = F.array(F.struct(F.col("payee_client_id").alias("client_id"), F.col("amount").alias("came"), none.alias("went")),
                    F.struct(F.col("payer_client_id").alias("client_id"), none.alias("came"), F.col("amount").alias("went")))
    flows = (read_table(spark, base_dir, "payments")
             .where((F.col("amount") > 0) & ~F.coalesce(F.col("payer_client_id") == F.col("payee_client_id"), F.lit(False)))
             .select(F.col("posted_at").alias("at"), F.explode(sides).alias("side")).select("at", "side.*").where("client_id is not null")
             .groupBy("client_id", "at").agg(F.sum("came").alias("came"), F.sum("went").alias("went")))

    def month(at: str) -> Column:
        return F.trunc(F.col(at).cast("date"), "month").alias("month")

    paid = flows.where("went > 0").groupBy("client_id", month("at")).agg(F.sum("went").alias("paid_out"))
    held = F.timestamp_diff("MICROSECOND", F.col("came_at"), F.col("went_at")) / F.lit(86_400_000_000)
    spent = (spent_income(flows, "client_id").withColumn("days", held).groupBy("client_id", month("went_at"))
             .agg(F.sum("amount").alias("sourced"), F.sum(F.when(F.col("days") <= 2, F.col("amount"))).alias("quick"),
                  F.sum(F.col("amount").cast("double") * F.col("days")).alias("amount_days")))

    def money(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("decimal(28,2)")

    return paid.join(spent, ["client_id", "month"], "left").select(
        "client_id", "month", money("paid_out").alias("paid_out"), money("sourced").alias("sourced"), money("quick").alias("quick"),
        ratio(money("quick"), money("paid_out")).alias("quick_share"), ratio(F.col("amount_days"), F.col("sourced")).alias("hold_days"))
