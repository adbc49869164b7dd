"""Small cases for the jobs on customers, rules and features; all rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.categorise import with_matched_rules
from ledgerlens.operators.daily import distribution
from ledgerlens.operators.graph import rings
from ledgerlens.operators.ranks import running_totals
from ledgerlens.operators.spending import spent_income
from ledgerlens.plans import audit_jobs, customer_jobs, operator_jobs, rule_jobs
from ledgerlens.sources.tables import DAILY_MEASURES, SCHEMAS
from ledgerlens.streaming import episodes
from ledgerlens.streaming.turnover import with_owners

NOON = datetime(2016, 7, 1, 12)


@pytest.fixture()
def write(spark, scratch):
    """Writes rows, given as dicts, as a source table; columns left out are NULL."""
    def table(name: str, rows: list[dict], folder: str | None = None):
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        path = folder or os.path.join(scratch, f"{name}.parquet")
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(path)
    return table


def test_rings_around_a_hub_equal_brute_force(spark):
    rng = random.Random(5)
    flows = {(1, n): n for n in range(2, 40)} | {(n, 1): 100 - n for n in range(2, 40, 2)}
    flows |= {(rng.randrange(2, 40), rng.randrange(40, 60)): 7 for _ in range(60)} | {(n, n + 1): n + 3 for n in range(2, 30)}
    expected = set()
    nodes = range(1, 60)
    for size in (2, 3):
        for nodes_in in permutations(nodes, size):
            steps = list(zip(nodes_in, nodes_in[1:] + nodes_in[:1], strict=True))
            if nodes_in[0] == min(nodes_in) and all(s in flows for s in steps):
                expected.add((">".join(map(str, nodes_in)), size, min(flows[s] for s in steps)))
    rows = spark.createDataFrame([("m", a, b, v) for (a, b), v in flows.items()], "month string, src long, dst long, amount long")
    got = rings(rows, "month").drop("month").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_running_totals_cross_tasks(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("v"), F.lit(2).alias("n"))
    for r in running_totals(rows, "g", "v", "n").collect():
        assert r.n_upto == 2 * (r.v // 3 + 1) and r.n_all == 2 * (334 if r.g == "0" else 333)


def test_expenses_spend_the_oldest_income_first(spark):
    rng = random.Random(8)
    flows = [(client, NOON + timedelta(hours=h), Decimal(rng.choice([0, 0, 5, 8, 30])), Decimal(rng.choice([0, 3, 5, 9])))
             for client, n in (("hub", 400), ("b", 12), ("c", 1)) for h in range(n)]
    expected = Counter()
    for client in ("hub", "b", "c"):
        purse = []
        for _, at, came, went in (f for f in flows if f[0] == client):
            purse.append([at, came])
            while went > 0 and purse:
                piece = min(went, purse[0][1])
                expected[client, purse[0][0], at] += piece
                went, purse[0][1] = went - piece, purse[0][1] - piece
                if purse[0][1] == 0:
                    purse.pop(0)
    rows = spark.createDataFrame(flows, "client string, at timestamp_ntz, came decimal(18,2), went decimal(18,2)")
    got = spent_income(rows, "client").collect()
    assert {(r.client, r.came_at, r.went_at): r.amount for r in got} == {k: v for k, v in expected.items() if v}
    assert len(got) == sum(v > 0 for v in expected.values())
    assert spent_income(rows.limit(0), "client").collect() == []


def test_reconciliation_tells_missing_extra_and_orphan_entries(spark, scratch, write):
    write("accounts", [{"ledger_id": 10, "client_id": 1}, {"ledger_id": 20, "client_id": 2}])
    write("payments", [{"payment_id": i, "payer_client_id": 1, "payee_client_id": 2} for i in (1, 2, 3, 4)] + [{"payment_id": 5}])
    entries = [(1, 1, 10, True), (2, 1, 20, False), (2, 1, 20, False),  # complete; one entry delivered twice
               (3, 2, 10, True), (4, 2, 99, False),  # the credit entry is on an unknown account
               (5, 3, 10, True), (6, 3, 10, True), (7, 3, 20, False),  # a second debit entry
               (8, 77, 10, True)]  # no document; payment 4 has no entries
    write("postings", [dict(zip(("posting_id", "payment_id", "ledger_id", "is_debit"), e, strict=True)) for e in entries])
    got = {tuple(r)[:5] for r in audit_jobs.ledger_reconciliation(spark, scratch).collect()}
    assert got == {(2, True, False, True, 1), (3, True, False, False, 1), (4, True, True, True, 0), (77, False, False, False, 1)}


def test_equal_rules_are_not_the_only_ones(spark):
    ledger = spark.createDataFrame([(True, "Loan 5", ["01"]), (False, None, None)], "is_debit boolean, purpose string, type_codes array<string>")
    rules = [(1, "a", "D", None, "loan"), (2, "a", "D", None, "loan"), (3, "b", "D", "01", None), (4, "c", "C", None, None), (5, "c", "C", "01", None)]
    got = with_matched_rules(ledger, spark.createDataFrame(rules, SCHEMAS["flow_rules"])).collect()
    assert {r.side: [x.rule_id for x in r.rules] for r in got} == {"D": [1, 2, 3], "C": [4]}


def test_rule_coverage_writes_what_no_specific_rule_catches(spark, scratch, write):
    write("companies", [{"client_id": 1, "inn": "7"}])
    write("accounts", [{"ledger_id": 10, "client_id": 1}])
    write("payments", [{"payment_id": 1, "purpose": "Rent", "amount": Decimal(5), "posted_at": NOON}, {"payment_id": 2, "purpose": "Other", "amount": Decimal(3), "posted_at": NOON}])
    write("postings", [{"posting_id": i, "payment_id": i, "ledger_id": 10, "is_debit": True, "booked_at": NOON} for i in (1, 2)])
    write("payment_types", [])
    write("flow_rules", [{"rule_id": 1, "measure": "rental", "side": "D", "keyword": "rent"}, {"rule_id": 2, "measure": "rental", "side": "D", "keyword": "rent"},
                         {"rule_id": 3, "measure": "to_d", "side": "D"}])
    got = {(r.rule_id, r.ledger_rows, r.sole_rows, int(r.amount)) for r in rule_jobs.flow_rule_coverage(spark, scratch).collect()}
    assert got == {(1, 1, 0, 5), (2, 1, 0, 5), (3, 2, 2, 8)}
    assert [r.purpose for r in spark.table("unruled_ledger").collect()] == ["Other"]


def test_a_tie_of_mentions_leaves_the_number_open(spark, scratch, write):
    write("companies", [{"client_id": 1}, {"client_id": 2, "inn": " 8 "}, {"client_id": 3}])
    write("payments", [{"payer_client_id": 1, "payer_inn": "8"}, {"payer_client_id": 1, "payer_inn": "9"},
                       {"payee_client_id": 3, "payee_inn": "8"}, {"payee_client_id": 2, "payee_inn": "5"}])
    assert {tuple(r) for r in customer_jobs.customer_identity(spark, scratch).collect()} == {
        (1, None, None, 0, 2, 1), (2, "8", "register", 0, 1, 2), (3, "8", "documents", 1, 0, 2)}


def test_episodes_join_whatever_the_order_of_arrival(spark, scratch, write):
    write("companies", [{"client_id": 1, "inn": "7"}])
    write("accounts", [{"ledger_id": 10, "client_id": 1}])
    write("payments", [{"payment_id": i, "amount": Decimal(10)} for i in range(4)])
    write("payment_types", [])
    write("flow_rules", [{"rule_id": 1, "measure": "ispoln", "side": "D"}])
    # The order in between arrives last and joins two episodes; the fourth comes a second too late for them.
    days = [timedelta(0), timedelta(days=60), timedelta(days=95, seconds=1), timedelta(days=30)]
    rows = [{"posting_id": i, "payment_id": i, "ledger_id": 10, "is_debit": True, "booked_at": NOON + d} for i, d in enumerate(days)]
    root, landing = os.path.join(scratch, "stream"), os.path.join(scratch, "postings.parquet")
    write("postings", rows[:2], landing)
    assert episodes.enforcement_episodes(spark, scratch, root, 1).count() == 2
    write("postings", rows[1:], landing)  # the stream resumes; one order is delivered again
    got = {(r.first_order, r.last_order, r.orders, int(r.amount)) for r in episodes.enforcement_episodes(spark, scratch, root, 1).collect()}
    assert got == {(NOON, NOON + days[1], 3, 30), (NOON + days[2], NOON + days[2], 1, 10)}


def test_a_hot_ledger_is_spread_over_tasks(spark):
    postings = spark.range(1000).select(F.col("id").alias("posting_id"), F.lit(5).alias("ledger_id"))
    owners = spark.createDataFrame([(5, "7")], "ledger_id int, inn string")
    # Adaptive execution would put so few rows together again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = with_owners(postings, owners.hint("merge")).select(F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) == 1000 and max(Counter(parts).values()) < 700


def test_a_share_just_below_a_half_is_rounded_down(spark):
    rows = spark.range(20021).select(F.lit("7").alias("inn"), F.lit(date(2016, 7, 31)).alias("cutoff"), F.col("id").alias("x"))
    assert rows.select("x", distribution("x").alias("d")).where("x = 18118").first().d == 0.90


@pytest.mark.parametrize("job, columns", [("top_day_share", {"sal"}), ("tail_gap", {"sal", "sal_nonc", "sal_rec"}),
                                          ("composite_totals", {"tax_oth", "tax_unit", "tax_simp", "tax_profit"})])
def test_monthly_jobs_read_only_their_measures(spark, scratch, write, job, columns):
    write("daily_flows", [])
    plan = getattr(operator_jobs, job)(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("FileScan parquet [")[1].split("]")[0]
    assert {c.split("#")[0] for c in read.split(",")} & set(DAILY_MEASURES) == columns
