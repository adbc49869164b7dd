"""Ledger joins, flow categorisation, sinks and audits on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ledger as L
from ledgerlens.operators.categorise import daily_flows, load_rules
from ledgerlens.sources.sinks import publish, write_parquet
from ledgerlens.sources.tables import between_times

TS = dt.datetime


def test_period_bounds_are_exclusive(spark):
    rows = [(1, TS(2016, 6, 1, 0, 0, 0)), (2, TS(2016, 6, 1, 0, 0, 1)), (3, TS(2016, 6, 1, 0, 0, 2)),
            (4, TS(2017, 5, 31, 23, 59, 58)), (5, TS(2017, 5, 31, 23, 59, 59)),
            (6, TS(2017, 6, 1, 0, 0, 0))]
    df = spark.createDataFrame(rows, "id long, booked_at timestamp_ntz")
    assert sorted(r.id for r in between_times(df, "booked_at").collect()) == [3, 4]


def test_lookups_are_inner_and_repeat_listed_codes(spark):
    payments = spark.createDataFrame([(1, 9, 1), (2, 13, 1), (3, 1, 0)],
                                     "payment_id long, payment_type_id int, branch_id int")
    # Type 9 is listed twice, as the source table does; type 13 and branch 0 are unknown.
    types = spark.createDataFrame([(9, "05", "a"), (9, "05", "a"), (1, "  01 ", "b")],
                                  "payment_type_id int, type_code string, type_name string")
    branches = spark.createDataFrame([(1, "0001", "x")], "branch_id int, branch_code string, branch_name string")
    out = L.with_branch(L.with_payment_type(payments, types), branches).collect()
    assert sorted((r.payment_id, r.type_code, r.branch_code) for r in out) == [
        (1, "05", "0001"), (1, "05", "0001")]


def _rules(spark):
    rows = [(1, "to_c", "C", None, None), (3, "sal", "C", None, "оплат"),
            (4, "sal", "C", None, "выручк"), (6, "cash_in", "C", "04", None),
            (42, "ispoln", "D", "06", None)]
    return load_rules(spark.createDataFrame(
        rows, "rule_id int, measure string, side string, type_code string, keyword string"))


def test_overlapping_rules_count_a_row_once_per_measure(spark):
    # Made-up payment purposes for the test.
    ledger = spark.createDataFrame([
        ("A", False, "Оплата и выручка", Decimal("10.00"), TS(2017, 1, 5, 10), ["04"]),
        ("A", False, None, Decimal("5.00"), TS(2017, 1, 5, 11), None),
        ("A", True, "any", Decimal("7.00"), TS(2017, 1, 5, 12), ["06"]),
        ("A", False, "оплата", None, TS(2017, 1, 6, 9), ["01"]),
    ], "inn string, is_debit boolean, purpose string, amount decimal(18,2), "
       "posted_at timestamp_ntz, type_codes array<string>")
    rows = {r.DT: r for r in daily_flows(ledger, _rules(spark)).collect()}
    day = rows[dt.date(2017, 1, 5)]
    assert day.cutoff == dt.date(2017, 1, 31)
    assert day.sal == Decimal("10.00")          # two sal rules match, counted once
    assert day.to_c == Decimal("15.00")
    assert day.cash_in == Decimal("10.00")
    assert day.ispoln == Decimal("7.00")
    assert day.wage == Decimal("0.00")
    nulls = rows[dt.date(2017, 1, 6)]
    assert nulls.sal == Decimal("0.00") and nulls.to_c == Decimal("0.00")


def test_write_refuses_to_overwrite_its_own_input(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_parquet(df.where(F.col("id") > 1), path)
    assert spark.read.parquet(path).count() == 5


def test_publish_points_the_table_at_each_new_copy(spark, scratch):
    first, second = os.path.join(scratch, "pub", "run=1"), os.path.join(scratch, "pub", "run=2")
    publish(spark.range(3), "pub_test", first)
    publish(spark.range(4), "pub_test", second)
    assert spark.table("pub_test").count() == 4
    assert spark.read.parquet(first).count() == 3          # the earlier copy is left alone
    with pytest.raises(Exception):
        write_parquet(spark.range(1), second)               # nothing is overwritten


def test_whole_chain_report_equals_report_over_categorised_flows(spark):
    from sample_tables import data_dir
    from ledgerlens.plans.ledger_jobs import daily_flows_frame, ledger_to_report
    from ledgerlens.plans.report import feature_report
    from ledgerlens.sources.tables import DAILY_MEASURES
    base = data_dir("sf0.001")
    chain = ledger_to_report(spark, base)
    flows = daily_flows_frame(spark, base)
    direct = feature_report(flows.select("inn", "DT", "cutoff",
                                         *[F.col(m).cast("double") for m in DAILY_MEASURES]))
    assert chain.columns == direct.columns
    assert chain.count() == direct.count() > 0
    key = ["inn", "cutoff_s"]
    a = chain.select(*key, "sal", "sal_sum_1_6", "n").orderBy(*key).collect()
    b = direct.select(*key, "sal", "sal_sum_1_6", "n").orderBy(*key).collect()
    for x, y in zip(a, b):
        assert (x.inn, x.cutoff_s, x.n, x.sal_sum_1_6) == (y.inn, y.cutoff_s, y.n, y.sal_sum_1_6)
        assert math.isclose(x.sal, y.sal, rel_tol=1e-12)


def test_literal_branch_key_matches_on_the_currency_id(spark):
    from sample_tables import data_dir
    from ledgerlens.plans.ledger_jobs import enrich_ledger, staged_ledger
    base = data_dir("sf0.001")
    staged = staged_ledger(spark, base)
    corrected = enrich_ledger(spark, base, staged)
    literal = enrich_ledger(spark, base, staged, profile="literal")
    assert corrected.count() > 0 and literal.count() > 0
    # Under the literal key a row keeps a branch code only where a branch id equals its currency id.
    branches = {r.branch_id: r.branch_code
                for r in spark.read.parquet(os.path.join(base, "branches.parquet")).collect()}
    for r in literal.select("currency_id", "branch_code").distinct().collect():
        assert branches[r.currency_id] == r.branch_code


def test_late_postings_count_once_and_exactly_a_day_is_not_late(spark, scratch):
    from ledgerlens.plans.audit_jobs import late_posting_audit
    base = os.path.join(scratch, "tables")
    t = TS
    postings = [  # posting_id, ledger_id, payment_id, is_debit, booked_at, loaded_at
        (1, 10, 100, True, t(2017, 3, 1, 9), t(2017, 3, 2, 9)),          # exactly 24 h: on time
        (2, 10, 101, True, t(2017, 3, 1, 9), t(2017, 3, 4, 10)),         # 3 days 1 hour late
        (2, 10, 101, True, t(2017, 3, 1, 9), t(2017, 3, 4, 10)),         # repeated delivery
        (3, 11, 102, False, t(2017, 3, 5, 9), t(2017, 3, 5, 9)),         # owner has no inn
        (4, 12, 103, False, t(2017, 4, 1, 0), t(2017, 4, 1, 1)),         # account unknown
    ]
    schema = ("posting_id bigint, ledger_id bigint, payment_id bigint, is_debit boolean, "
              "booked_at timestamp_ntz, loaded_at timestamp_ntz")
    spark.createDataFrame(postings, schema).write.parquet(os.path.join(base, "postings.parquet"))
    spark.createDataFrame([(10, 1, 1, "A1", t(2015, 1, 1), None), (11, 2, 1, "A2", t(2015, 1, 1), None)],
                          "ledger_id bigint, client_id bigint, currency_id int, account_number string, "
                          "opened_at timestamp_ntz, closed_at timestamp_ntz") \
        .write.parquet(os.path.join(base, "accounts.parquet"))
    spark.createDataFrame([(1, "7700000001", None, "A", dt.date(2010, 1, 1), 1),
                           (2, None, None, "B", dt.date(2010, 1, 1), 1)],
                          "client_id bigint, inn string, kpp string, short_name string, "
                          "registered_on date, branch_id int") \
        .write.parquet(os.path.join(base, "companies.parquet"))
    rows = late_posting_audit(spark, base).collect()
    assert [(r.inn, r.month, r.postings, r.late_postings, r.max_delay_days) for r in rows] == [
        ("7700000001", dt.date(2017, 3, 1), 2, 1, 3)]
