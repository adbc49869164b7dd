"""Incremental jobs: panel upserts and streams end equal to the batch answer."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sample_tables import data_dir
from ledgerlens.operators.monthly import monthly_panel, publishable_panel
from ledgerlens.operators.daily import normalise_daily
from ledgerlens.plans.upsert import ConcurrentMergeError, commit_merge, current_panel, merge_delivery, prepare_merge
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.changelog import ChangelogTable
from ledgerlens.streaming.turnover import (
    TurnoverTable, daily_turnover_stream, postings_stream, postings_stream_turnover, run_to_table,
)
from oracle import compare


def _sorted(df):
    return df.orderBy(*df.columns).collect()


def test_upsert_matches_full_recomputation_and_is_idempotent(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "daily_flows")
    # Later delivery: every row of 2016 and later plus a slice of older days arriving late.
    dt_text = F.substring("pre_DT", 1, 4)
    later_mask = (dt_text >= "2016") | (F.pmod(F.xxhash64(*raw.columns), F.lit(5)) == 0)
    earlier, later = raw.where(~later_mask | later_mask.isNull()), raw.where(later_mask)
    root = os.path.join(scratch, "store")
    merge_delivery(spark, root, earlier, "d1")
    merge_delivery(spark, root, later, "d2")
    expected = publishable_panel(monthly_panel(normalise_daily(raw)[0]))
    got = current_panel(spark, root)
    assert not compare(got, expected.toPandas())
    merge_delivery(spark, root, later, "d2")            # a retried merge
    again = current_panel(spark, root)
    assert again.count() == got.count()
    assert not compare(again, expected.toPandas())


def _postings_files(folder, batches):
    """One Parquet file per delivery, in arrival order, straight into the landing folder."""
    schema = pa.schema([("posting_id", pa.int64()), ("ledger_id", pa.int64()),
                        ("payment_id", pa.int64()), ("is_debit", pa.bool_()),
                        ("booked_at", pa.timestamp("us")), ("loaded_at", pa.timestamp("us"))])
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, os.path.join(folder, f"delivery-{i:03d}.parquet"))


def test_turnover_stream_drops_repeats_and_keeps_late_rows(spark, scratch):
    t = dt.datetime
    owners = spark.createDataFrame([(10, "A"), (11, "B")], "ledger_id long, inn string")
    payments = spark.createDataFrame(
        [(1, Decimal("5.00")), (2, Decimal("7.00")), (3, None), (4, Decimal("1.50"))],
        "payment_id long, amount decimal(18,2)")
    p1 = (100, 10, 1, True, t(2017, 3, 1, 10), t(2017, 3, 1, 11))
    p2 = (101, 10, 2, False, t(2017, 3, 1, 12), t(2017, 3, 1, 13))
    late = (102, 10, 4, False, t(2017, 1, 15, 9), t(2017, 3, 10, 9))   # 54 days late
    orphan = (103, 99, 1, True, t(2017, 3, 2, 9), t(2017, 3, 2, 10))   # unknown account
    unpaid = (104, 11, 3, True, t(2017, 3, 2, 9), t(2017, 3, 2, 10))   # no amount
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    _postings_files(src, [[p1, p2], [p1, orphan, unpaid], [late, p2]])
    table = TurnoverTable(os.path.join(scratch, "turnover"))
    stream = daily_turnover_stream(postings_stream(spark, src, files_per_batch=1), owners, payments)
    run_to_table(stream, table, os.path.join(scratch, "ckpt"))
    got = {(r.inn, r.day): r for r in table.read(spark).collect()}
    a1 = got[("A", dt.date(2017, 3, 1))]
    assert (a1.debit_count, a1.credit_count) == (1, 1)
    assert (a1.debit_amount, a1.credit_amount) == (Decimal("5.00"), Decimal("7.00"))
    late_row = got[("A", dt.date(2017, 1, 15))]
    assert late_row.credit_amount == Decimal("1.50")
    b2 = got[("B", dt.date(2017, 3, 2))]
    assert b2.debit_count == 1 and b2.debit_amount == Decimal("0.00")
    assert len(got) == 3
    assert sorted(map(tuple, table.compact(spark).collect())) == sorted(map(tuple, got.values()))
    # A restart finds nothing new and changes nothing.
    run_to_table(daily_turnover_stream(postings_stream(spark, src, files_per_batch=1), owners,
                                       payments), table, os.path.join(scratch, "ckpt"))
    assert {(r.inn, r.day): r for r in table.read(spark).collect()} == got


def test_bookings_dated_years_ahead_do_not_make_later_postings_late(spark, scratch):
    t = dt.datetime
    owners = spark.createDataFrame([(10, "A")], "ledger_id long, inn string")
    payments = spark.createDataFrame([(1, Decimal("5.00"))], "payment_id long, amount decimal(18,2)")
    ahead = [(n, 10, 1, True, t(2040, 1, 1, 10), t(2017, 3, n, 11)) for n in (1, 2)]
    usual = [(n, 10, 1, True, t(2017, 3, n, 9), t(2017, 3, n, 11)) for n in (3, 4)]
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    _postings_files(src, [ahead[:1], [ahead[1], usual[0]], [usual[1], ahead[0]]])
    table = TurnoverTable(os.path.join(scratch, "turnover"))
    run_to_table(daily_turnover_stream(postings_stream(spark, src, files_per_batch=1), owners, payments), table, os.path.join(scratch, "ckpt"))
    got = {r.day: (r.debit_count, r.debit_amount) for r in table.read(spark).collect()}
    assert got == {dt.date(2040, 1, 1): (2, Decimal(10)), dt.date(2017, 3, 3): (1, Decimal(5)), dt.date(2017, 3, 4): (1, Decimal(5))}


def test_daily_flow_stream_ends_equal_to_the_batch_job(spark, scratch):
    from ledgerlens.plans.ledger_jobs import daily_flows_frame
    from ledgerlens.streaming.turnover import ledger_stream_daily_flows
    base = data_dir("sf0.001")
    streamed = ledger_stream_daily_flows(spark, base, os.path.join(scratch, "flows"))
    assert not compare(streamed, daily_flows_frame(spark, base).toPandas())


def test_a_small_delivery_rewrites_only_its_bucket(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "daily_flows")
    one = raw.where(F.col("inn").isNotNull()).select("inn").first()[0]
    rest, late = raw.where((F.col("inn") != one) | F.col("inn").isNull()), raw.where(F.col("inn") == one)
    root = os.path.join(scratch, "store")
    merge_delivery(spark, root, rest, "bulk")
    merge_delivery(spark, root, late, "one-company")
    manifest = spark.read.parquet(os.path.join(root, "manifest")).orderBy("seq").collect()
    assert len(manifest[-1].buckets) == 1
    expected = publishable_panel(monthly_panel(normalise_daily(raw)[0]))
    assert not compare(current_panel(spark, root), expected.toPandas())


def test_a_corrected_delivery_replaces_companies_it_leaves_out(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "daily_flows").where(F.col("inn").isNotNull())
    first, second = [r[0] for r in raw.select("inn").distinct().orderBy("inn").limit(2).collect()]
    root = os.path.join(scratch, "store")
    both = merge_delivery(spark, root, raw.where(F.col("inn").isin(first, second)), "d1", n_buckets=500)
    assert {r.inn for r in both.select("inn").distinct().collect()} == {first, second}
    corrected = merge_delivery(spark, root, raw.where(F.col("inn") == first), "d1")
    assert {r.inn for r in corrected.select("inn").distinct().collect()} == {first}
    assert merge_delivery(spark, root, raw.limit(0), "d1").count() == 0


def test_the_later_of_two_competing_merges_is_refused(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "daily_flows").where(F.col("inn").isNotNull())
    first, second = [r[0] for r in raw.select("inn").distinct().orderBy("inn").limit(2).collect()]
    root = os.path.join(scratch, "store")
    one = prepare_merge(spark, root, raw.where(F.col("inn") == first), "d1")
    other = prepare_merge(spark, root, raw.where(F.col("inn") == second), "d2")
    commit_merge(spark, root, one)
    with pytest.raises(ConcurrentMergeError):
        commit_merge(spark, root, other)
    assert {r.inn for r in current_panel(spark, root).select("inn").distinct().collect()} == {first}


def test_daily_flow_stream_over_several_deliveries_matches_batch(spark, scratch):
    from ledgerlens.plans.ledger_jobs import daily_flows_frame
    from ledgerlens.streaming.turnover import daily_flows_stream
    base = data_dir("sf0.001")
    # The postings table cut into three deliveries in arrival order.
    table = pq.read_table(os.path.join(base, "postings.parquet")).sort_by("loaded_at")
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    step = (table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"delivery-{i}.parquet"))
    out = ChangelogTable(os.path.join(scratch, "flows"), ["inn", "DT"])
    stream = daily_flows_stream(spark, base, postings_stream(spark, src, files_per_batch=1))
    run_to_table(stream, out, os.path.join(scratch, "ckpt"))
    # One micro-batch per delivery (the last holds only postings after the period).
    batches = [d for d in os.listdir(out.updates) if d.startswith("batch=")]
    assert len(batches) == 3
    got = out.read(spark).select(*stream.columns)
    assert not compare(got, daily_flows_frame(spark, base).toPandas())


def test_turnover_stream_over_arrival_ordered_deliveries_keeps_late_rows(spark, scratch):
    from ledgerlens.plans.network_sql import POSTINGS_STREAM_TURNOVER_SQL
    from ledgerlens.streaming.turnover import ledger_owners
    from oracle import duckdb_result
    base = data_dir("sf0.01")
    # The postings table cut into six deliveries in arrival order; late and
    # repeated postings land in later deliveries than their booking suggests.
    table = pq.read_table(os.path.join(base, "postings.parquet")).sort_by("loaded_at")
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    step = (table.num_rows + 5) // 6
    for i in range(6):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"delivery-{i}.parquet"))
    out = TurnoverTable(os.path.join(scratch, "turnover"))
    stream = daily_turnover_stream(postings_stream(spark, src, files_per_batch=1),
                                   ledger_owners(spark, base), read_table(spark, base, "payments"))
    run_to_table(stream, out, os.path.join(scratch, "ckpt"))
    assert not compare(out.read(spark),
                       duckdb_result(POSTINGS_STREAM_TURNOVER_SQL, base))


def test_a_new_run_sees_a_replaced_postings_table(spark, scratch):
    base = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ("companies", "accounts", "payments"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    postings = os.path.join(folder, "postings.parquet")
    counts = []
    for share in (base, None):
        if share:
            os.symlink(os.path.join(base, "postings.parquet"), postings)
        else:
            os.unlink(postings)
            read_table(spark, base, "postings").where("posting_id % 4 = 0").write.parquet(postings)
        result = postings_stream_turnover(spark, folder)
        counts.append(sum(r.debit_count + r.credit_count for r in result.collect()))
    assert 0 < counts[1] < counts[0] / 2
