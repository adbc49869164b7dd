"""Learned scores: complete, in range, and blind to data after the application date."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sample_tables import data_dir
from ledgerlens.plans.model_jobs import application_features, default_risk_scores, revenue_forecast
from ledgerlens.plans.monthly_jobs import load_daily
from ledgerlens.sources.tables import read_table


def test_every_application_gets_a_score_in_range(spark):
    base = data_dir("sf0.01")
    apps = read_table(spark, base, "credit_outcomes")
    scores = default_risk_scores(apps, load_daily(spark, base))
    rows = scores.collect()
    assert len(rows) == apps.count()
    assert len({r.application_id for r in rows}) == len(rows)
    assert all(r.score is not None and 0.0 <= r.score <= 1.0 for r in rows)


def test_features_ignore_flows_on_or_after_the_application_date(spark):
    base = data_dir("sf0.01")
    apps = read_table(spark, base, "credit_outcomes")
    daily = load_daily(spark, base)
    before = application_features(apps, daily)
    # Add a huge made-up flow on each applicant's latest application day:
    # it is on or after every one of its applications, so no feature may change.
    last = apps.groupBy("inn").agg(F.max("applied_on").alias("d"))
    extra = (last.select("inn", F.col("d").alias("DT"), F.last_day("d").alias("cutoff"))
             .join(daily.limit(1).drop("inn", "DT", "cutoff"), how="inner"))
    extra = extra.withColumn("sal", F.lit(1e12)).select(*daily.columns)
    after = application_features(apps, daily.unionByName(extra))
    cols = [c for c in before.columns if c != "product"]
    a = before.select(*cols).orderBy("application_id").collect()
    b = after.select(*cols).orderBy("application_id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for c in cols:
            if isinstance(x[c], float):
                assert math.isclose(x[c], y[c], rel_tol=1e-9, abs_tol=1e-9), (c, x[c], y[c])
            else:
                assert x[c] == y[c], (c, x[c], y[c])


def test_features_equal_a_join_to_all_earlier_days(spark):
    base = data_dir("sf0.01")
    apps, daily = read_table(spark, base, "credit_outcomes"), load_daily(spark, base)
    recent = F.col("DT") >= F.add_months("applied_on", -12)
    plain = (apps.join(daily.select("inn", "DT", "tax_nds", "ispoln"), "inn").where("DT < applied_on").groupBy("application_id")
             .agg(F.count("*").alias("days"), F.sum(F.when(recent, F.col("tax_nds"))).alias("vat"), F.datediff(F.max("applied_on"), F.max("DT")).alias("idle"),
                  F.count(F.when(recent & (F.col("ispoln") > 0), 1)).alias("orders")))
    expected = {r.application_id: r for r in plain.collect()}
    rows = application_features(apps, daily).collect()
    assert expected and len(rows) == apps.count()
    for r in rows:
        e = expected.get(r.application_id)
        vat = (e and e.vat) or 0.0
        assert (r.days_all, r.idle_days, r.ispoln_days_12) == ((e.days, e.idle, e.orders) if e else (0, 9999, 0))
        assert math.isclose(r.tax_nds_12, math.copysign(math.log1p(abs(vat)), vat), rel_tol=1e-9, abs_tol=1e-5)


def test_forecast_one_row_per_company_for_the_next_month(spark):
    base = data_dir("sf0.01")
    out = revenue_forecast(spark, base).collect()
    companies = load_daily(spark, base).where(F.col("inn").isNotNull()).select("inn").distinct().count()
    assert len(out) == companies
    for r in out[:50]:
        assert r.forecast_cutoff > r.cutoff
        assert (r.forecast_cutoff - r.cutoff) <= dt.timedelta(days=31)


def test_forecast_beats_the_last_month_on_held_out_months(spark):
    from ledgerlens.operators.monthly import monthly_sums
    from ledgerlens.plans.model_jobs import forecast_backtest
    monthly = monthly_sums(load_daily(spark, data_dir("sf0.1")), ("sal", "to_c"))
    r = forecast_backtest(monthly, "2017-01-01").first()
    assert r.rows > 100
    assert r.mae_model < r.mae_last_month
