"""The feature report: schema, plan shape and properties that must hold on any data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sample_tables import data_dir
from ledgerlens.operators.daily import normalise_daily
from ledgerlens.plans.families import Step, apply_steps
from ledgerlens.plans.monthly_jobs import load_daily, rolling_sum_job
from ledgerlens.plans.report import EXTENDED_COLUMNS, REPORT_COLUMNS, feature_report, report_steps
from ledgerlens.sources.tables import read_table


def test_report_has_the_published_columns(spark):
    daily = load_daily(spark, data_dir("sf0.001"))
    assert len(REPORT_COLUMNS) == 215 and len(set(REPORT_COLUMNS)) == 215
    assert feature_report(daily).columns == list(REPORT_COLUMNS)
    assert feature_report(daily, "literal").columns == list(REPORT_COLUMNS)
    extended = feature_report(daily, extended=True)
    assert extended.columns == list(REPORT_COLUMNS + EXTENDED_COLUMNS)
    assert len(extended.columns) == 229


def test_duplicate_feature_names_are_rejected(spark):
    df = spark.range(2).withColumn("inn", F.lit("A")).withColumn("cutoff", F.current_date())
    with pytest.raises(ValueError):
        apply_steps(df, [Step("a", F.lit(1)), Step("a", F.lit(2))])


def test_every_step_name_is_unique_in_each_profile():
    for profile, extended in (("corrected", False), ("literal", False), ("corrected", True)):
        names = [s.name for s in report_steps(profile, extended)]
        assert len(names) == len(set(names))


def test_report_plan_has_two_shuffles_and_a_fixed_number_of_windows(spark):
    plan = feature_report(load_daily(spark, data_dir("sf0.001")))._jdf.queryExecution() \
        .executedPlan().toString()
    # One shuffle collapses exact copies (after a map-side combine), one
    # clusters by company; every later aggregate and window reuses it.
    assert plan.count("Exchange") == 2
    assert "Python" not in plan and "BatchEvalPython" not in plan
    # Windows are grouped per ordering and layer, not one per feature.
    assert plan.count("Window [") + plan.count("Window (") <= 12


def test_results_do_not_depend_on_partitioning(spark):
    daily = load_daily(spark, data_dir("sf0.001"))
    a = feature_report(daily.repartition(1)).orderBy("inn", "cutoff_s").collect()
    b = feature_report(daily.repartition(7, "DT")).orderBy("inn", "cutoff_s").collect()
    assert a == b


def test_twelve_month_sum_is_six_plus_the_older_six(spark):
    rows = rolling_sum_job(spark, data_dir("sf0.01")).collect()
    for r in rows:
        total = (r.to_d_sum_1_6 or 0.0) + (r.to_d_sum_7_12 or 0.0)
        assert r.to_d_sum_1_12 == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_later_months_do_not_change_earlier_corrected_values(spark):
    daily = load_daily(spark, data_dir("sf0.001"))
    full = feature_report(daily)
    last = daily.agg(F.max("cutoff")).first()[0]
    cut = feature_report(daily.where(F.col("cutoff") < F.lit(last)))
    look_ahead = {"n", "cnt", "cutoff_max_s"}
    cols = [c for c in REPORT_COLUMNS if c not in look_ahead]
    a = full.where(F.col("cutoff_s") < str(last)).select(*cols).orderBy("inn", "cutoff_s").collect()
    b = cut.select(*cols).orderBy("inn", "cutoff_s").collect()
    assert a == b


def test_normalisation_quarantines_unreadable_dates_unchanged(spark):
    # Made-up daily rows covering each date layout the source delivers.
    rows = [("1", "2016-03-05", "2016-03-31"), ("2", "2016-03-05 00:00:00", "2016-03-31"),
            ("3", "05.03.2016", "2016-03-31"), ("4", "2016-02-30", "2016-02-29"),
            ("5", "", "2016-03-31"), ("6", None, "2016-03-31"), ("7", "2016-03-05", None),
            ("1", "2016-03-05", "2016-03-31")]
    schema = "inn string, pre_DT string, pre_cutoff string, sal double"
    raw = spark.createDataFrame([r + (1.0,) for r in rows], schema)
    good, bad = normalise_daily(raw, ("sal",))
    assert sorted(r.inn for r in good.collect()) == ["1", "1", "2"]
    assert sorted(r.inn for r in bad.collect()) == ["3", "4", "5", "6", "7"]
    assert bad.columns == raw.columns


def test_odd_tables_run_through_the_report(spark):
    raw = read_table(spark, data_dir("odd"), "daily_flows")
    good, bad = normalise_daily(raw)
    assert good.count() + bad.count() == raw.count()
    assert feature_report(good).count() > 0


def test_companies_do_not_affect_each_other(spark):
    daily = load_daily(spark, data_dir("sf0.001"))
    one = daily.where(F.col("inn").isNotNull()).select("inn").first()[0]
    alone = feature_report(daily.where(F.col("inn") == one)).orderBy("cutoff_s").collect()
    within = feature_report(daily).where(F.col("inn") == one).orderBy("cutoff_s").collect()
    assert alone == within and len(alone) > 0


def test_literal_flags_look_only_forward(spark):
    literal = feature_report(load_daily(spark, data_dir("sf0.001")), "literal")
    rows = literal.select("n", "tax_profit_fl", "gap_sal_90").collect()
    assert all((r.tax_profit_fl is None) == (r.n == 1) for r in rows)
    # The literal long-gap default is 35/86400 of a day, never 35.
    assert all(r.gap_sal_90 is None or r.gap_sal_90 != 35 for r in rows)
