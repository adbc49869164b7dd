"""Small worked cases with hand-checked answers: monthly windows and daily signals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_half_up
from ledgerlens.operators import rolling as R
from ledgerlens.operators.daily import daily_signals
from ledgerlens.operators.horizons import H1_3, H1_6, H4_6
from ledgerlens.operators.monthly import monthly_panel
from ledgerlens.plans.families import Step, apply_steps, variation_steps
from ledgerlens.sources.tables import DAILY_MEASURES

MONTHS = [dt.date(2016, 11, 30), dt.date(2016, 12, 31), dt.date(2017, 1, 31),
          dt.date(2017, 2, 28), dt.date(2017, 5, 31)]
X = [100.0, 200.0, 50.0, 300.0, 400.0]


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [("A", c, float(x)) for c, x in zip(MONTHS, X)]
    df = spark.createDataFrame(rows, "inn string, cutoff date, x double")
    return df.withColumns({"mth": F.month("cutoff"),
                           "idx": F.year("cutoff") * 12 + F.month("cutoff")})


def _column(df, name):
    return [r[name] for r in df.orderBy("cutoff").collect()]


def test_sums_over_calendar_months_skip_missing_months(monthly):
    out = apply_steps(monthly, [Step("s13", R.rolling_sum("x", H1_3)),
                                Step("s46", R.rolling_sum("x", H4_6))])
    assert _column(out, "s13") == [100, 300, 350, 550, 400]
    assert _column(out, "s46") == [None, None, None, 100, 550]


def test_january_counts_as_zero_and_stays_in_the_divisor(monthly):
    out = apply_steps(monthly, [Step("m", R.rolling_masked_avg("x", H1_6))])
    assert _column(out, "m") == [100, 150, 100, 150, 225]


def test_trend_over_an_older_smoothed_mean(monthly):
    out = apply_steps(monthly, [Step("t", round_half_up(R.trend("x", H1_3, H4_6), 2))])
    assert _column(out, "t") == [None, None, None, 1.83, 2.18]


def test_two_pass_variation(monthly):
    out = apply_steps(monthly, variation_steps("v", "x", (H1_6,)))
    assert _column(out, "v_1_6") == [None, 0.33, 0.50, 0.57, 0.56]


def test_sample_variation_differs(monthly):
    out = apply_steps(monthly, [Step("v", round_half_up(R.sample_variation("x", H1_6), 2))])
    assert _column(out, "v") == [None, 0.47, 0.65, 0.68, 0.63]


def test_ever_flag_past_and_future(monthly):
    out = apply_steps(monthly, [Step("past", R.ever(F.col("x") == 300, "past")),
                                Step("future", R.ever(F.col("x") == 300, "future"))])
    assert _column(out, "past") == [0, 0, 0, 1, 1]
    assert _column(out, "future") == [1, 1, 1, 0, None]


def test_count_above_threshold_is_strict_and_empty_frames_are_null(spark):
    rows = [("A", dt.date(2017, 1, 31), 5.0), ("A", dt.date(2017, 2, 28), 5.01),
            ("A", dt.date(2017, 3, 31), None)]
    df = spark.createDataFrame(rows, "inn string, cutoff date, x double").withColumns(
        {"mth": F.month("cutoff"), "idx": F.year("cutoff") * 12 + F.month("cutoff")})
    out = apply_steps(df, [Step("c5", R.count_above("x", 5, H1_3)),
                           Step("c5_old", R.count_above("x", 5, H4_6))])
    assert _column(out, "c5") == [0, 1, 1]
    assert _column(out, "c5_old") == [None, None, None]


def _daily(spark, rows):
    """Daily rows with every measure 0 except the given ones."""
    full = []
    for r in rows:
        base = {m: 0.0 for m in DAILY_MEASURES}
        base.update(r)
        full.append(tuple([base["inn"], base["DT"], base["cutoff"]] + [base[m] for m in DAILY_MEASURES]))
    schema = "inn string, DT date, cutoff date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES)
    return spark.createDataFrame(full, schema)


MARCH = dt.date(2017, 3, 31)
MARCH_DAYS = [(dt.date(2017, 3, 1), 10.0), (dt.date(2017, 3, 3), 0.0),
              (dt.date(2017, 3, 8), 20.0), (dt.date(2017, 3, 10), 70.0)]


@pytest.fixture(scope="module")
def march(spark):
    return _daily(spark, [{"inn": "A", "DT": d, "cutoff": MARCH, "sal": s} for d, s in MARCH_DAYS])


def test_daily_distribution_and_gaps(march):
    out = daily_signals(march).orderBy("DT").collect()
    assert [r.sal_dist for r in out] == [0.5, 0.25, 0.75, 1.0]
    assert [r.gap_sal for r in out] == [None, 2, 7, 2]
    assert [r.gap_sal_dist for r in out] == [0.25, 0.75, 1.0, 0.75]


def test_literal_gaps_look_only_at_the_previous_day(march):
    out = daily_signals(march, "literal").orderBy("DT").collect()
    assert [r.gap_sal for r in out] == [None, 2, None, 2]
    assert [r.gap_sal_dist for r in out] == [0.5, 1.0, 0.5, 1.0]


def test_monthly_top_share_and_long_gap(march):
    row = monthly_panel(march).collect()[0]
    assert row.sal_90 == 0.70
    assert row.gap_sal_90 == 7
    literal = monthly_panel(march, "literal").collect()[0]
    assert literal.gap_sal_90 == pytest.approx(35 / 86400)


def test_zero_smoothed_divisor_gives_null(spark):
    # One day of revenue -0.1: the smoothed divisor sum(sal + 0.1) is exactly 0.
    df = _daily(spark, [{"inn": "A", "DT": dt.date(2017, 3, 1), "cutoff": MARCH, "sal": -0.1}])
    row = monthly_panel(df).collect()[0]
    assert row.sal_90 is None and row.cashout_r is None


def test_a_null_tax_term_skips_that_day(spark):
    df = _daily(spark, [
        {"inn": "A", "DT": dt.date(2017, 3, 1), "cutoff": MARCH, "tax_oth": 10.0, "tax_unit": None},
        {"inn": "A", "DT": dt.date(2017, 3, 2), "cutoff": MARCH, "tax_oth": 1.0, "tax_simp": 2.0},
    ])
    row = monthly_panel(df).collect()[0]
    assert row.tax_sum == 3.0
    assert row.tax_oth == 11.0


def test_rounded_distribution_at_the_threshold_is_not_top(spark):
    # 21 days: the 19th value's share 19/21 = 0.9048 rounds to 0.90, not above 0.9.
    days = [{"inn": "A", "DT": dt.date(2017, 3, i + 1), "cutoff": MARCH, "sal": float(i + 1)}
            for i in range(21)]
    signals = daily_signals(_daily(spark, days)).orderBy("DT").collect()
    assert signals[18].sal_dist == 0.90
    row = monthly_panel(_daily(spark, days)).collect()[0]
    top = 20.0 + 21.0
    assert row.sal_90 == round(top / (sum(range(1, 22)) + 2.1), 2)


def test_copies_count_as_rows_in_distributions_and_sums(spark):
    days = [{"inn": "A", "DT": dt.date(2017, 3, 1), "cutoff": MARCH, "sal": 10.0},
            {"inn": "A", "DT": dt.date(2017, 3, 2), "cutoff": MARCH, "sal": 20.0}]
    single = _daily(spark, days)
    # The first day delivered three times over, as a repeated delivery would.
    tripled = single.unionByName(single.where(F.col("sal") == 10.0)) \
        .unionByName(single.where(F.col("sal") == 10.0))
    signals = {r.DT: r for r in daily_signals(tripled).collect()}
    assert signals[dt.date(2017, 3, 1)]._copies == 3
    assert signals[dt.date(2017, 3, 1)].sal_dist == 0.75       # 3 of 4 rows are at most 10
    row = monthly_panel(tripled).collect()[0]
    assert row.sal == 50.0
    assert row.sal_90 == round(20.0 / (50.0 + 0.4), 2)


def test_literal_profile_keeps_the_original_formulas(spark):
    from ledgerlens.plans import families as fam
    days = [{"inn": "A", "DT": dt.date(2017, 3, 1), "cutoff": MARCH, "sal": 100.0,
             "selfcost": 10.0, "transport": 5.0, "rental": 2.0,
             "tax_profit": 3.0, "tax_simp": 4.0, "tax_unit": 7.0}]
    daily = _daily(spark, days)
    corrected = monthly_panel(daily).collect()[0]
    literal = monthly_panel(daily, "literal").collect()[0]
    assert corrected.tax_inc == 14.0                 # unit + simplified + profit
    assert literal.tax_inc == 17.0                   # profit counted twice
    panel = monthly_panel(daily)
    simp = apply_steps(panel, fam.simplified_tax("literal")).collect()[0]
    assert simp.taxsimp_avg_1_6 == 7.0               # read from the unified tax
    margin_c = apply_steps(panel, fam.profit_margin("corrected")).collect()[0]
    margin_l = apply_steps(panel, fam.profit_margin("literal")).collect()[0]
    assert margin_c.profit_r_1_6 == round((100 - 10 - 5 - 2) / 100.1, 2)
    assert margin_l.profit_r_1_6 == round((100 - 10 + 5 + 2) / 100.1, 2)


def test_quotients_are_rounded_once_and_sums_absorb_noise(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.numeric import round_half_up, round_ratio
    row = spark.range(1).select(round_ratio(F.lit(0.2349996), 2).alias("ratio"), round_half_up(F.lit(2.67499999999), 2).alias("mean")).first()
    assert (row.ratio, row.mean) == (0.23, 2.68)


def test_gap_looks_at_all_rows_of_the_day_before(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.daily import gap_since
    rows = [("a", "2016-06-01", 5.0), ("a", "2016-06-01", 0.0), ("a", "2016-06-03", 1.0)]
    for order in (rows, rows[::-1]):
        days = spark.createDataFrame(order, "inn string, day string, sal double").select(
            "inn", F.to_date("day").alias("DT"), "sal").withColumn("_day", F.datediff("DT", F.lit("2016-01-01")))
        gaps = days.select("DT", gap_since("sal", skip_nulls=False).alias("gap")).where("gap is not null").collect()
        assert [r.gap for r in gaps] == [2]
