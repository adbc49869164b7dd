"""Whether the monthly features still mean what they meant, and what they tell about defaults.

Both jobs treat all features at once: the wide table becomes one row per
feature and value, equal values are counted together, and exact ranks come from
running totals over the sorted values.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators.monthly import PANEL_COLUMNS, monthly_panel, publishable_panel
from ..operators.ranks import running_totals
from ..sources.sinks import run_path, write_parquet
from ..sources.tables import read_table
from .monthly_jobs import load_daily
from .report import REPORT_COLUMNS, feature_report

#: Months that later ones are compared with.
BASELINE = ("2016-06-30", "2017-05-31")
TENTHS = 10
LEAST_SHARE = 0.0001
#: Report columns that name the row, or that look ahead of it.
NO_FEATURES = ("inn", "cutoff_s", "mth", "n", "cnt", "cutoff_max_s", "cutoff_min_s")


def _by_feature(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """One row per row of ``rows`` and feature, with its ``value`` rounded half up to 2 places."""
    rounded = rows.select(*keys, *[round_half_up(F.col(f).cast("double"), 2).alias(f) for f in features])
    return rounded.unpivot(keys, features, "feature", "value")


def feature_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability index of every monthly feature in every month.

    A feature's values are sorted into tenths of the baseline months; missing
    values are a bin of their own.  The index compares a month's shares of the
    bins with the baseline's.  It is NULL if the baseline has no rows.
    """
    features = [c for c in PANEL_COLUMNS if c not in ("inn", "cutoff", "mth")]
    panel = publishable_panel(monthly_panel(load_daily(spark, base_dir))).select("cutoff", *features)
    panel = spark.read.parquet(write_parquet(panel, run_path(spark, "feature-stability")))
    values = _by_feature(panel, ["cutoff"], features)
    in_baseline = F.col("cutoff").between(*[F.lit(d).cast("date") for d in BASELINE])
    ranked = running_totals(values.where(in_baseline & F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n")),
                            "feature", "value", "n")

    def reached(k: Column) -> Column:
        """Whether this value has the rank of the ``k``-th edge, n k / 10 rounded up."""
        least = F.col("n_all") * k
        return (TENTHS * (F.col("n_upto") - F.col("n")) < least) & (least <= TENTHS * F.col("n_upto"))

    tenth = F.explode(F.filter(F.sequence(F.lit(1), F.lit(TENTHS - 1)), reached))
    edges = ranked.select("feature", "value", tenth.alias("tenth")).groupBy("feature").agg(F.collect_list("value").alias("edges"))
    missing = TENTHS
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("value")))
    binned = values.join(edges, "feature", "left").select("feature", "cutoff", F.when(F.col("value").isNull(), missing).otherwise(below).alias("bin"))
    bins = range(TENTHS + 1)
    months = binned.groupBy("feature", "cutoff").agg(F.count("*").alias("companies"), *[F.count(F.when(F.col("bin") == b, 1)).alias(f"p{b}") for b in bins])
    baseline = months.where(in_baseline).groupBy("feature").agg(F.sum("companies").alias("base"), *[F.sum(f"p{b}").alias(f"q{b}") for b in bins])

    def moved(b: int) -> Column:
        p, q = F.greatest(F.col(f"p{b}") / F.col("companies"), F.lit(LEAST_SHARE)), F.greatest(F.col(f"q{b}") / F.col("base"), F.lit(LEAST_SHARE))
        return (p - q) * F.log(p / q)

    psi = F.when(F.col("base").isNotNull(), reduce(add, map(moved, bins)))
    return months.join(baseline, "feature", "left").select("feature", "cutoff", "companies", F.col(f"p{missing}").alias("missing"), psi.alias("psi"))


def feature_default_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each report feature, as known when a loan was applied for, ranks later defaults above good loans.

    An application takes its features from the applicant's newest month before
    it.  ``auc`` is the share of pairs of a defaulted and a good application in
    which the defaulted one has the higher value, equal values counting half.
    """
    features = [c for c in REPORT_COLUMNS if c not in NO_FEATURES]
    report = feature_report(load_daily(spark, base_dir)).select("inn", F.to_date("cutoff_s").alias("cutoff"), *features)
    report = spark.read.parquet(write_parquet(report, run_path(spark, "report-before-default")))
    loans = read_table(spark, base_dir, "credit_outcomes").where("defaulted in (0, 1)").select("application_id", "inn", "applied_on", "defaulted")
    newest = (loans.join(report.select("inn", "cutoff"), "inn").where("cutoff < applied_on")
              .groupBy("application_id").agg(F.max("cutoff").alias("cutoff")))
    known = loans.join(newest, "application_id", "left").join(report, ["inn", "cutoff"], "left")
    values = (_by_feature(known, ["defaulted"], features).groupBy("feature", "value")
              .agg(F.count(F.when(F.col("defaulted") == 1, 1)).alias("bad"), F.count(F.when(F.col("defaulted") == 0, 1)).alias("good")))
    ranked = running_totals(values.where("value is not null"), "feature", "value", "bad", "good")
    higher = F.sum(F.col("bad") * (F.col("good_upto") - F.col("good") / 2))
    power = ranked.groupBy("feature").agg(F.try_divide(higher, F.max("bad_all").cast("double") * F.max("good_all")).alias("auc"))
    counts = values.groupBy("feature").agg(F.sum(F.expr("bad + good")).alias("applications"),
                                           F.coalesce(F.sum(F.when(F.col("value").isNull(), F.expr("bad + good"))), F.lit(0)).alias("missing"))
    return counts.join(power, "feature", "left").select("feature", "applications", "missing", "auc")
