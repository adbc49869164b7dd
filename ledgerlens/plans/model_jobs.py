"""Learning from the cash-flow history: default risk and next-month revenue.

Features are aggregates of the daily and monthly cash flows computed by Spark
(joins and grouped aggregations, no driver loops); the models are Spark ML
estimators, trained and applied on the cluster.  Fitted models and scored
tables are written under the shared work folder so a scoring run can be
reproduced or reused.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import rolling as R
from ..operators.daily import known_daily
from ..operators.horizons import H1_3, H1_6, H1_12, Horizon
from ..operators.monthly import monthly_sums
from ..sources.sinks import ensure_checkpoint_dir, run_path, write_parquet
from ..sources.tables import read_table
from .families import Step, apply_steps
from .monthly_jobs import load_daily

# Applications from this date on are held out of training.
HOLDOUT_FROM = "2017-07-01"

# Daily measures summarised before an application.
_RISK_SUMS = ("to_c", "to_d", "sal", "wage", "tax_oth", "tax_nds", "lo_repay", "lo_receiv",
              "lo_del_repay", "ispoln", "pen_tax", "pen_oth", "bus_out", "cash_in")
_RISK_FLAGS = ("lo_del_repay", "ispoln", "pen_tax", "pen_oth")


def _slog(x: Column) -> Column:
    """Signed log1p: keeps the sign and compresses heavy-tailed money amounts."""
    return F.signum(x) * F.log1p(F.abs(x))


def application_features(applications: DataFrame, daily: DataFrame) -> DataFrame:
    """Cash-flow features of each application from the applicant's earlier days only.

    Only daily rows of the same ``inn`` (compared as stored) dated strictly
    before ``applied_on`` are used, so no later information leaks in.  Every
    application gets a row; one without prior flows has zero activity.

    Sums over the last months are differences of running totals: each
    application marks its date and those 3 and 12 months earlier among the
    applicant's days, and takes the totals that stand there.  No application
    is joined to the days before it.
    """
    flows = known_daily(daily).select(
        "inn", F.col("DT").alias("at"), F.col("DT").alias("day"), F.lit(1).alias("days"), *_RISK_SUMS,
        *[F.when(F.col(m) > 0, 1).otherwise(0).alias(f"{m}_days") for m in _RISK_FLAGS])
    key = ["application_id", "inn", "applied_on"]
    marks = F.explode(F.array(*[F.struct(F.lit(n).alias("back"), F.add_months("applied_on", -n).alias("at")) for n in (0, 3, 12)]))
    asked = applications.select(*key).where("inn is not null").distinct().withColumn("mark", marks).select(*key, "mark.*")
    # At the same date the mark comes first, so a day counts only for later applications.
    earlier = Window.partitionBy("inn").orderBy("at", F.col("back").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ["days", *_RISK_SUMS, *[f"{m}_days" for m in _RISK_FLAGS]]
    totals = (flows.unionByName(asked, allowMissingColumns=True)
              .select(*key, "back", F.min("day").over(earlier).alias("first_day"), F.max("day").over(earlier).alias("last_day"),
                      *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in counted])
              .where("back is not null"))

    def upto(c: str, back: int) -> Column:
        return F.max(F.when(F.col("back") == back, F.col(c)))

    def since(c: str, back: int) -> Column:
        # Amounts have two decimals; six places remove what the subtraction leaves behind them.
        return F.round(upto(c, 0) - upto(c, back), 6)

    hist = totals.groupBy(*key).agg(
        upto("days", 0).alias("days_all"), since("days", 12).alias("days_12"), since("days", 3).alias("days_3"),
        upto("first_day", 0).alias("first_day"), upto("last_day", 0).alias("last_day"), since("sal", 3).alias("sal_3"),
        *[since(m, 12).alias(f"{m}_12") for m in _RISK_SUMS], *[since(f"{m}_days", 12).alias(f"{m}_days_12") for m in _RISK_FLAGS])
    feats = applications.join(hist, key, "left")
    cols = {
        "days_all": F.coalesce("days_all", F.lit(0)).cast("double"),
        "days_12": F.coalesce("days_12", F.lit(0)).cast("double"),
        "days_3": F.coalesce("days_3", F.lit(0)).cast("double"),
        "has_history": F.when(F.col("days_all") > 0, 1.0).otherwise(0.0),
        "idle_days": F.coalesce(F.datediff("applied_on", "last_day"), F.lit(9999)).cast("double"),
        "age_days": F.coalesce(F.datediff("applied_on", "first_day"), F.lit(0)).cast("double"),
        "log_requested": _slog(F.col("requested_amount").cast("double")),
        "sal_3": _slog(F.coalesce("sal_3", F.lit(0.0))),
    }
    for m in _RISK_SUMS:
        cols[f"{m}_12"] = _slog(F.coalesce(f"{m}_12", F.lit(0.0)))
    for m in _RISK_FLAGS:
        cols[f"{m}_days_12"] = F.coalesce(f"{m}_days_12", F.lit(0)).cast("double")
    net = _slog(F.coalesce("to_c_12", F.lit(0.0)) - F.coalesce("to_d_12", F.lit(0.0)))
    return feats.withColumn("net_flow_12", net).withColumns(cols)


def _risk_feature_names() -> list[str]:
    return (["days_all", "days_12", "days_3", "has_history", "idle_days", "age_days",
             "log_requested", "sal_3", "net_flow_12"]
            + [f"{m}_12" for m in _RISK_SUMS] + [f"{m}_days_12" for m in _RISK_FLAGS])


def default_risk_scores(applications: DataFrame, daily: DataFrame,
                        model_path: str | None = None) -> DataFrame:
    """Fit a logistic default model on pre-holdout outcomes and score every application.

    Training uses applications with a known outcome dated before
    ``HOLDOUT_FROM``; later ones are scored but never trained on, so they can
    measure the model honestly.  Returns ``application_id`` and ``score`` in [0, 1].
    """
    # Fitting makes several passes (indexer, scaler, optimiser); the features
    # are computed once and the lineage cut into the checkpoint folder.
    ensure_checkpoint_dir(applications.sparkSession)
    feats = application_features(applications, daily).checkpoint()
    train = feats.where(F.col("defaulted").isNotNull()
                        & (F.col("applied_on") < F.lit(HOLDOUT_FROM).cast("date")))
    stages = [
        StringIndexer(inputCol="product", outputCol="product_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["product_ix"], outputCols=["product_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=_risk_feature_names() + ["product_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("label", F.col("defaulted").cast("double")))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(feats)
    return scored.select("application_id",
                         vector_to_array("probability").getItem(1).alias("score"))


def default_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-risk scores for every loan application; model and scores are stored."""
    apps = read_table(spark, base_dir, "credit_outcomes")
    run = run_path(spark, "default_risk_model")
    scores = default_risk_scores(apps, load_daily(spark, base_dir), os.path.join(run, "model"))
    path = os.path.join(run, "scores")
    write_parquet(scores, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ revenue forecast

def forecast_frame(monthly: DataFrame) -> DataFrame:
    """Per company-month features of the revenue history and the next month's revenue.

    ``next_sal`` is the following calendar month's revenue, NULL when that
    month is absent (the company's newest month, or a gap).
    """
    nxt = F.sum("sal").over(Window.partitionBy("inn").orderBy("idx").rangeBetween(1, 1))
    prev = Horizon(2, 2)
    steps = [
        Step("f_sal", _slog(F.coalesce("sal", F.lit(0.0))), 0),
        Step("f_to_c", _slog(F.coalesce("to_c", F.lit(0.0))), 0),
        Step("f_prev", _slog(F.coalesce(R.rolling_sum("sal", prev), F.lit(0.0))), 1),
        Step("f_avg3", _slog(F.coalesce(R.rolling_avg("sal", H1_3), F.lit(0.0))), 1),
        Step("f_avg6", _slog(F.coalesce(R.rolling_avg("sal", H1_6), F.lit(0.0))), 1),
        Step("f_avg12", _slog(F.coalesce(R.rolling_avg("sal", H1_12), F.lit(0.0))), 1),
        Step("f_months12", R.count_above("sal", 0, H1_12).cast("double"), 1),
        Step("next_sal", nxt, 1),
    ]
    return apply_steps(monthly, steps, keys=("inn", "cutoff", "mth", "sal"))


_FORECAST_FEATURES = ["f_sal", "f_to_c", "f_prev", "f_avg3", "f_avg6", "f_avg12", "f_months12"]


def revenue_forecast_from(monthly: DataFrame) -> DataFrame:
    """Fit on months whose next month is known; forecast each company's next month.

    The model predicts the signed log of next-month revenue with a linear
    regression on log-scaled history features and transforms back.
    Returns one row per company: its newest ``cutoff``, the ``forecast_cutoff``
    (end of the following month) and ``sal_forecast``.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    frame = forecast_frame(monthly).checkpoint()
    train = frame.where(F.col("next_sal").isNotNull()).withColumn("label", _slog(F.col("next_sal")))
    assembler = VectorAssembler(inputCols=_FORECAST_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.01, maxIter=100)]).fit(train)
    newest = apply_steps(frame, [Step("_n", R.recency_rank())],
                         keys=tuple(frame.columns)).where(F.col("_n") == 1)
    pred = model.transform(newest)
    back = F.signum("prediction") * F.expm1(F.abs(F.col("prediction")))
    return pred.select("inn", "cutoff",
                       F.last_day(F.add_months("cutoff", 1)).alias("forecast_cutoff"),
                       back.alias("sal_forecast"))


def forecast_backtest(monthly: DataFrame, first_test_month: str) -> DataFrame:
    """Held-out accuracy of the forecast against two naive forecasts.

    Trains on company-months before ``first_test_month`` (``yyyy-MM-dd``)
    and measures, on the later ones with a known next month, the mean
    absolute error in signed-log revenue of the model, of "same as this
    month" and of "mean of the last three months".  One row.
    """
    frame = (forecast_frame(monthly).where(F.col("next_sal").isNotNull())
             .withColumn("label", _slog(F.col("next_sal"))))
    split = F.lit(first_test_month).cast("date")
    train, test = frame.where(F.col("cutoff") < split), frame.where(F.col("cutoff") >= split)
    assembler = VectorAssembler(inputCols=_FORECAST_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.01, maxIter=100)]).fit(train)

    def err(c: str) -> Column:
        return F.avg(F.abs(F.col(c) - F.col("label")))

    return model.transform(test).agg(F.count(F.lit(1)).alias("rows"),
                                     err("prediction").alias("mae_model"),
                                     err("f_sal").alias("mae_last_month"),
                                     err("f_avg3").alias("mae_mean_3m"))


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-month revenue forecast for every company from its monthly history."""
    return revenue_forecast_from(monthly_sums(load_daily(spark, base_dir), ("sal", "to_c")))
