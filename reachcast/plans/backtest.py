"""Backtesting the reach model: forecasts as they could have been made, week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.functions.transforms import DEFAULT_LAMBDA
from reachcast.operators.as_planned import campaign_features_as_planned
from reachcast.operators.evaluation import EPSILON, headline_score, log_error
from reachcast.plans.boosting import BoostingParams, Fit, fit_models
from reachcast.plans.model import label, to_share, with_outputs
from reachcast.plans.training import ROWS_PER_PARTITION, labelled_features
from reachcast.schemas import FEATURES, HOUR_ZERO, TARGETS
from reachcast.sources.tables import read_tables

WEEK_HOURS = 168


def with_week(planned: DataFrame) -> DataFrame:
    """Add `week`, the whole weeks from hour 0 to planned_at, negative before it."""
    since = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{HOUR_ZERO}', planned_at)")
    return planned.withColumn("week", F.floor(since / (WEEK_HOURS * 3_600_000_000)))


def weekly_forecasts(frame: DataFrame, lmbda: float = DEFAULT_LAMBDA, params: BoostingParams = BoostingParams()) -> DataFrame:
    """`frame` with `n_train` and, per target, `p_<target>` and `mean_<target>`: forecast and mean training label.

    A campaign of week w is forecast by models that learnt from campaigns which were
    planned in earlier weeks and had ended when week w began. The models of all weeks are
    fitted together. Without such campaigns n_train is 0 and forecasts are null.
    """
    weeks = sorted(r["week"] for r in frame.select("week").distinct().collect())  # few: one per week of the log
    known = {w: (F.col("week") < w) & (F.col("hour_end") < WEEK_HOURS * w) for w in weeks}
    models = fit_models(frame, FEATURES, [Fit(label(t, lmbda), known[w]) for w in weeks for t in TARGETS], params)
    sums = frame.agg(*[F.struct(F.count_if(known[w]).alias("n"), *[F.avg(F.when(known[w], F.col(t))).alias(t) for t in TARGETS]).alias(f"w{at}")
                       for at, w in enumerate(weeks)]).first()

    def of_week(values: list) -> Column:
        """The value of the row's own week."""
        return F.coalesce(*[F.when(F.col("week") == w, v) for w, v in zip(weeks, values)], F.lit(None))

    scored = with_outputs(frame, models, "_out").withColumn("n_train", of_week([F.lit(sums[f"w{at}"]["n"]) for at in range(len(weeks))]))
    for k, t in enumerate(TARGETS):
        outputs = [to_share(F.col("_out")[at * len(TARGETS) + k], lmbda) for at in range(len(weeks))]
        scored = (scored.withColumn(f"p_{t}", F.when(F.col("n_train") > 0, of_week(outputs)))
                  .withColumn(f"mean_{t}", of_week([F.lit(sums[f"w{at}"][t]).cast("double") for at in range(len(weeks))])))
    return scored.drop("_out")


def backtest_reach_model(spark: SparkSession, root: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Per week: training and tested campaigns, the model's headline score and that of the mean training label."""
    c, plans, i, u, a = read_tables(spark, root, "campaigns", "campaign_plans", "impressions", "users", "answers")
    planned = with_week(campaign_features_as_planned(c, plans, i, u))
    frame = labelled_features(planned, a).repartition(max(1, -(-a.count() // ROWS_PER_PARTITION)), "campaign_id").persist()
    if frame.isEmpty():
        return frame.select("week", *[F.lit(None).cast(k).alias(n) for n, k in (
            ("n_train", "bigint"), ("n_test", "bigint"), ("score", "double"), ("baseline_score", "double"))])

    def scored(forecast: str) -> Column:
        errors = [F.avg(log_error(F.col(f"{forecast}_{t}"), F.col(t), EPSILON)) for t in TARGETS]
        return headline_score(reduce(Column.__add__, errors) / F.lit(float(len(TARGETS))))

    return (weekly_forecasts(frame, params=params).groupBy("week")
            .agg(F.first("n_train").cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                 scored("p").alias("score"), scored("mean").alias("baseline_score")))
