"""Blending raw ensemble member scores into reach forecasts.

Members are trained on Box-Cox labels, so each member's score is inverted to
a share first, the shares are averaged, and only then is the mean clipped to
[0, 1]. Averaging in transformed space before inverting would bias the
forecast (members -1 and -2 give 0.194805, not 0.158873).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.transforms import DEFAULT_LAMBDA, clip_unit, inverse_box_cox
from reachcast.operators.evaluation import EPSILON, headline_score, log_error
from reachcast.operators.labels import long_labels
from reachcast.schemas import TARGETS
from reachcast.sources.clean import distinct_answers, distinct_scores


def inverse_box_cox_scores(model_scores: DataFrame, lmbda: float = DEFAULT_LAMBDA) -> DataFrame:
    return distinct_scores(model_scores).select(
        "campaign_id", "target", "member",
        inverse_box_cox("score", lmbda).alias("value"),
        inverse_box_cox("score", lmbda, signed=False).alias("value_unsigned"))


def ensemble_predict(model_scores: DataFrame, lmbda: float = DEFAULT_LAMBDA) -> DataFrame:
    """Per campaign: invert each usable member, average per target, clip."""
    s = (distinct_scores(model_scores)
         .withColumn("_v", inverse_box_cox("score", lmbda)))
    aggs = [F.avg(F.when(F.col("target") == t, F.col("_v"))).alias(t) for t in TARGETS]
    usable = F.col("_v").isNotNull() & F.col("target").isin(*TARGETS)
    return (s.groupBy("campaign_id")
            .agg(*aggs, F.count(F.when(usable, 1)).alias("n_members"))
            .select("campaign_id", *[clip_unit(t).alias(t) for t in TARGETS], "n_members"))


def member_score_summary(model_scores: DataFrame, answers: DataFrame,
                         lmbda: float = DEFAULT_LAMBDA, eps: float = EPSILON) -> DataFrame:
    """Headline score of each member alone, with mean and spread across members."""
    p = (distinct_scores(model_scores)
         .select("campaign_id", "target", "member", inverse_box_cox("score", lmbda).alias("p")))
    y = long_labels(distinct_answers(answers))
    per_target = (p.join(y, ["campaign_id", "target"], "inner")
                  .withColumn("_e", log_error(F.col("p"), F.col("y"), eps))
                  .groupBy("member", "target").agg(F.avg("_e").alias("_m")))
    per_member = (per_target.groupBy("member")
                  .agg(F.avg("_m").alias("_mean"), F.count("_m").alias("_k"))
                  .select("member", F.when(F.col("_k") == len(TARGETS),
                                           headline_score(F.col("_mean"))).alias("score")))
    # One row per ensemble member: a handful of rows in one window.
    everyone = Window.partitionBy()
    return per_member.select("member", "score",
                             F.avg("score").over(everyone).alias("mean_score"),
                             F.stddev_pop("score").over(everyone).alias("std_score"))
