"""Reach labels: pairing with campaigns, transforms and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.functions.transforms import DEFAULT_LAMBDA, box_cox, offset_log
from reachcast.operators.histogram import equal_width_histogram
from reachcast.operators.ordering import with_positions
from reachcast.schemas import TARGETS
from reachcast.sources.clean import distinct_answers

# Transforms compared when choosing the label transform: name and lambda
# (None for the offset logarithm, 1 for the raw value).
LABEL_TRANSFORMS = [("raw", None), ("box_cox_0.26", 0.26), ("box_cox_0.15", 0.15),
                    ("box_cox_0.1", 0.1), ("log", None)]


def long_labels(answers: DataFrame) -> DataFrame:
    """One row per campaign and target: campaign_id, target, y."""
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in TARGETS])
    return answers.select("campaign_id", F.inline(rows))


def box_cox_labels(answers: DataFrame, lmbda: float = DEFAULT_LAMBDA) -> DataFrame:
    return distinct_answers(answers).select(
        "campaign_id", *[box_cox(t, lmbda).alias(t) for t in TARGETS])


def log_labels(answers: DataFrame) -> DataFrame:
    return distinct_answers(answers).select(
        "campaign_id", *[offset_log(t).alias(t) for t in TARGETS])


def label_summary(answers: DataFrame) -> DataFrame:
    """Per target: count, mean, population spread, range, zeros and order breaks."""
    prev = {"at_least_one": None, "at_least_two": "at_least_one", "at_least_three": "at_least_two"}
    rows = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("y"),
                 ((F.col(t) > F.col(prev[t])) if prev[t] else F.lit(False)).alias("above"))
        for t in TARGETS])
    long = distinct_answers(answers).select(F.inline(rows))
    return (long.groupBy("target")
            .agg(F.count("y").alias("n"), F.avg("y").alias("mean_value"),
                 F.stddev_pop("y").alias("stddev_pop"), F.min("y").alias("min_value"),
                 F.max("y").alias("max_value"),
                 F.count(F.when(F.col("y") == 0, 1)).alias("n_zero"),
                 F.count(F.when(F.col("above"), 1)).alias("n_above_previous")))


def transformed_labels(answers: DataFrame) -> DataFrame:
    """Every label under every compared transform: target, transform, value."""
    long = long_labels(distinct_answers(answers))
    parts = []
    for name, lmbda in LABEL_TRANSFORMS:
        if name == "raw":
            v = F.col("y")
        elif name == "log":
            v = offset_log("y")
        else:
            v = box_cox("y", lmbda)
        parts.append(F.struct(F.lit(name).alias("transform"), v.alias("value")))
    return long.select("target", F.inline(F.array(*parts)))


def label_histogram(answers: DataFrame, bins: int = 10) -> DataFrame:
    h = equal_width_histogram(transformed_labels(answers), "value", ["target", "transform"],
                              bins, count_name="n_campaigns")
    return h.select("target", "transform", "bin", "lower", "upper", "n_campaigns")


def campaigns_with_answers(campaigns: DataFrame, answers: DataFrame) -> DataFrame:
    """Every campaign with its labels (nulls when unlabelled) and a labelled flag."""
    a = distinct_answers(answers).withColumn("_has", F.lit(True))
    return (campaigns.select("campaign_id").join(a, "campaign_id", "left")
            .select("campaign_id", F.coalesce("_has", F.lit(False)).alias("labelled"), *TARGETS))


def label_problem():
    """Why a label row is rejected, or null when it is valid."""
    out_of_range = F.lit(False)
    for t in TARGETS:
        out_of_range = out_of_range | (F.col(t) < 0) | (F.col(t) > 1) | F.isnan(t)
    return (F.when(out_of_range, F.lit("share_out_of_range"))
            .when((F.col("at_least_two") > F.col("at_least_one"))
                  | (F.col("at_least_three") > F.col("at_least_two")), F.lit("not_monotone")))


def checked_labels(answers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct label rows with a rejection reason (null for valid rows)."""
    known = campaigns.select("campaign_id").withColumn("_known", F.lit(True))
    return (distinct_answers(answers).join(known, "campaign_id", "left")
            .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_campaign"))
                        .otherwise(label_problem()))
            .drop("_known"))


def reach_by_start_hour(campaigns: DataFrame, answers: DataFrame, lmbda: float = 0.26) -> DataFrame:
    """Labelled campaigns in start-hour order with raw and Box-Cox reach."""
    paired = (campaigns.select("campaign_id", "hour_start")
              .join(distinct_answers(answers).select("campaign_id", "at_least_one"),
                    "campaign_id", "inner")
              .withColumn("at_least_one_box_cox", box_cox("at_least_one", lmbda)))
    ranked = with_positions(paired, ["hour_start", "campaign_id"], "rank", base=1)
    return ranked.select("rank", "campaign_id", "hour_start", "at_least_one",
                         "at_least_one_box_cox")
