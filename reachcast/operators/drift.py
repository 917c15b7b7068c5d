"""Whether new campaigns look like those a model was trained on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.schemas import FEATURES

# Evenly spaced quantiles that stand for a distribution; shares are right to about 1 / QUANTILES.
QUANTILES = 1000


def feature_drift(features: DataFrame, training: Column, columns: list[str] = FEATURES) -> DataFrame:
    """Per feature: values and nulls in both groups, and the largest distance between their distributions.

    `training` tells the groups apart. The distance is the largest difference, over all
    values v, between the groups' shares of values up to v; it is null if a group has no
    value. One pass over the rows makes a sketch of each feature and group, and only
    these are compared, so the distance may be off by some thousandths.
    """
    shares = F.lit((np.arange(QUANTILES) + 0.5) / QUANTILES)  # one literal for all features keeps the plan small
    aggs = []
    for c in columns:
        value = F.round(F.col(c).cast("double"), 6)
        for group, of in (("training", training), ("new", ~training)):
            aggs.append(F.struct(
                F.count(F.when(of, value)).alias("n"), F.count_if(of & value.isNull()).alias("n_null"),
                F.percentile_approx(F.when(of, value), shares, 10 * QUANTILES).alias("values")).alias(f"{c}__{group}"))
    # One row, whose size depends on the number of features alone.
    found = features.agg(*aggs).first()

    def row(c: str) -> tuple:
        old, new = found[f"{c}__training"], found[f"{c}__new"]
        return c, old["n"], old["n_null"], new["n"], new["n_null"], _distance(old["values"], new["values"])

    return features.sparkSession.createDataFrame(
        [row(c) for c in columns], "feature string, n_training bigint, n_training_null bigint, n_new bigint, n_new_null bigint, distance double")


def _distance(old: list[float] | None, new: list[float] | None) -> float | None:
    """The largest difference between the shares of quantiles up to each of their values."""
    if not old or not new:
        return None
    values = np.union1d(old, new)
    up_to = [np.searchsorted(np.sort(group), values, side="right") / len(group) for group in (old, new)]
    return float(np.abs(up_to[0] - up_to[1]).max())
