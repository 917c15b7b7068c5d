"""Reach models on the campaign feature table: folds, labels, saved ensembles and scoring.

Missing features stay missing: the trees put them below every real value, so they
can split on missingness and no campaign is dropped. An ensemble is saved as one
folder per target and member, a table of losses and a manifest of what it needs to
be used correctly.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.functions.time import CYCLIC
from reachcast.functions.transforms import DEFAULT_LAMBDA, box_cox, clip_unit, inverse_box_cox
from reachcast.plans.boosting import BoostedTrees, BoostingParams, Tree, features_array
from reachcast.schemas import FEATURES, TARGETS

# Models of an ensemble by target and member.
Models = dict[tuple[str, int], BoostedTrees]

# One row per round; round 0 holds the mean label as a tree of one leaf.
_TREES = ("target string, member int, round int, feature array<int>, threshold array<double>, left array<int>, "
          "value array<double>, n_rows array<bigint>")
_LOSSES = "target string, member int, round int, train_loss double, held_out_loss double"


@dataclass
class Manifest:
    """What a saved ensemble needs to be used correctly."""
    lmbda: float = DEFAULT_LAMBDA
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    harmonics: str = CYCLIC
    targets: list[str] = field(default_factory=lambda: list(TARGETS))
    folds: int = 5
    params: dict = field(default_factory=lambda: asdict(BoostingParams()))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "campaign_id") -> DataFrame:
    """Add `fold` in 0..k-1 from a seeded hash of the key alone.

    The fold of a campaign depends only on its id and the seed, never on
    partitioning, row order or the other rows.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8), 16, 10)
    return df.withColumn("fold", F.pmod(h.cast("bigint"), F.lit(k)).cast("int"))


def label(target: str, lmbda: float) -> Column:
    """What a model learns: Box-Cox of the target, or the raw value for lmbda <= 0."""
    return box_cox(target, lmbda) if lmbda > 0 else F.col(target)


def to_share(prediction: Column, lmbda: float) -> Column:
    """Model output back in label space (inverse Box-Cox when lmbda > 0)."""
    return inverse_box_cox(prediction, lmbda) if lmbda > 0 else prediction


def save_ensemble(models: Models, manifest: Manifest, root: str, spark: SparkSession) -> None:
    """Write one model folder per target and member, the losses by round and, last, the manifest."""
    trees = [(t, m, turn, tree.feature, tree.threshold, tree.left, tree.value, tree.n_rows)
             for (t, m), model in models.items()
             for turn, tree in enumerate([Tree([-1], [0.0], [0], [model.base], [0]), *model.trees])]
    losses = [(t, m, turn, *pair) for (t, m), model in models.items()
              for turn, pair in enumerate(zip(model.train_loss, model.held_out_loss), 1)]
    # As many rows as there are models and rounds.
    (spark.createDataFrame(trees, _TREES).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("target", "member").parquet(f"{root}/models"))
    spark.createDataFrame(losses, _LOSSES).coalesce(1).write.mode("overwrite").parquet(f"{root}/losses")
    spark.createDataFrame([(manifest.to_json(),)], "manifest string").coalesce(1) \
        .write.mode("overwrite").text(f"{root}/manifest")


def is_saved(spark: SparkSession, root: str) -> bool:
    """Whether `root` holds a whole ensemble: its manifest is written last."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/manifest/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def read_manifest(spark: SparkSession, root: str) -> Manifest:
    return Manifest.from_json(spark.read.text(f"{root}/manifest").first()[0])


def saved_trees(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_TREES).parquet(f"{root}/models")


def saved_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per target, member and round trained: mean squared error on the training and the held-out rows."""
    return spark.read.schema(_LOSSES).parquet(f"{root}/losses")


def load_ensemble(spark: SparkSession, root: str, features: list[str] = FEATURES,
                  lmbda: float | None = None) -> tuple[Manifest, Models]:
    """Load a saved ensemble, refusing one built for another feature order or lambda."""
    manifest = read_manifest(spark, root)
    if list(manifest.features) != list(features):
        raise ValueError("saved ensemble was trained on a different feature order")
    if lmbda is not None and manifest.lmbda != lmbda:
        raise ValueError(f"saved ensemble uses lambda {manifest.lmbda}, not {lmbda}")
    models: Models = {}
    # As many rows as there are models and rounds.
    for r in saved_trees(spark, root).orderBy("target", "member", "round").collect():
        if r["round"] == 0:
            models[r["target"], r["member"]] = BoostedTrees(r["value"][0], [])
        else:
            models[r["target"], r["member"]].trees.append(Tree(r["feature"], r["threshold"], r["left"], r["value"], r["n_rows"]))
    return manifest, models


def with_outputs(df: DataFrame, models: list[BoostedTrees], name: str, features: list[str] = FEATURES) -> DataFrame:
    """Add `name`, the raw outputs of `models` as an array, all worked out in one pass over the rows."""
    shared = df.sparkSession.sparkContext.broadcast(models)  # its size depends on the settings alone

    @F.pandas_udf("array<double>")
    def outputs(rows: pd.DataFrame) -> pd.Series:
        x = features_array(rows)
        found = [model.scores(x) for model in shared.value]
        return pd.Series([list(row) for row in zip(*found)], dtype=object)

    return df.withColumn(name, outputs(F.struct(*[F.col(c).cast("double").alias(c) for c in features])))


def score(model: BoostedTrees, features: DataFrame, name: str = "score") -> DataFrame:
    """campaign_id and the model's raw output (transformed space)."""
    return with_outputs(features, [model], "_out").select("campaign_id", F.col("_out")[0].alias(name))


def blend(models: Models, features: DataFrame, lmbda: float) -> DataFrame:
    """Per campaign and target: invert each member's output, average, clip to [0, 1]; no shuffle."""
    keys = sorted(models)
    scored = with_outputs(features, [models[key] for key in keys], "_out")

    def share(target: str) -> Column:
        members = [to_share(F.col("_out")[at], lmbda) for at, key in enumerate(keys) if key[0] == target]
        return clip_unit(sum(members) / F.lit(float(len(members)))).alias(target)

    return scored.select("campaign_id", *[share(t) for t in TARGETS])
