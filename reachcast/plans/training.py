"""Cross-validated training of the reach ensemble and its reports.

The labelled feature table is built once, persisted and reused by every fit.
Campaigns fall into k folds by a seeded hash of their id; for each fold and
target a model is fitted on the other folds and scores the held-out fold.
The k models per target form the forecasting ensemble.

Fitted ensembles are kept in a model store under the shared checkpoint
folder, keyed by a hash of all input tables and the settings, so jobs that
need the same models (scores, importances, learning curves) load them instead
of refitting. A change in any table, or another setting, trains new models.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.functions.time import CYCLIC
from reachcast.functions.transforms import DEFAULT_LAMBDA
from reachcast.operators.evaluation import EPSILON, headline_score, log_error
from reachcast.plans.boosting import BoostingParams, Fit, fit_models
from reachcast.plans.model import (Manifest, Models, assign_folds, is_saved, label, load_ensemble, save_ensemble,
                                   saved_trees, to_share, with_outputs)
from reachcast.schemas import FEATURES, TARGETS
from reachcast.session import checkpoint_root
from reachcast.sources.clean import distinct_answers


def labelled_features(features: DataFrame, answers: DataFrame, valid_only: bool = True) -> DataFrame:
    """Campaign features joined to their distinct label row.

    With `valid_only`, label rows with a share outside [0, 1] are left out of
    training; shares that are out of order stay.
    """
    a = distinct_answers(answers)
    if valid_only:
        a = a.where(F.least(*TARGETS).between(0, 1) & F.greatest(*TARGETS).between(0, 1))
    return features.join(a, "campaign_id", "inner")


# Training rows per partition: each is put into bins and scored by a task of its own,
# which does not pay for small tables.
ROWS_PER_PARTITION = 50_000


def training_frame(features: DataFrame, answers: DataFrame, k: int = 5,
                   seed: int = 42, valid_only: bool = True) -> DataFrame:
    """Labelled features with folds, persisted for all fits.

    The table is dealt into partitions of about ROWS_PER_PARTITION rows by campaign.
    """
    frame = assign_folds(labelled_features(features, answers, valid_only), k, seed)
    parts = -(-answers.count() // ROWS_PER_PARTITION)
    return frame.repartition(max(1, parts), "campaign_id").persist()


def content_hash(*tables: DataFrame) -> str:
    """Hash of all rows of `tables`, whatever their order.

    The tables are hashed, not the features made from them: sums of floating-point
    numbers can differ in the last digits from run to run.
    """
    found = []
    for table in tables:
        # Hashing skips nulls, so where they stand is hashed as well.
        values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
        found += table.agg(F.sum(F.xxhash64(*values).cast("decimal(38,0)")), F.count(F.lit(1))).first()
    return hashlib.sha1(":".join(map(str, found)).encode()).hexdigest()


def fingerprint(frame: DataFrame, inputs: str, *settings) -> str:
    """Hash of what shapes a model: the input tables, the training rows with their folds, and the settings.

    `inputs` is the `content_hash` of the tables that `frame` was made from.
    """
    rows = content_hash(frame.select("campaign_id", "fold", *TARGETS))
    text = ":".join([inputs, rows, *map(str, settings)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def store_path(spark: SparkSession, key: str) -> str:
    return f"{checkpoint_root(spark)}/reachcast/model-store/{key}"


def cross_validate(spark: SparkSession, frame: DataFrame, inputs: str, lambdas: list[float] = (DEFAULT_LAMBDA,),
                   targets: list[str] = TARGETS, k: int = 5, params: BoostingParams = BoostingParams(),
                   harmonics: str = CYCLIC, keep_best: bool = False) -> list[str]:
    """Fit one model per lambda, target and fold, all together; return each lambda's store folder.

    Ensembles that the store has already are not fitted again. A folder also holds
    `out_of_fold`: campaign_id, fold, target, prediction (transformed space) and p
    (label space, unclipped). `inputs` is the `content_hash` of the tables behind
    `frame`. With `keep_best`, each model ends at the round that did best on its
    held-out fold.
    """
    paths = [store_path(spark, fingerprint(frame, inputs, lmbda, tuple(targets), k, asdict(params), harmonics, keep_best))
             for lmbda in lambdas]
    new = [(lmbda, path) for lmbda, path in zip(lambdas, paths) if not is_saved(spark, path)]
    plan = [(lmbda, t, f) for lmbda, _ in new for t in targets for f in range(k)]
    fitted = fit_models(frame, FEATURES, [Fit(label(t, lmbda), F.col("fold") != f) for lmbda, t, f in plan], params) if plan else []
    if keep_best:
        fitted = [model.cut(model.best_round) for model in fitted]
    for lmbda, path in new:
        models = {(t, f): model for (own, t, f), model in zip(plan, fitted) if own == lmbda}
        held_out_forecasts(frame, models, lmbda).write.mode("overwrite").parquet(f"{path}/out_of_fold")
        manifest = Manifest(lmbda=lmbda, harmonics=harmonics, targets=list(targets), folds=k, params=asdict(params))
        save_ensemble(models, manifest, path, spark)
    return paths


def held_out_forecasts(frame: DataFrame, models: Models, lmbda: float) -> DataFrame:
    """Per row and target, the output of the model that did not learn from the row's fold."""
    keys = list(models)
    own = [F.struct(F.lit(t).alias("target"), F.col("_out")[at].alias("prediction"), F.lit(f).alias("member"))
           for at, (t, f) in enumerate(keys)]
    return (with_outputs(frame, [models[key] for key in keys], "_out")
            .select("campaign_id", "fold", F.explode(F.array(*own)).alias("_o")).where("_o.member = fold")
            .select("campaign_id", "fold", "_o.target", "_o.prediction", to_share(F.col("_o.prediction"), lmbda).alias("p")))


def out_of_fold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/out_of_fold")


def out_of_fold_wide(spark: SparkSession, path: str, targets: list[str] = TARGETS) -> DataFrame:
    """One row per campaign: fold and the out-of-fold forecast of each target."""
    oof = out_of_fold(spark, path)
    return (oof.groupBy("campaign_id", "fold")
            .agg(*[F.first(F.when(F.col("target") == t, F.col("p")), ignorenulls=True).alias(t)
                   for t in targets]))


def fold_scores(spark: SparkSession, path: str, frame: DataFrame,
                eps: float = EPSILON) -> DataFrame:
    """Per fold: n_train, n_test and the headline score of unclipped forecasts."""
    oof = out_of_fold(spark, path)
    y = frame.select("campaign_id", *[F.col(t).alias(f"_y_{t}") for t in TARGETS])
    joined = oof.join(y, "campaign_id")
    yv = F.coalesce(*[F.when(F.col("target") == t, F.col(f"_y_{t}")) for t in TARGETS])
    per_target = (joined.withColumn("_e", log_error(F.col("p"), yv, eps))
                  .groupBy("fold", "target").agg(F.avg("_e").alias("_m")))
    scores = per_target.groupBy("fold").agg(headline_score(F.avg("_m")).alias("score"))
    sizes = frame.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"))
    total = frame.count()
    return (sizes.join(scores, "fold", "left")
            .select(F.col("fold").cast("int"), (F.lit(total) - F.col("n_test")).alias("n_train"),
                    "n_test", "score"))


def baseline_fold_scores(frame: DataFrame, k: int = 5, eps: float = EPSILON) -> DataFrame:
    """Per fold: the headline score of forecasting each target's training-fold mean.

    Training-fold means come from per-fold sums (k small rows), so the
    baseline needs one aggregation and a join on fold.
    """
    sums = frame.groupBy("fold").agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.sum(t).alias(f"_s_{t}") for t in TARGETS])
    totals = sums.agg(F.sum("_n").alias("_tn"), *[F.sum(f"_s_{t}").alias(f"_ts_{t}") for t in TARGETS])
    rows = sums.collect()
    tot = totals.first()
    means = [(int(r["fold"]), *[(tot[f"_ts_{t}"] - r[f"_s_{t}"]) / max(tot["_tn"] - r["_n"], 1)
                                for t in TARGETS]) for r in rows]
    spark = frame.sparkSession
    # One row per fold.
    m = spark.createDataFrame(means, "fold int, " + ", ".join(f"_m_{t} double" for t in TARGETS))
    joined = frame.join(F.broadcast(m), "fold")
    per_target = [F.avg(log_error(F.col(f"_m_{t}"), F.col(t), eps)) for t in TARGETS]
    return joined.groupBy("fold").agg(
        headline_score(sum(per_target) / F.lit(float(len(TARGETS)))).alias("baseline_score"))


def split_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per target, fold and feature index: tree nodes splitting on that feature, from the saved models."""
    return (saved_trees(spark, path).select("target", F.col("member").alias("fold"), F.explode("feature").alias("feature_index"))
            .where(F.col("feature_index") >= 0)
            .groupBy("target", "fold", "feature_index").agg(F.count(F.lit(1)).alias("splits")))


def fit_on_all_rows(spark: SparkSession, frame: DataFrame, inputs: str, lmbda: float = DEFAULT_LAMBDA,
                    targets: list[str] = TARGETS, params: BoostingParams = BoostingParams()) -> Models:
    """Fit (or load) one model per target on every row of the frame, as member 0."""
    path = store_path(spark, fingerprint(frame, inputs, lmbda, tuple(targets), "all", asdict(params)))
    if not is_saved(spark, path):
        models = fit_models(frame, FEATURES, [Fit(label(t, lmbda), F.lit(True)) for t in targets], params)
        manifest = Manifest(lmbda=lmbda, targets=list(targets), folds=1, params=asdict(params))
        save_ensemble({(t, 0): model for t, model in zip(targets, models)}, manifest, path, spark)
    return load_ensemble(spark, path)[1]


def trimmed_refit(spark: SparkSession, frame: DataFrame, inputs: str, lmbda: float = DEFAULT_LAMBDA,
                  threshold: float = 1.5, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Per target: fit, drop rows whose residual is at least `threshold`, refit.

    Residuals are taken in transformed space on the training rows. Reports
    rows before and after trimming and the training mean squared error of
    both fits on the rows each was trained on.
    """
    first = fit_on_all_rows(spark, frame, inputs, lmbda, TARGETS, params)
    scored = with_outputs(frame, [first[t, 0] for t in TARGETS], "_first")
    residuals = [label(t, lmbda) - F.col("_first")[at] for at, t in enumerate(TARGETS)]
    second = fit_models(scored, FEATURES, [Fit(label(t, lmbda), F.abs(r) < threshold) for t, r in zip(TARGETS, residuals)], params)
    both = with_outputs(scored, second, "_second")
    rows = F.array(*[F.struct(F.lit(t).alias("target"), r.alias("before"), (label(t, lmbda) - F.col("_second")[at]).alias("after"))
                     for at, (t, r) in enumerate(zip(TARGETS, residuals))])
    kept = F.abs("before") < threshold
    return (both.select(F.inline(rows)).groupBy("target")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(kept).alias("n_kept"), F.avg(F.pow("before", F.lit(2))).alias("mse_before"),
                 F.avg(F.when(kept, F.pow("after", F.lit(2)))).alias("mse_after")))
