"""Model jobs: training, cross-validation reports, forecasting and scoring.

Each function takes `(spark, root)` like the jobs in `reachcast.jobs`.
Features are computed once per job and persisted; fitted ensembles come from
the model store (see `reachcast.plans.training`). Training jobs fit anew once a
table has changed. Forecasts load the ensemble saved under a name, whatever has
changed in the tables since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachcast.functions.transforms import DEFAULT_LAMBDA
from reachcast.operators.evaluation import r_squared, regression_metrics
from reachcast.operators.features import campaign_features as build_features
from reachcast.operators.histogram import equal_width_histogram
from reachcast.plans.boosting import BoostingParams
from reachcast.plans.model import (Manifest, blend, label, load_ensemble, read_manifest, save_ensemble, saved_losses,
                                   score, with_outputs)
from reachcast.plans.training import (baseline_fold_scores, content_hash, cross_validate,
                                      fit_on_all_rows, fold_scores, out_of_fold_wide, split_counts,
                                      training_frame, trimmed_refit)
from reachcast.schemas import FEATURES, TARGETS
from reachcast.session import work_path
from reachcast.sources.tables import read_table, read_tables
from reachcast.sources.tsv import write_tsv

# Box-Cox parameter of the single-target exploration runs.
EXPLORATION_LAMBDA = 0.26
# Candidate lambdas: the production value first; lambda <= 0 means untransformed.
LAMBDA_CANDIDATES = [0.23, 0.1, 0.26, -1.0]
# Name of the ensemble that training saves and forecasts load.
CURRENT = "current"


def campaign_feature_table(spark: SparkSession, root: str) -> DataFrame:
    # Features that an earlier job of this session persisted may be of older files.
    spark.catalog.refreshByPath(root)
    c, i, u = read_tables(spark, root, "campaigns", "impressions", "users")
    return build_features(c, i, u).persist()


def _inputs(spark: SparkSession, root: str) -> str:
    return content_hash(*read_tables(spark, root, "campaigns", "impressions", "users", "answers"))


def _frame(spark: SparkSession, root: str):
    """Features, training frame and the hash of the tables they are made from."""
    feats = campaign_feature_table(spark, root)
    return feats, training_frame(feats, read_table(spark, root, "answers")), _inputs(spark, root)


def ensemble(spark: SparkSession, root: str, lmbda: float = DEFAULT_LAMBDA,
             params: BoostingParams = BoostingParams()):
    """Features, training frame and store folder of the 15-model ensemble."""
    feats, frame, inputs = _frame(spark, root)
    return feats, frame, cross_validate(spark, frame, inputs, [lmbda], params=params)[0]


def cv_multi_target(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold forecasts of the three targets, in label space, unclipped."""
    _, _, path = ensemble(spark, root)
    return out_of_fold_wide(spark, path).select("campaign_id", "fold", *TARGETS)


def train_reach_model(spark: SparkSession, root: str, name: str = CURRENT,
                      params: BoostingParams = BoostingParams()) -> DataFrame:
    """Train the ensemble; per fold: training and held-out sizes and the headline score.

    Also writes the fold score table, its mean and population spread, and
    split-count importances per target and fold next to the saved models. From
    then on, forecasts that load the ensemble `name` use these models.
    """
    _, frame, path = ensemble(spark, root, params=params)
    scores = fold_scores(spark, path, frame).persist()
    scores.write.mode("overwrite").parquet(f"{path}/fold_scores")
    (scores.agg(F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"))
     .write.mode("overwrite").parquet(f"{path}/score_summary"))
    importance_table(spark, path).write.mode("overwrite").parquet(f"{path}/feature_importance")
    name_ensemble(spark, root, name, path)
    return scores.orderBy("fold")


def train_with_early_stopping(spark: SparkSession, root: str, rounds: int = 100, patience: int = 100) -> DataFrame:
    """Train the ensemble, each model only up to the round that did best on its held-out fold.

    A model's training ends after `rounds` rounds, or once `patience` rounds in a row
    bring no new lowest held-out loss. Per target and fold: that round, its loss, and
    the loss after the last round trained. The models are saved cut at their best round.
    """
    _, frame, inputs = _frame(spark, root)
    params = BoostingParams(rounds=rounds, patience=patience)
    path = cross_validate(spark, frame, inputs, params=params, keep_best=True)[0]
    return best_rounds(spark, path)


def best_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Per target and fold of a saved ensemble: best_round, best_loss and last_loss on the held-out fold."""
    best = F.min(F.struct(F.col("held_out_loss").alias("loss"), "round"))
    return (saved_losses(spark, path).groupBy("target", F.col("member").alias("fold"))
            .agg(best.alias("best"), F.max_by("held_out_loss", "round").alias("last_loss"))
            .select("target", "fold", F.col("best.round").alias("best_round"), F.col("best.loss").alias("best_loss"), "last_loss"))


def lambda_sweep(spark: SparkSession, root: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Mean and population spread of fold scores for each candidate lambda, whose models are all fitted together."""
    _, frame, inputs = _frame(spark, root)
    out = None
    for lmbda, path in zip(LAMBDA_CANDIDATES, cross_validate(spark, frame, inputs, LAMBDA_CANDIDATES, params=params)):
        row = fold_scores(spark, path, frame).agg(
            F.lit(lmbda).alias("lmbda"), F.avg("score").alias("mean_score"),
            F.stddev_pop("score").alias("std_score"), F.count(F.lit(1)).cast("int").alias("n_folds"))
        out = row if out is None else out.unionByName(row)
    return out


def importance_table(spark: SparkSession, path: str) -> DataFrame:
    """Per target, fold and feature: split count and rank (ties by feature order)."""
    manifest = read_manifest(spark, path)
    # Fixed grid: targets x folds x features of the manifest.
    grid = spark.createDataFrame(
        [(t, f, i, name) for t in manifest.targets for f in range(manifest.folds)
         for i, name in enumerate(manifest.features)],
        "target string, fold int, feature_index int, feature string")
    counts = split_counts(spark, path)
    w = Window.partitionBy("target", "fold").orderBy(F.desc("splits"), F.asc("feature_index"))
    return (grid.join(counts, ["target", "fold", "feature_index"], "left")
            .withColumn("splits", F.coalesce("splits", F.lit(0)).cast("bigint"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("target", "fold", "feature", "splits", "rank"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    _, _, path = ensemble(spark, root)
    return importance_table(spark, path)


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """One model for at_least_one (Box-Cox 0.23) on all labelled rows: label and fitted value."""
    _, frame, inputs = _frame(spark, root)
    model = fit_on_all_rows(spark, frame, inputs, DEFAULT_LAMBDA, ["at_least_one"])["at_least_one", 0]
    return with_outputs(frame, [model], "_out").select(
        "campaign_id", label("at_least_one", DEFAULT_LAMBDA).alias("label"), F.col("_out")[0].alias("fitted"))


def learning_curve(spark: SparkSession, root: str, target: str = "at_least_one",
                   held_out: int = 0) -> DataFrame:
    """Training and held-out mean squared error after every boosting round; best_round marks the lowest held-out one."""
    _, _, path = ensemble(spark, root)
    best = best_rounds(spark, path).where((F.col("target") == target) & (F.col("fold") == held_out)).select(F.col("best_round").alias("_best"))
    curve = saved_losses(spark, path).where((F.col("target") == target) & (F.col("member") == held_out))
    marked = curve.join(best, F.col("round") == F.col("_best"), "left")
    return marked.select("round", "train_loss", F.col("held_out_loss").alias("test_loss"), F.col("_best").isNotNull().alias("best_round"))


def _single_target_predictions(spark: SparkSession, root: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Label and prediction of every row by every fold's model, for the single target (Box-Cox 0.26)."""
    target = "at_least_one"
    _, frame, inputs = _frame(spark, root)
    path = cross_validate(spark, frame, inputs, [EXPLORATION_LAMBDA], [target], params=params)[0]
    models = load_ensemble(spark, path, FEATURES, EXPLORATION_LAMBDA)[1]
    keys = sorted(models)
    return (with_outputs(frame, [models[key] for key in keys], "_out")
            .select(F.col("fold").alias("_own"), label(target, EXPLORATION_LAMBDA).alias("label"), F.posexplode("_out").alias("fold", "prediction"))
            .select("fold", F.when(F.col("fold") == F.col("_own"), "test").otherwise("train").alias("split"), "label", "prediction"))


# A score turns all labels and forecasts of one split into one number.
Score = Callable[[Column, Column], Column]


def cv_scores(spark: SparkSession, root: str, scores: dict[str, Score] | None = None,
              params: BoostingParams = BoostingParams()) -> DataFrame:
    """Cross-validate one target with the caller's `scores`, by default R-squared.

    Per fold and score: its value over the rows the fold's model was trained on and over
    its held-out rows, in transformed space. The models do not depend on the scores.
    """
    scores = scores or {"r2": r_squared}
    wide = _single_target_predictions(spark, root, params).groupBy("fold", "split").agg(
        *[of(F.col("label"), F.col("prediction")).cast("double").alias(f"score_{at}") for at, of in enumerate(scores.values())])
    named = F.array(*[F.struct(F.lit(name).alias("score"), F.col(f"score_{at}").alias("value")) for at, name in enumerate(scores)])
    pick = lambda split: F.max(F.when(F.col("split") == split, F.col("value")))
    return (wide.select("fold", "split", F.inline(named)).groupBy("fold", "score")
            .agg(pick("train").alias("train_score"), pick("test").alias("test_score")))


def cv_with_own_score(spark: SparkSession, root: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """The single-target folds under R-squared, the mean squared error and the spread of the labels alone."""
    scores = {"r2": r_squared, "mse": lambda y, p: F.avg(F.pow(y - p, F.lit(2))), "label_variance": lambda y, p: F.var_pop(y)}
    return cv_scores(spark, root, scores, params)


def cv_single_target(spark: SparkSession, root: str) -> DataFrame:
    """Per fold and split: rows, R-squared, MAE, MAPE and signed SMAPE in transformed space."""
    return regression_metrics(_single_target_predictions(spark, root), ["fold", "split"]).select(
        "fold", "split", "n_rows", "r2", "mae", "mape", "smape")


def residual_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histograms of residuals per fold and split."""
    res = _single_target_predictions(spark, root).withColumn(
        "residual", F.col("label") - F.col("prediction"))
    return equal_width_histogram(res, "residual", ["fold", "split"], 10, count_name="n_rows").select(
        "fold", "split", "bin", "lower", "upper", "n_rows")


def trim_residuals(spark: SparkSession, root: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Per target: training rows and errors before and after dropping the rows that the first fit misses by far."""
    _, frame, inputs = _frame(spark, root)
    return trimmed_refit(spark, frame, inputs, DEFAULT_LAMBDA, params=params)


def ensemble_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Save the ensemble with its manifest, reload it in a new session, compare scores."""
    feats, _, path = ensemble(spark, root)
    models = load_ensemble(spark, path, FEATURES, DEFAULT_LAMBDA)[1]
    target_dir = work_path(spark, root, "ensemble")
    save_ensemble(models, Manifest(lmbda=DEFAULT_LAMBDA), target_dir, spark)
    _, loaded = load_ensemble(spark.newSession(), target_dir, FEATURES, DEFAULT_LAMBDA)
    keys = sorted(models)
    both = with_outputs(with_outputs(feats, [models[k] for k in keys], "_before"), [loaded[k] for k in keys], "_after")
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(m).alias("member"), F.abs(F.col("_before")[at] - F.col("_after")[at]).alias("diff"))
                     for at, (t, m) in enumerate(keys)])
    return (both.select(F.inline(rows)).groupBy("target", "member")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.max("diff").alias("max_abs_diff")))


def forecast_reach(spark: SparkSession, root: str, name: str = CURRENT) -> DataFrame:
    """Forecast every campaign with lists that parse, with the ensemble saved as `name`.

    The ensemble is trained first if none has that name. Its feature order and
    lambda are checked, and the forecasts are written as one tab-separated file
    ordered by campaign_id, replacing earlier output.
    """
    models = _saved_or_trained(spark, root, name)
    out = blend(models, campaign_feature_table(spark, root), DEFAULT_LAMBDA).persist()
    write_tsv(out, work_path(spark, root, "forecast.tsv"), ["campaign_id"], TARGETS)
    return out


def name_ensemble(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Let `name` stand for the ensemble in the store folder `path` from now on."""
    (spark.range(1).select(F.lit(path).alias("folder"), F.current_timestamp().alias("named_at"))
     .write.mode("append").parquet(work_path(spark, root, "ensemble-names", name)))


def named_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """The store folder that `name` stands for, if any."""
    try:
        names = spark.read.schema("folder string, named_at timestamp").parquet(
            work_path(spark, root, "ensemble-names", name))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return names.agg(F.max_by("folder", "named_at")).first()[0]


def load_named_ensemble(spark: SparkSession, root: str, name: str):
    """Models of the ensemble saved as `name`; an unknown name is an error."""
    path = named_folder(spark, root, name)
    if path is None:
        raise ValueError(f"no ensemble is saved as {name!r}")
    return load_ensemble(spark, path, FEATURES, DEFAULT_LAMBDA)[1]


def _saved_or_trained(spark: SparkSession, root: str, name: str):
    if named_folder(spark, root, name) is None:
        name_ensemble(spark, root, name, ensemble(spark, root)[2])
    return load_named_ensemble(spark, root, name)


def save_named_ensemble(spark: SparkSession, root: str, name: str, received_before: str,
                        params: BoostingParams = BoostingParams()) -> None:
    """Train on the log received before a time and save the ensemble as `name`."""
    c, i, u, a = read_tables(spark, root, "campaigns", "impressions", "users", "answers")
    past = i.where(F.col("received_at") < F.lit(received_before).cast(i.schema["received_at"].dataType))
    frame = training_frame(build_features(c, past, u), a)
    name_ensemble(spark, root, name,
                  cross_validate(spark, frame, content_hash(c, past, u, a), params=params)[0])
    frame.unpersist()


def forecast_with_named_ensemble(spark: SparkSession, root: str, name: str = "first_month",
                                 received_before: str = "2026-04-02 00:00:00",
                                 params: BoostingParams = BoostingParams()) -> DataFrame:
    """Forecast the campaigns without labels from today's log, with a saved ensemble.

    The ensemble is trained once, from the log received before `received_before`.
    Later runs load it by name, whatever has changed in the tables since. The
    forecasts are also written as one tab-separated file.
    """
    if named_folder(spark, root, name) is None:
        save_named_ensemble(spark, root, name, received_before, params)
    models = load_named_ensemble(spark, root, name)
    c, i, u, a = read_tables(spark, root, "campaigns", "impressions", "users", "answers")
    new = c.join(a.select("campaign_id"), "campaign_id", "left_anti")
    out = (blend(models, build_features(new, i, u), DEFAULT_LAMBDA)
           .select("campaign_id", F.lit(name).alias("ensemble"), *TARGETS).persist())
    write_tsv(out, work_path(spark, root, f"forecast-{name}.tsv"), ["campaign_id"],
              ["campaign_id", *TARGETS])
    return out


def score_campaigns(spark: SparkSession, root: str, target: str = "at_least_one",
                    member: int = 0, name: str = CURRENT) -> DataFrame:
    """Raw output (transformed space) of one model of the ensemble saved as `name`, for every campaign."""
    models = _saved_or_trained(spark, root, name)
    return score(models[(target, member)], campaign_feature_table(spark, root), "score")


def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: the ensemble's score beside the training-fold-mean baseline."""
    _, frame, path = ensemble(spark, root)
    return fold_scores(spark, path, frame).join(baseline_fold_scores(frame), "fold")
