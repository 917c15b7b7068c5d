"""Laws of the training, backtesting and monitoring jobs, with few boosting rounds."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inputs import data_dir
from reachcast import jobs
from reachcast.operators.drift import feature_drift
from reachcast.plans import backtest, reports
from reachcast.plans.boosting import BoostingParams
from reachcast.plans.model import label, load_ensemble, with_outputs
from reachcast.plans.training import baseline_fold_scores, cross_validate, fold_scores, training_frame
from reachcast.schemas import FEATURES, TARGETS

FEW = BoostingParams(rounds=3)


def test_own_scores(spark):
    rows = reports.cv_with_own_score(spark, data_dir("sf0.01"), FEW).collect()
    by_fold = {(r["fold"], r["score"]): r for r in rows}
    assert len(rows) == len(by_fold) == 15
    for fold in range(5):
        for split in ("train_score", "test_score"):
            r2, mse, spread = (by_fold[fold, s][split] for s in ("r2", "mse", "label_variance"))
            assert r2 == pytest.approx(1 - mse / spread)


def test_saved_models_end_at_their_best_round(spark):
    root = data_dir("sf0.01")
    _, frame, inputs = reports._frame(spark, root)
    path = cross_validate(spark, frame, inputs, params=BoostingParams(rounds=6, learning_rate=0.5, patience=2), keep_best=True)[0]
    models = load_ensemble(spark, path)[1]
    best = {(r["target"], r["fold"]): r for r in reports.best_rounds(spark, path).collect()}
    assert len(best) == 15 and any(r["best_loss"] < r["last_loss"] for r in best.values())
    keys = sorted(models)
    scored = with_outputs(frame, [models[k] for k in keys], "out")
    losses = scored.agg(*[F.avg(F.when(F.col("fold") == f, F.pow(label(t, 0.23) - F.col("out")[at], F.lit(2)))) for at, (t, f) in enumerate(keys)]).first()
    for key, loss in zip(keys, losses):
        assert len(models[key].trees) == best[key]["best_round"] and loss == pytest.approx(best[key]["best_loss"], abs=1e-5)


def test_models_beat_the_mean_where_labels_follow_features(spark):
    """Made-up labels that depend on the campaign's price and audience."""
    feats = reports.campaign_feature_table(spark, data_dir("sf0.01"))
    share = F.least(F.lit(0.9), F.greatest(F.lit(0.02), F.percent_rank().over(Window.orderBy("cpm"))))
    answers = feats.select("campaign_id", *[(share / (k + 1)).alias(t) for k, t in enumerate(TARGETS)])
    frame = training_frame(feats, answers)
    path = cross_validate(spark, frame, "made up", params=BoostingParams(rounds=40))[0]
    scores = fold_scores(spark, path, frame).join(baseline_fold_scores(frame), "fold").collect()
    assert len(scores) == 5 and all(r["score"] < r["baseline_score"] / 2 for r in scores)


def test_later_labels_change_no_earlier_forecast(spark):
    planned = backtest.with_week(jobs.campaign_features_as_planned(spark, data_dir("sf0.01")))
    frame = planned.join(spark.read.parquet(f"{data_dir('sf0.01')}/answers.parquet").distinct(), "campaign_id").persist()
    known = (F.col("week") < 5) & (F.col("hour_end") < 5 * 168)
    other = frame.select(*[F.when(known, F.col(c)).otherwise(F.lit(0.5)).alias(c) if c in TARGETS else c for c in frame.columns])
    first, second = ({r["campaign_id"]: [r[f"p_{t}"] for t in TARGETS] for r in backtest.weekly_forecasts(df, params=FEW).where("week = 5").collect()}
                     for df in (frame, other))
    assert first == second and len(first) > 5 and None not in first.popitem()[1]


def test_drift_is_near_the_exact_distance(spark):
    random = np.random.default_rng(1)
    rows = [(bool(k % 3), float(random.normal(0.3 * (k % 3 > 0))), float(k % 2), None if k % 3 else 1.0) for k in range(20_000)]
    df = spark.createDataFrame(rows, "training boolean, x double, flag double, gone double")
    there, back = ({r["feature"]: r for r in feature_drift(df, of, ["x", "flag", "gone"]).collect()} for of in (F.col("training"), ~F.col("training")))
    old, new = (np.sort([r[1] for r in rows if r[0] == of]) for of in (True, False))
    values = np.concatenate((old, new))
    exact = np.abs(np.searchsorted(old, values, "right") / len(old) - np.searchsorted(new, values, "right") / len(new)).max()
    assert abs(there["x"]["distance"] - exact) < 0.01 and there["flag"]["distance"] < 0.01 and there["gone"]["distance"] is None
    assert all(there[c]["distance"] == back[c]["distance"] for c in there) and there["gone"]["n_training_null"] == back["gone"]["n_new_null"] > 0


def test_factors_are_near_the_best(spark):
    """Solving once more for users and publishers lowers the loss by less than a hundredth."""
    root = data_dir("sf0.01")
    found = {(r["kind"], r["id"]): np.array(r["factors"]) for r in jobs.user_publisher_factors(spark, root).collect()}
    users, places = (sorted(i for kind, i in found if kind == k) for k in ("user", "publisher"))
    n = np.zeros((len(users), len(places)))
    at, of = {u: k for k, u in enumerate(users)}, {p: k for k, p in enumerate(places)}
    for r in jobs.impressions_with_users(spark, root).groupBy("user_id", "publisher").count().collect():
        n[at[r["user_id"]], of[r["publisher"]]] = r["count"]
    x, y, s = np.array([found["user", u] for u in users]), np.array([found["publisher", p] for p in places]), (n > 0).astype(float)

    def loss(x, y):
        return ((1 + n) * (s - x @ y.T) ** 2).sum() + 0.1 * ((s.sum(1) * (x ** 2).sum(1)).sum() + (s.sum(0) * (y ** 2).sum(1)).sum())

    def solve(other, n, s):
        return np.array([np.linalg.solve(other.T @ ((1 + c)[:, None] * other) + 0.1 * m.sum() * np.eye(10), other.T @ ((1 + c) * m)) for c, m in zip(n, s)])

    better = solve(y, n, s)
    assert loss(better, solve(better, n.T, s.T)) > 0.99 * loss(x, y) and loss(x, y) < loss(0 * x, 0 * y)
