"""Boosted trees against a plain version that splits one leaf at a time, and the laws of training."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachcast.plans import boosting
from reachcast.plans.boosting import UNIT, BoostingParams, Fit, fit_models

SMALL = BoostingParams(rounds=8, max_leaves=6, min_rows_per_leaf=5)
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows with signal, ties, a feature that is often missing and some rows without a label."""
    random = np.random.default_rng(3)
    a, b, c = random.normal(size=240), random.integers(0, 4, 240).astype(float), random.normal(size=240)
    y = 2 * (a > 0.3) + np.sin(3 * a) + 0.5 * b + 1.5 * (c > 1)
    return [(k, float(a[k]), float(b[k]), None if c[k] > 1 else float(c[k]), None if k % 40 == 7 else float(y[k])) for k in range(240)]


def plain_fit(rows, params):
    """Outputs for all rows of a model that learns from those given, its leaves split one by one."""
    x = np.array([[-math.inf if v is None else v for v in r[1:4]] for r in rows])
    y = np.rint(np.array([r[4] for r in rows]) / UNIT)
    said = np.full(len(y), np.rint(y.mean()))
    for _ in range(params.rounds):
        left, leaves = y - said, [np.arange(len(y))]

        def best(leaf):
            found = (0.0, None, None)
            for k in range(x.shape[1]):
                for v in np.unique(x[leaf, k])[:-1]:
                    low, high = leaf[x[leaf, k] <= v], leaf[x[leaf, k] > v]
                    if min(len(low), len(high)) >= params.min_rows_per_leaf:
                        gain = left[low].sum() ** 2 / len(low) + left[high].sum() ** 2 / len(high) - left[leaf].sum() ** 2 / len(leaf)
                        if gain > found[0] * (1 + 1e-12):
                            found = (gain, low, high)
            return found

        while len(leaves) < params.max_leaves:
            splits = [best(leaf) for leaf in leaves]
            at = max(range(len(leaves)), key=lambda k: splits[k][0])
            if splits[at][1] is None:
                break
            leaves[at:at + 1] = splits[at][1:]
        for leaf in leaves:
            said[leaf] += np.rint(params.learning_rate * left[leaf].sum() / len(leaf))
    return said * UNIT


def outputs(model, rows):
    return model.scores(np.array([[-math.inf if v is None else v for v in r[1:4]] for r in rows]))


def test_matches_single_steps_on_any_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, y double")
    fits = [Fit(F.col("y"), F.lit(True))] + [Fit(F.col("y"), F.col("id") % 5 != k) for k in range(5)]
    one, four = (fit_models(df.repartition(n, "id"), FEATURES, fits, SMALL) for n in (1, 4))
    labelled = [r for r in rows if r[4] is not None]
    assert np.allclose(outputs(one[0], labelled), plain_fit(labelled, SMALL), atol=1e-5)
    for a, b in zip(one, four):
        assert (a.base, a.trees) == (b.base, b.trees)
    for k, model in enumerate(one[1:]):
        held_out = [r for r in labelled if r[0] % 5 == k]
        errors = (outputs(model, held_out) - np.array([r[4] for r in held_out])) ** 2
        assert model.held_out_loss[-1] == pytest.approx(errors.mean(), abs=1e-5)
        assert model.train_loss == sorted(model.train_loss, reverse=True)
        assert max(len(tree.feature) for tree in model.trees) <= 2 * SMALL.max_leaves - 1


def test_rows_of_a_model_stay_together_or_are_shared(spark, rows, monkeypatch):
    """Tasks that share a model's rows find the model that one task finds; as long as one can hold them, no round shuffles."""
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, y double").repartition(4, "id")
    fits = [Fit(F.col("y"), F.col("id") % 3 != k) for k in range(3)]
    monkeypatch.setattr(boosting, "_look", None)
    together = fit_models(df, FEATURES, fits, SMALL)
    monkeypatch.undo()
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    for a, b in zip(together, fit_models(df, FEATURES, fits, SMALL)):
        assert (a.base, a.trees) == (b.base, b.trees)
        assert a.held_out_loss == pytest.approx(b.held_out_loss) and a.train_loss == pytest.approx(b.train_loss)


def test_patience_and_models_without_rows(spark, rows):
    # Labels without any signal, so that held-out losses soon rise.
    df = spark.createDataFrame([(*r[:4], float(hash((r[0], 1)) % 97)) for r in rows], "id int, a double, b double, c double, y double")
    params = BoostingParams(rounds=60, learning_rate=0.5, min_rows_per_leaf=2, patience=1)
    stopped, empty = fit_models(df, FEATURES, [Fit(F.col("y"), F.col("id") % 2 == 0), Fit(F.col("y"), F.lit(False))], params)
    losses = stopped.held_out_loss
    assert len(losses) < 60 and stopped.best_round == len(losses) - 1 and losses[-1] >= losses[-2]
    assert all(later < earlier for earlier, later in zip(losses, losses[1:-1]))
    assert empty.base == 0 and empty.trees == []


def test_a_fit_takes_no_job_per_round(spark, rows):
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, y double")
    spark.sparkContext.setJobGroup("many-rounds", "a fit with more rounds than jobs")
    model, = fit_models(df, FEATURES, [Fit(F.col("y"), F.col("id") % 5 != 0)], BoostingParams(rounds=30, min_rows_per_leaf=5))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many-rounds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 30 and 0 < len(jobs) < 10
