"""Gradient-boosted regression trees, many models at once over one shared table.

Every model starts from its mean label. Each round adds a tree fitted to what is
left, at `learning_rate`. Trees grow leaf by leaf: the leaf whose split lowers the
squared error most is split next, until `max_leaves` or no split helps.

Cross-validation fits many models to nearly the same rows. Features are therefore
put into bins once, and each model's rows go to as few tasks as can hold them
(`TASK_ROWS`). A task that has all rows of a model grows all of its trees by itself, so
that a fit is one job, however many rounds and models it has. With more rows, several
tasks share a model: passes over the rows add up sums for its open leaves, and only
these sums leave the tasks. Both ways take the splits that single steps would take.

A pass works on arrays that a task keeps for its rows (bins, labels, what each model
says so far), which is why the loop runs on partitions rather than on columns. Sums
are taken over whole numbers of a small unit, so that they are exact: neither the
order of rows nor their partitioning changes a model. State that tasks share is
checkpointed every few rounds, so a lost executor costs a few rounds at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.session import checkpoint_root

# Labels and errors are counted in this unit.
UNIT = 2.0 ** -20
# Rounds between two checkpoints of the state.
CHECKPOINT_ROUNDS = 20
# Rows in one array.
BLOCK_ROWS = 50_000
# Up to so many rows are summed up for all features at once, which saves calls; more would not stay in the cache.
FEW_ROWS = 4_000
# Rows of a model that one task serves, about: some 50 bytes each. Sums over leaves do not get
# smaller with fewer rows, so that small shares would cost more to add up than they save.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the trees; `patience` rounds without a lower held-out loss end a model."""
    rounds: int = 100
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    patience: int | None = None


@dataclass(frozen=True)
class Fit:
    """One model to train: its label and which rows it learns from; all others are held out."""
    label: Column
    rows: Column


@dataclass
class Tree:
    """Nodes by number, 0 the root; a leaf has feature -1. Values at or below `threshold` go left, missing ones too; the right child follows the left one."""
    feature: list[int]
    threshold: list[float]
    left: list[int]
    value: list[float]
    n_rows: list[int]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The value of each row's leaf; `x` holds features, missing ones as -inf."""
        feature, threshold, left = (np.asarray(v) for v in (self.feature, self.threshold, self.left))
        node = np.zeros(len(x), np.int64)
        while True:
            split = feature[node]
            open_ = np.flatnonzero(split >= 0)
            if not len(open_):
                return np.asarray(self.value)[node]
            at = node[open_]
            node[open_] = left[at] + (x[open_, split[open_]] > threshold[at])


@dataclass
class BoostedTrees:
    """A fitted model, and its losses after each round it was trained for."""
    base: float
    trees: list[Tree]
    train_loss: list[float] = field(default_factory=list)
    held_out_loss: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The round, from 1, with the lowest held-out loss; of equal ones the first."""
        return int(np.argmin(self.held_out_loss)) + 1

    def cut(self, rounds: int) -> BoostedTrees:
        """The model as it was after so many rounds; it keeps the losses of all."""
        return BoostedTrees(self.base, self.trees[:rounds], self.train_loss, self.held_out_loss)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += tree.scores(x)
        return total


def features_array(frame: pd.DataFrame) -> np.ndarray:
    """Feature columns as one array, missing values below all others."""
    x = frame.to_numpy(np.float64, na_value=np.nan)
    return np.where(np.isnan(x), -np.inf, x)


def _bounds(frame: DataFrame, features: list[str], max_bins: int) -> tuple[list[np.ndarray], int]:
    """Per feature, the upper ends of all bins but the last; missing values have the first bin for themselves. Also the number of rows.

    Ends lie midway between two values, so a last digit that is summed up otherwise changes no bin.
    """
    shares = F.lit(np.arange(1, max_bins) / (max_bins - 1))  # one literal for all features keeps the plan small
    *found, rows = frame.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 100 * max_bins) for c in features],
                             F.count(F.lit(1))).first()

    def ends(values: list[float] | None) -> np.ndarray:
        values = np.unique(values or [0.0])
        apart = np.diff(values) > 1e-9 * np.maximum(1.0, np.abs(values[1:]))
        return np.concatenate(([-np.inf], ((values[:-1] + values[1:]) / 2)[apart]))

    return [ends(values) for values in found], rows


@dataclass
class _Block:
    """Some rows of the table as a task keeps them, for some of the models (columns of all but `bins`)."""
    models: list[int]
    bins: np.ndarray  # a line per feature
    left: np.ndarray  # label less what the model says so far, in UNITs
    learns: np.ndarray  # whether the model learns from the row
    labelled: np.ndarray


def _blocks(rows: Iterable, bounds: list[np.ndarray], groups: int) -> Iterator[tuple[int, _Block]]:
    """(group of models, block) for up to BLOCK_ROWS rows of (features, labels, whether each model learns from the row)."""
    rows = iter(rows)
    while part := list(islice(rows, BLOCK_ROWS)):
        x, labels = (np.array([r[k] for r in part], np.float64) for k in (0, 1))
        learns, x = np.array([r[2] for r in part], bool), np.where(np.isnan(x), -np.inf, x)
        bins = np.stack([np.searchsorted(ends, x[:, k]) for k, ends in enumerate(bounds)])
        bins = bins.astype(np.min_scalar_type(max(map(len, bounds))))
        for group in range(groups):
            own = slice(group, None, groups)
            yield group, _Block(list(range(labels.shape[1]))[own], bins, np.rint(np.nan_to_num(labels[:, own]) / UNIT),
                                learns[:, own], ~np.isnan(labels[:, own]))


def _state(table: DataFrame, bounds: list[np.ndarray], groups: int, shares: int) -> RDD:
    """The blocks of a table, dealt out so that each group of models has its rows in `shares` partitions of its own."""
    def dealt(part: int, found: Iterator) -> Iterator[tuple[int, _Block]]:
        for at, (group, block) in enumerate(_blocks(found, bounds, groups)):
            yield (part + at // groups) % shares * groups + group, block

    return table.rdd.mapPartitionsWithIndex(dealt).partitionBy(groups * shares, int).values()


class _Growing:
    """A tree while it grows. Every leaf that was looked at keeps its best split, if it has one."""

    def __init__(self) -> None:
        self.best: dict[int, tuple | None] = {}  # node -> (gain, feature, last bin that goes left), None if no split helps
        self.total: dict[int, tuple[float, int]] = {}  # node -> sum of what is left, rows
        self.children: dict[int, int] = {}  # node -> its left child; the right one has the next number
        self.size = 1

    def splits(self, max_leaves: int) -> list[int]:
        """The nodes that single steps would split, as far as their leaves were looked at."""
        leaves, found = [0], []
        while len(found) < max_leaves - 1 and (known := [k for k in leaves if self.best.get(k)]):
            node = max(known, key=lambda k: (self.best[k][0], -k))
            found.append(node)
            leaves.remove(node)
            if node in self.children:
                leaves += [self.children[node], self.children[node] + 1]
        return found

    def open_next(self, max_leaves: int) -> list[int]:
        """Give the nodes to split children, where they have none, and return these: they are to be looked at."""
        opened = []
        for node in self.splits(max_leaves):
            if node not in self.children:
                self.children[node] = self.size
                opened += [self.size, self.size + 1]
                self.size += 2
        return opened

    def routes(self, nodes: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(feature, last bin that goes left, left child) by node, with `nodes` split and all others leaves."""
        feature, last, left = np.full(self.size, -1), np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        for node in nodes:
            _, feature[node], last[node] = self.best[node]
            left[node] = self.children[node]
        return feature, last, left

    def steps(self, learning_rate: float) -> np.ndarray:
        """What each node adds to a forecast if it is a leaf, in UNITs."""
        return np.array([np.rint(learning_rate * total / max(n, 1)) for total, n in map(self.total.get, range(self.size))])

    def finished(self, nodes: list[int], steps: np.ndarray, bounds: list[np.ndarray]) -> Tree:
        """The tree with `nodes` split."""
        order = [0] + [self.children[node] + side for node in nodes for side in (0, 1)]
        number = {node: at for at, node in enumerate(order)}
        split = {node: self.best[node] for node in nodes}
        return Tree([split[k][1] if k in split else -1 for k in order],
                    [float(bounds[split[k][1]][split[k][2]]) if k in split else 0.0 for k in order],
                    [number[self.children[k]] if k in split else 0 for k in order],
                    [float(steps[k] * UNIT) for k in order], [self.total[k][1] for k in order])


def _node_of(bins: np.ndarray, routes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    feature, last, left = routes
    rows = np.arange(bins.shape[1])
    node = np.zeros(len(rows), np.int64)
    if len(feature) == 1:
        return node
    while True:
        split = feature[node]
        moving = split >= 0
        if not moving.any():
            return node
        node = np.where(moving, left[node] + (bins[split, rows] > last[node]), node)


def _sums(bins: np.ndarray, left: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """What is left of `rows`, and their number, by feature and bin: (2, features, bins)."""
    found, left = np.empty((2, len(bins), width)), left[rows]
    if len(rows) <= FEW_ROWS:
        own = (bins.take(rows, 1) + np.arange(0, found[0].size, width)[:, None]).ravel()
        found[0].flat, found[1].flat = np.bincount(own, np.tile(left, len(bins)), found[0].size), np.bincount(own, minlength=found[0].size)
        return found
    for k, line in enumerate(bins):
        own = line[rows].astype(np.intp)
        found[0, k], found[1, k] = np.bincount(own, left, width), np.bincount(own, minlength=width)
    return found


def _squares(left: np.ndarray, learns: np.ndarray, labelled: np.ndarray) -> np.ndarray:
    """Squared errors and rows of those that a model learns from and of those held out."""
    error, held_out = (left * UNIT) ** 2, labelled & ~learns
    return np.array([error[learns].sum(), learns.sum(), error[held_out].sum(), held_out.sum()])


def _add_losses(model: BoostedTrees, squares: np.ndarray) -> None:
    train, rows, held_out, others = squares
    model.train_loss.append(float(train / rows))
    model.held_out_loss.append(float(held_out / others) if others else float("nan"))


def _best_split(sums: np.ndarray, least_rows: int) -> tuple[tuple | None, tuple[float, int]]:
    """The best (gain, feature, bin) of a leaf from its sums (2, features, bins), and the leaf's own sum and rows."""
    total, n = sums[0, 0].sum(), sums[1, 0].sum()
    if n < 2 * least_rows:
        return None, (float(total), int(n))
    left, rows = sums.cumsum(axis=2)
    fits = (rows >= least_rows) & (n - rows >= least_rows)
    gain = np.where(fits, left ** 2 / np.maximum(rows, 1) + (total - left) ** 2 / np.maximum(n - rows, 1) - total ** 2 / max(n, 1), 0.0)
    at = int(gain.argmax())
    feature, last = divmod(at, gain.shape[1])
    best = (float(gain[feature, last]), feature, last) if gain[feature, last] > 1e-9 * max(1.0, total ** 2) else None
    return best, (float(total), int(n))


def _grown(bins: np.ndarray, left: np.ndarray, learns: np.ndarray, width: int, max_leaves: int, least_rows: int) -> _Growing:
    """A tree for one model from all of its rows."""
    tree, rows = _Growing(), {0: np.flatnonzero(learns)}
    sums = {0: _sums(bins, left, rows[0], width)}
    tree.best[0], tree.total[0] = _best_split(sums[0], least_rows)
    while opened := tree.open_next(max_leaves):
        parent = {child: node for node, child in tree.children.items()}
        for low in opened[::2]:
            node = parent[low]
            own, (_, feature, last) = rows.pop(node), tree.best[node]
            right = bins[feature][own] > last
            rows[low], rows[low + 1] = own[~right], own[right]
            # Sums are whole numbers: those of the larger child are exactly what the smaller one leaves.
            small, large = sorted((low, low + 1), key=lambda k: len(rows[k]))
            sums[small] = _sums(bins, left, rows[small], width)
            sums[large] = sums.pop(node) - sums[small]
            for k in (low, low + 1):
                tree.best[k], tree.total[k] = _best_split(sums[k], least_rows)
    return tree


def _boosted(bins: np.ndarray, left: np.ndarray, learns: np.ndarray, labelled: np.ndarray, bounds: list[np.ndarray], width: int, params: BoostingParams) -> BoostedTrees:
    """A model from all of its rows."""
    mean = np.rint(left[learns].sum() / learns.sum())
    model, left = BoostedTrees(float(mean * UNIT), []), left - mean
    for turn in range(1, params.rounds + 1):
        tree = _grown(bins, left, learns, width, params.max_leaves, params.min_rows_per_leaf)
        nodes, steps = tree.splits(params.max_leaves), tree.steps(params.learning_rate)
        model.trees.append(tree.finished(nodes, steps, bounds))
        left -= steps[_node_of(bins, tree.routes(nodes))]
        _add_losses(model, _squares(left, learns, labelled))
        if params.patience is not None and turn - model.best_round >= params.patience:
            break
    return model


def _fit_apart(state: RDD, bounds: list[np.ndarray], width: int, params: BoostingParams) -> dict[int, BoostedTrees]:
    """The models that have rows to learn from, where one partition has all rows of a model."""
    def fitted(part: Iterator[_Block]) -> Iterator[tuple[int, BoostedTrees]]:
        part = list(part)
        bins = np.concatenate([b.bins for b in part], 1) if part else None
        for k, model in enumerate(part[0].models if part else []):
            left, learns, labelled = (np.concatenate([v[:, k] for v in found])
                                      for found in ([b.left for b in part], [b.learns for b in part], [b.labelled for b in part]))
            if learns.any():
                yield model, _boosted(bins, left, learns, labelled, bounds, width, params)

    return dict(state.mapPartitions(fitted).collect())  # its size depends on the settings alone


def _grow_together(state: RDD, active: list[int], width: int, max_leaves: int, least_rows: int) -> tuple[dict[int, _Growing], dict[int, np.ndarray]]:
    """A tree for each active model, and its squared errors: a pass over the rows for each set of leaves that are open at once."""
    growing, squares = {k: _Growing() for k in active}, {}
    opened = {k: [0] for k in active}
    while opened:
        routes = {k: (growing[k].routes(growing[k].children), leaves) for k, leaves in opened.items()}
        for (k, leaf), found in _look(state, routes, width, least_rows):
            if leaf < 0:
                squares[k] = found
            else:
                growing[k].best[leaf], growing[k].total[leaf] = found
        opened = {k: leaves for k in opened if (leaves := growing[k].open_next(max_leaves))}
    return growing, squares


def _look(state: RDD, opened: dict[int, tuple], width: int, least_rows: int) -> list[tuple]:
    """((model, leaf), (best split, (sum, rows))) for the leaves in `opened`: model -> (routes, leaves).

    With the root also ((model, -1), squared errors and rows).
    """
    def sums(part: Iterator[_Block]) -> Iterator[tuple]:
        part = list(part)
        for model in {model for block in part for model in block.models if model in opened}:
            routes, leaves = opened[model]
            found = dict.fromkeys(leaves, 0)
            for block in part:
                k = block.models.index(model)
                node = np.where(block.learns[:, k], _node_of(block.bins, routes), -1)
                for leaf in leaves:
                    found[leaf] += _sums(block.bins, block.left[:, k], np.flatnonzero(node == leaf), width)
            yield from (((model, leaf), found[leaf]) for leaf in leaves)
            if 0 in leaves:
                own = [(b, b.models.index(model)) for b in part]
                yield (model, -1), sum(_squares(b.left[:, k], b.learns[:, k], b.labelled[:, k]) for b, k in own)

    return (state.mapPartitions(sums).reduceByKey(np.add)
            .map(lambda f: (f[0], f[1] if f[0][1] < 0 else _best_split(f[1], least_rows))).collect())


def fit_models(frame: DataFrame, features: list[str], fits: list[Fit], params: BoostingParams = BoostingParams()) -> list[BoostedTrees]:
    """Fit all of `fits` to the rows of `frame`, with the same features and settings.

    Rows without a label are left out. A model's held-out loss is taken over the labelled
    rows that it does not learn from. A model without rows to learn from forecasts 0.
    """
    checkpoint_root(frame.sparkSession)  # registers the folder for checkpoints
    (bounds, rows), count = _bounds(frame, features, params.max_bins), len(fits)
    width = max(map(len, bounds)) + 1
    learns = [F.coalesce(fit.rows & fit.label.isNotNull(), F.lit(False)) for fit in fits]
    table = frame.select(F.array(*[F.col(c).cast("double") for c in features]),
                         F.array(*[fit.label.cast("double") for fit in fits]), F.array(*learns))
    groups = min(count, max(1, frame.sparkSession.sparkContext.defaultParallelism))
    shares = max(1, -(-rows // TASK_ROWS))
    state = _state(table, bounds, groups, shares)
    if shares == 1:
        fitted = _fit_apart(state, bounds, width, params)
        return [fitted.get(k) or BoostedTrees(0.0, []) for k in range(count)]
    return _fit_together(state.persist(StorageLevel.MEMORY_AND_DISK), count, bounds, width, params)


def _fit_together(state: RDD, count: int, bounds: list[np.ndarray], width: int, params: BoostingParams) -> list[BoostedTrees]:
    """All models, where several partitions share a model's rows: every round is a few passes over them."""
    models = [BoostedTrees(0.0, []) for _ in range(count)]
    growing, _ = _grow_together(state, list(range(count)), width, 1, params.min_rows_per_leaf)
    active = [k for k in sorted(growing) if growing[k].total.get(0, (0, 0))[1]]
    for turn in range(params.rounds + 1):
        added = {}
        for k in active:
            if turn == 0:  # the mean label: a tree of one leaf that is added in full
                nodes, steps = [], growing[k].steps(1.0)
                models[k].base = float(steps[0] * UNIT)
            else:
                nodes, steps = growing[k].splits(params.max_leaves), growing[k].steps(params.learning_rate)
                models[k].trees.append(growing[k].finished(nodes, steps, bounds))
            added[k] = (growing[k].routes(nodes), steps)
        before, state = state, _after(state, added, turn % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1)
        growing, squares = _grow_together(state, active, width, params.max_leaves if turn < params.rounds else 1, params.min_rows_per_leaf)
        before.unpersist()
        if turn:
            for k in active:
                _add_losses(models[k], squares[k])
        if params.patience is not None and turn:
            active = [k for k in active if turn - models[k].best_round < params.patience]
        if not active:
            break
    state.unpersist()
    return models


def _after(state: RDD, added: dict[int, tuple], checkpoint: bool) -> RDD:
    """The state once each model in `added` says more: model -> (routes, what each leaf adds)."""
    def less(b: _Block) -> _Block:
        left = b.left.copy()
        for k, model in enumerate(b.models):
            if model in added:
                routes, steps = added[model]
                left[:, k] -= steps[_node_of(b.bins, routes)]
        return _Block(b.models, b.bins, left, b.learns, b.labelled)

    state = state.map(less).persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        state.checkpoint()
    return state
