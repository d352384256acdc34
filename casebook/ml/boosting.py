"""Gradient-boosted trees for several classes, grown from histograms that are summed over the cluster.

A round adds one tree for each class. All of its trees grow together, level by level: every task
adds up the gradients of its rows by node and feature bin, the sums of a node meet in one task, and
that task picks the node's split. Only splits reach the driver, so rows can be as many as the
cluster holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class BoostedParams:
    """Settings of the boosted classifier.

    ``patience`` rounds without a better validation loss end the training. A child needs
    ``least_weight`` of second derivatives; ``l2_penalty`` shrinks the values of leaves.
    """

    rounds: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.9
    feature_subsample: float = 0.9
    l2_penalty: float = 1.0
    seed: int = 42
    patience: int = 10
    least_weight: float = 1.0
    bins: int = 32


#: Rows that a task works on, and rows of the sample that the bounds of the bins are taken from.
TASK_ROWS, SAMPLE_ROWS = 10_000, 20_000
#: Rounds after which each row's scores are stored, so that later rounds need not apply their trees again.
STORE_EVERY = 10
PARTS = ["counts", "keys", "labels", "scores"]
BLOCKS = "block long, held boolean, size long, " + ", ".join(f"{name} binary" for name in PARTS)


@dataclass
class Trees:
    """Trees as arrays of (round, class, node); the children of node i are 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf. A row goes left when its value is at most ``bound``.
    """

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.feature)

    def __getitem__(self, rounds: slice) -> Trees:
        return Trees(self.feature[rounds], self.bound[rounds], self.value[rounds])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The sum of the leaves that each row of ``x`` falls into, by class."""
        _, classes, nodes = self.feature.shape
        out = np.zeros((len(x), classes))
        rows = np.arange(len(x))[:, None]
        first = np.arange(classes) * nodes
        for feature, bound, value in zip(*(a.reshape(len(a), classes * nodes) for a in (self.feature, self.bound, self.value))):
            at = np.zeros((len(x), classes), np.int64)
            while True:
                f = feature[first + at]
                if (f < 0).all():
                    break
                right = x[rows, np.maximum(f, 0)] > bound[first + at]
                at = np.where(f < 0, at, 2 * at + 1 + right)
            out += value[first + at]
        return out


@dataclass
class BoostedModel:
    """Fitted trees and the validation loss after each round that was tried."""

    trees: Trees
    losses: list[float] = field(default_factory=list)

    def first_rounds(self, n: int) -> BoostedModel:
        return BoostedModel(self.trees[:n], self.losses[:n])

    def probabilities(self, features: Column | str) -> Column:
        """Class probabilities of a vector column; they sum to 1."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self.trees)

        def run(rows: pd.Series) -> pd.Series:
            return pd.Series(list(softmax(shared.value.scores(np.stack(rows.to_numpy())))) if len(rows) else [])

        return F.pandas_udf(run, "array<double>")(vector_to_array(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row for each tree, and the losses, to a new folder."""
        trees = [(r, k, *(a[r, k].tolist() for a in (self.trees.feature, self.trees.bound, self.trees.value))) for r in range(len(self.trees)) for k in range(self.trees.feature.shape[1])]
        spark.createDataFrame(trees, "round int, class int, feature array<int>, bound array<double>, value array<double>").write.parquet(f"{folder}/trees")
        spark.createDataFrame(list(enumerate(self.losses)), "round int, loss double").write.parquet(f"{folder}/losses")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> BoostedModel:
        rows = spark.read.parquet(f"{folder}/trees").orderBy("round", "class").collect()  # rounds x classes
        classes = 1 + max(r["class"] for r in rows)
        arrays = [np.array([r[name] for r in rows], kind).reshape(-1, classes, len(rows[0].feature)) for name, kind in (("feature", np.int32), ("bound", float), ("value", float))]
        return BoostedModel(Trees(*arrays), [r.loss for r in spark.read.parquet(f"{folder}/losses").orderBy("round").collect()])


def softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


@dataclass
class Bins:
    """Bounds between the bins of each feature, and where its bins lie in a histogram of all features."""

    bounds: list[np.ndarray]

    def __post_init__(self):
        self.first = np.cumsum([0, *(len(b) + 1 for b in self.bounds)])
        self.usual = np.array([np.searchsorted(b, 0.0) for b in self.bounds], np.uint8)
        self.feature = np.repeat(np.arange(len(self.bounds)), np.diff(self.first))
        self.kind = np.min_scalar_type(self.first[-1])

    @classmethod
    def fit(cls, sample: np.ndarray, most: int) -> Bins:
        """Bounds halfway between neighbouring values, or between quantiles of the distinct ones."""
        bounds = []
        for column in sample.T:
            values = np.unique(column)
            if len(values) > most:
                values = np.unique(np.quantile(values, np.linspace(0, 1, most)))
            bounds.append((values[1:] + values[:-1]) / 2)
        return cls(bounds)

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, c) for b, c in zip(self.bounds, x.T)], axis=1).astype(np.uint8)


def blocked(bins: Bins, classes: int):
    """(held, label, features) to blocks of rows, each kept as the bins of its values that aren't in the bin of 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, label = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for side in (False, True):
                some = np.flatnonzero(held == side)
                if len(some):
                    b = bins.of(x[some])
                    rows, columns = np.nonzero(b != bins.usual)
                    keys = bins.first[columns] + b[rows, columns]
                    parts = [np.bincount(rows, minlength=len(some)).astype(np.int32), keys.astype(bins.kind), label[some].astype(np.int32), np.zeros((len(some), classes))]
                    name = int(np.abs(np.array([x[some].sum() * 1e3, label[some].sum()])).sum()) & 0x7FFFFFFF  # the same in each run
                    yield pa.RecordBatch.from_pylist([{"block": name, "held": side, "size": len(some), **dict(zip(PARTS, (p.tobytes() for p in parts)))}])

    return run


def opened(row: dict, bins: Bins) -> tuple[np.ndarray, ...]:
    """Bin of each row and feature, row and key of each bin that was kept, labels and scores."""
    counts, keys, labels, scores = (np.frombuffer(row[name], kind) for name, kind in zip(PARTS, (np.int32, bins.kind, np.int32, float)))
    n = row["size"]
    rows, feature = np.repeat(np.arange(n), counts), bins.feature[keys]
    x = np.tile(bins.usual, (n, 1))
    x[rows, feature] = keys - bins.first[feature]
    return x, rows, keys, labels, scores.reshape(n, -1)


def rescored(trees: Trees, bins: Bins):
    """Add the values of new trees to the stored scores of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                x, *_, scores = opened(row, bins)
                row["scores"] = (scores + trees.scores(x)).tobytes()
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return run


SUMS = "node int, sums binary"
SPLITS = "node int, feature int, bin int, gain double, left_g double, left_h double, right_g double, right_h double"
LOSS = -1  #: stands for a node in the row that carries the validation loss


def summed(trees: Trees, growing: Trees, active: np.ndarray, bins: Bins, p: BoostedParams, number: int):
    """Sums of first and second derivatives of a task's rows by active node and bin.

    ``active`` are the nodes to split, as class * nodes + node; the last entry of a histogram is
    the node's own sum. At the start of a round the loss of the held rows is summed as well.
    """
    classes, nodes = growing.feature.shape[1:]
    total = int(bins.first[-1])
    slot = np.full(classes * nodes, -1)
    slot[active] = np.arange(len(active))
    start = (growing.feature < 0).all()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, loss = np.zeros((2, len(active), total + 1)), np.zeros(2)
        for batch in batches:
            for row in batch.to_pylist():
                if row["held"] and not start:
                    continue
                x, rows, keys, labels, scores = opened(row, bins)
                chance = softmax(scores + trees.scores(x))
                if row["held"]:
                    known = labels >= 0
                    loss += -np.log(np.maximum(chance[known, labels[known]], 1e-15)).sum(), known.sum()
                    continue
                drawn = np.random.default_rng((p.seed, number, row["block"])).random(len(labels)) < p.subsample
                for k in np.unique(active // nodes):
                    own = slice(*np.searchsorted(active, [k * nodes, (k + 1) * nodes]))
                    at = slot[k * nodes + place(growing, k, x)] - own.start
                    inside = drawn & (at >= 0)
                    g = chance[:, k] - (labels == k)
                    h = chance[:, k] * (1 - chance[:, k])
                    entry = np.flatnonzero(inside[rows])
                    of = rows[entry]
                    where = at[of] * (total + 1) + keys[entry]
                    for side, values in enumerate((g, h)):
                        part = sums[side, own]
                        part += np.bincount(where, values[of], part.size).reshape(part.shape)
                        part[:, total] += np.bincount(at[inside], values[inside], len(part))
        out = [{"node": int(node), "sums": sums[:, i].astype(np.float32).tobytes()} for i, node in enumerate(active)]
        if start:
            out.append({"node": LOSS, "sums": loss.tobytes()})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("node", pa.int32()), ("sums", pa.binary())]))

    return run


def place(trees: Trees, k: int, x: np.ndarray) -> np.ndarray:
    """The node of a growing tree that each row has reached."""
    feature, bound = trees.feature[0, k], trees.bound[0, k]
    at = np.zeros(len(x), np.int64)
    while True:
        f = feature[at]
        inner = f >= 0
        if not inner.any():
            return at
        at = np.where(inner, 2 * at + 1 + (x[np.arange(len(x)), np.maximum(f, 0)] > bound[at]), at)


def chosen(bins: Bins, allowed: np.ndarray, nodes: int, p: BoostedParams):
    """Add up the histograms of each node and find its best split; gain 0 means that it has none."""
    inside = np.ones(bins.first[-1], bool)
    inside[bins.first[1:] - 1] = False  # after the last bin of a feature nothing is left to split off

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums = np.frombuffer(row["sums"], float if row["node"] == LOSS else np.float32).astype(float)
                found[row["node"]] = found[row["node"]] + sums if row["node"] in found else sums
        out = []
        for node, sums in found.items():
            if node == LOSS:
                out.append((node, 0, 0, sums[0] / max(sums[1], 1), 0.0, 0.0, 0.0, 0.0))
                continue
            sums = sums.reshape(2, -1)
            own, left = sums[:, -1:], sums[:, :-1].copy()
            left[:, bins.first[:-1] + bins.usual] += own - np.add.reduceat(left, bins.first[:-1], axis=1)
            left = np.cumsum(left, axis=1)
            left -= np.concatenate([np.zeros((2, 1)), left], axis=1)[:, bins.first[:-1]][:, bins.feature]
            right = own - left
            worth = lambda s: s[0] ** 2 / (s[1] + p.l2_penalty)
            gain = worth(left) + worth(right) - worth(own)
            gain[~inside | ~allowed[node // nodes][bins.feature] | (np.minimum(left[1], right[1]) < p.least_weight)] = 0
            at = int(gain.argmax())
            f = int(bins.feature[at])
            out.append((node, f, at - int(bins.first[f]), max(float(gain[at]), 0.0), *left[:, at].tolist(), *right[:, at].tolist()))
        if out:
            names = [c.split()[0] for c in SPLITS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i < 3 else pa.float64()) for i, c in enumerate(zip(*out))], names=names)

    return run


def fit_boosted(train: DataFrame, validation: DataFrame | None, classes: int, params: BoostedParams | None = None) -> BoostedModel:
    """Fit on (features, label) rows; stop by the loss of the validation rows and keep the best round.

    Without validation rows all rounds are kept. Empty tables are an error, as is a label outside
    of 0 to ``classes`` - 1 in ``train``; such validation rows don't count.
    """
    p = params or BoostedParams()
    spark = train.sparkSession
    columns = lambda df, held: df.select(F.lit(held).alias("held"), F.col("label").cast("int").alias("label"), vector_to_array("features").alias("features"))
    rows = columns(train, False)
    n = rows.count()
    if not n:
        raise ValueError("empty training data")
    if validation is not None and validation.isEmpty():
        raise ValueError("empty validation data")
    if rows.where(~F.col("label").between(0, classes - 1)).take(1):
        raise ValueError("training labels must lie between 0 and the number of classes")
    sample = (rows if n <= SAMPLE_ROWS else rows.sample(SAMPLE_ROWS / n, seed=p.seed)).select("features").toPandas()
    bins = Bins.fit(np.stack(sample["features"].to_numpy()), p.bins)
    if validation is not None:
        rows = rows.union(columns(validation, True))
    tasks = -(-n // TASK_ROWS)
    blocks = rows.repartition(tasks).mapInArrow(blocked(bins, classes), BLOCKS).checkpoint().persist()

    nodes = 2 ** (p.max_depth + 1) - 1
    empty = lambda: Trees(np.full((1, classes, nodes), -1, np.int32), np.zeros((1, classes, nodes)), np.zeros((1, classes, nodes)))
    join = lambda trees: Trees(*(np.concatenate([getattr(t, name) for t in trees]) for name in ("feature", "bound", "value"))) if trees else empty()
    grown: list[Trees] = []
    stored, losses = 0, []

    def splits(growing: Trees, active: np.ndarray, allowed: np.ndarray) -> list:
        add, choose = summed(join(grown[stored:]), growing, active, bins, p, len(grown)), chosen(bins, allowed, nodes, p)
        if tasks == 1:  # the sums of the only task are whole
            return blocks.mapInArrow(lambda batches: choose(add(batches)), SPLITS).collect()
        return blocks.mapInArrow(add, SUMS).repartition("node").mapInArrow(choose, SPLITS).collect()

    while len(grown) <= p.rounds:
        rng = np.random.default_rng((p.seed, len(grown)))
        width = len(bins.bounds)
        allowed = np.stack([rng.permutation(width) < max(1, round(p.feature_subsample * width)) for _ in range(classes)])
        growing, active = empty(), np.arange(classes) * nodes
        for level in range(p.max_depth):
            found = splits(growing, active, allowed)
            if level == 0 and grown:
                losses.append(next(s.gain for s in found if s.node == LOSS))
                since = len(losses) - 1 - int(np.argmin(losses))
                if len(grown) == p.rounds or validation is not None and since >= p.patience:
                    best = len(grown) if validation is None else int(np.argmin(losses)) + 1
                    trees = join(grown[:best])
                    at = [(f, b) for f, b in zip(trees.feature.ravel().tolist(), trees.bound.ravel().astype(int).tolist())]
                    trees.bound = np.array([bins.bounds[f][b] if f >= 0 else 0.0 for f, b in at]).reshape(trees.feature.shape)
                    return BoostedModel(trees, losses if validation is not None else [])
            active = []
            for s in found:
                k, node = divmod(s.node, nodes)
                if s.node == LOSS:
                    continue
                if not s.gain > 1e-9:
                    if level == 0:
                        growing.value[0, k, 0] = -p.learning_rate * (s.left_g + s.right_g) / (s.left_h + s.right_h + p.l2_penalty)
                    continue
                growing.feature[0, k, node], growing.bound[0, k, node] = s.feature, s.bin
                for child, g, h in ((2 * node + 1, s.left_g, s.left_h), (2 * node + 2, s.right_g, s.right_h)):
                    growing.value[0, k, child] = -p.learning_rate * g / (h + p.l2_penalty)
                    if h >= 2 * p.least_weight:
                        active.append(k * nodes + child)
            active = np.array(sorted(active), np.int64)
            if not len(active):
                break
        grown.append(growing)
        if len(grown) - stored >= STORE_EVERY:
            before, blocks = blocks, blocks.mapInArrow(rescored(join(grown[stored:]), bins), BLOCKS).checkpoint().persist()
            before.unpersist()
            stored = len(grown)
    raise AssertionError("unreachable")
