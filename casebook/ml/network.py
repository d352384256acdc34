"""A classifier with one hidden layer, trained on small batches whose gradients are summed over the cluster.

Training rows lie in a random order in blocks of an eighth of a batch. Each epoch deals the blocks
out anew; a step reads only the blocks of its batch, so its cost doesn't grow with the table, and
at most a few gradients of the size of the network reach the driver, which moves the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.ml.boosting import softmax


@dataclass
class NetworkParams:
    """Settings of the network; ``patience`` epochs in a row without a better validation loss end the training."""

    hidden: int = 128
    epochs: int = 1
    batch_size: int = 1024
    learning_rate: float = 1e-5
    dropout: float = 0.1
    seed: int = 42
    patience: int = 5
    min_delta: float = 1e-6


#: Rows that a task of the preparation works on, and blocks that make up a batch.
TASK_ROWS, BATCH_BLOCKS = 10_000, 8
BLOCKS = "size int, labels binary, features binary"
NAMES = ["centre", "scale", "into", "into_bias", "out", "out_bias"]


@dataclass
class Network:
    """Features are centred and scaled, then pass a layer of rectified units and a linear one."""

    centre: np.ndarray
    scale: np.ndarray
    into: np.ndarray
    into_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, centre: np.ndarray, spread: np.ndarray, classes: int, p: NetworkParams) -> Network:
        """Random weights within 1 / sqrt(inputs) of 0; features that never vary are left out."""
        rng = np.random.default_rng(p.seed)
        drawn = lambda inputs, *shape: rng.uniform(-1, 1, shape) / np.sqrt(inputs)
        width = len(centre)
        scale = np.divide(1.0, spread, out=np.zeros(width), where=spread > 0)
        return cls(centre, scale, drawn(width, width, p.hidden), drawn(width, p.hidden), drawn(p.hidden, p.hidden, classes), drawn(p.hidden, classes))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.into, self.into_bias, self.out, self.out_bias]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) * self.scale

    def scores(self, x: np.ndarray) -> np.ndarray:
        """One raw output for each row and class."""
        return np.maximum(self.scaled(x) @ self.into + self.into_bias, 0) @ self.out + self.out_bias

    def gradient(self, x: np.ndarray, labels: np.ndarray, kept: np.ndarray) -> list[np.ndarray]:
        """Derivatives of the summed cross-entropy by each of ``weights``.

        ``kept`` is the factor of each row's hidden units: 0 for those that are dropped.
        """
        x = self.scaled(x)
        hidden = np.maximum(x @ self.into + self.into_bias, 0) * kept
        error = softmax(hidden @ self.out + self.out_bias)
        error[np.arange(len(x)), labels] -= 1
        back = error @ self.out.T * kept * (hidden > 0)
        return [x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)]

    def logits(self, features: Column | str) -> Column:
        """The raw outputs for a vector column."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        def run(rows: pd.Series) -> pd.Series:
            return pd.Series(list(shared.value.scores(np.stack(rows.to_numpy()))) if len(rows) else [])

        return F.pandas_udf(run, "array<double>")(vector_to_array(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row for each array of the network to a new folder."""
        rows = [(name, list(a.shape), a.ravel().tolist()) for name, a in ((n, getattr(self, n)) for n in NAMES)]
        spark.createDataFrame(rows, "name string, shape array<int>, numbers array<double>").write.parquet(folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Network:
        return Network(**{r.name: np.array(r.numbers).reshape(r.shape) for r in spark.read.parquet(folder).collect()})


def blocked(size: int):
    """(label, features) to blocks of at most ``size`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int32)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(labels), -1)
            some = [slice(i, i + size) for i in range(0, len(labels), size)]
            yield pa.RecordBatch.from_arrays([
                pa.array([len(labels[s]) for s in some], pa.int32()),
                pa.array([labels[s].tobytes() for s in some], pa.binary()),
                pa.array([x[s].tobytes() for s in some], pa.binary()),
            ], names=["size", "labels", "features"])

    return run


def summed(network: Network, p: NetworkParams, step: int):
    """The gradient of a task's blocks; the units that are dropped depend on the step and the block alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block, size, labels, features in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.frombuffer(features).reshape(size, -1)
                drawn = np.random.default_rng((p.seed, step, block)).random((size, p.hidden))
                found = network.gradient(x, np.frombuffer(labels, np.int32), (drawn >= p.dropout) / (1 - p.dropout))
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in total], names=NAMES[2:])

    return run


class Training:
    """A network and the rows that it learns from; each call of ``epoch`` passes over all rows once.

    ``train`` has a vector ``features`` and a ``label`` from 0 to ``classes`` - 1; anything else, and
    an empty table, is an error. The driver keeps one number for each block.
    """

    def __init__(self, train: DataFrame, classes: int, params: NetworkParams):
        self.params = p = params
        if train.isEmpty():
            raise ValueError("empty training data")
        found = train.select(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label").between(0, classes - 1)).alias("known"),
            Summarizer.metrics("mean", "std").summary(F.col("features")).alias("usual")).first()
        if found.known < found.rows:
            raise ValueError("training labels must lie between 0 and the number of classes")
        self.network = Network.start(found.usual.mean.toArray(), found.usual.std.toArray(), classes, p)
        rows = train.select(F.col("label").cast("int").alias("label"), vector_to_array("features").alias("features"))
        mixed = rows.repartition(-(-found.rows // TASK_ROWS)).sortWithinPartitions(F.xxhash64("features", "label"))
        stored = mixed.mapInArrow(blocked(max(1, p.batch_size // BATCH_BLOCKS)), BLOCKS).checkpoint()
        self.blocks = stored.select(F.monotonically_increasing_id().alias("block"), "*").persist()
        self.sizes = {r.block: r["size"] for r in self.blocks.select("block", "size").collect()}
        self.steps = self.epochs = 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.network.weights]

    def epoch(self) -> Network:
        order = np.random.default_rng((self.params.seed, self.epochs)).permutation(sorted(self.sizes)).tolist()
        for i in range(0, len(order), BATCH_BLOCKS):
            self.step(order[i: i + BATCH_BLOCKS])
        self.epochs += 1
        return self.network

    def step(self, blocks: list[int]) -> None:
        """Move the weights by the mean gradient of some blocks, with Adam's running moments."""
        own = self.blocks.where(F.col("block").isin(blocks))
        parts = own.mapInArrow(summed(self.network, self.params, self.steps), ", ".join(f"{n} binary" for n in NAMES[2:])).collect()
        rows = sum(self.sizes[b] for b in blocks)
        self.steps += 1
        moved = []
        for k, (weight, (first, second)) in enumerate(zip(self.network.weights, self.moments)):
            gradient = sum(np.frombuffer(part[k]) for part in parts).reshape(weight.shape) / rows
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            size = np.sqrt(second / (1 - 0.999 ** self.steps)) + 1e-8
            moved.append(weight - self.params.learning_rate * first / (1 - 0.9 ** self.steps) / size)
        self.network = Network(self.network.centre, self.network.scale, *moved)

    def close(self) -> None:
        self.blocks.unpersist()
