"""Quality of whole texts by a regularised quadratic discriminant over their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.shared import few_texts_at_once, read_corpus
from casebook.llm.statistics import NAMES, measure
from casebook.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most, drawn by a hash of their id.
MOST_LABELLED = 50_000
KEEP_FROM = 0.3


@dataclass
class Discriminant:
    """Two normal densities; the Cholesky factor of each class covariance is computed once."""

    middle: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    priors: list[float]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.05) -> Discriminant:
        """``shrinkage`` moves each class covariance towards the unit matrix of standardised statistics."""
        middle, scale = x.mean(0), x.std(0) + 1e-9
        z = (x - middle) / scale
        means, factors, priors = [], [], []
        for k in (0, 1):
            own = z[y == k]
            spread = np.cov(own.T) if len(own) > 1 else np.eye(z.shape[1])
            means.append(own.mean(0) if len(own) else np.zeros(z.shape[1]))
            factors.append(np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * np.eye(z.shape[1])))
            priors.append((len(own) + 1) / (len(z) + 2))
        return cls(middle, scale, means, factors, priors)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1, from the difference of the log densities."""
        z, logs = (x - self.middle) / self.scale, []
        for mean, factor, prior in zip(self.means, self.factors, self.priors):
            away = np.linalg.solve(factor, (z - mean).T)
            logs.append(np.log(prior) - np.log(np.diag(factor)).sum() - (away**2).sum(0) / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def statistics(column: pa.Array) -> np.ndarray:
    """Statistics of whole texts, one row each."""
    return np.concatenate([measure(some, at) for _, _, some, at in ta.pieces(*ta.flat(column))] or [np.zeros((0, len(NAMES)))])


def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) to (label, statistics)."""
    for batch in batches:
        x = statistics(batch.column(1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, len(NAMES), dtype=np.int32)), pa.array(x.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["label", "statistics"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Learn from labelled documents; ``labels`` has doc_id and label. None without usable ones."""
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    sample = few_texts_at_once(documents).select("doc_id", "text").join(known, "doc_id").select("label", "text").mapInArrow(sampled, "label int, statistics array<double>").toArrow()
    if not sample.num_rows:
        return None
    x = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in sample["statistics"].chunks]).reshape(-1, len(NAMES))
    y = sample["label"].to_numpy()
    order = np.lexsort((*x.T, y))  # the same sums whatever order the rows come in
    return Discriminant.fit(x[order], y[order])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each whole text is good: doc_id and score, one row for each row.

    ``labels`` has doc_id and label (1 good, 0 bad); null labels are left out, and at most
    ``MOST_LABELLED`` rows are used. A null text counts as empty. With no usable labels every
    score is 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = fit_quality(texts, labels)
    if model is None:
        return texts.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(statistics(batch.column(1))))], names=["doc_id", "score"])

    return texts.mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame, least: float = KEEP_FROM) -> DataFrame:
    """The documents whose score is ``least`` or more, unchanged; all of them without usable labels."""
    model = fit_quality(documents, labels)
    if model is None:
        return documents
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(statistics(batch.column(at))) >= least))

    return documents.mapInArrow(run, documents.schema)


def fold(of: int) -> Column:
    """A document's fold, which its id alone decides."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the rest tests the scores."""
    labels = read_table(spark, tables, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_corpus(spark, tables), labels)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
