"""Multiclass classifiers: what boosted trees and the network predict, and when the network's training stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.ml.boosting import BoostedModel
from casebook.ml.network import Network, NetworkParams, Training


def boosted_probabilities(model: BoostedModel | None, df: DataFrame, classes: list[str]) -> DataFrame:
    """Adds ``probabilities`` (one per class, summing to 1), ``prediction`` and ``predicted_label``.

    Ties in the largest probability go to the lower class index.
    """
    if model is None:
        raise ValueError("the boosted model is not trained")
    scored = df.withColumn("probabilities", model.probabilities("features"))
    best = F.array_position("probabilities", F.array_max("probabilities")) - 1
    return scored.withColumn("prediction", best.cast("double")).withColumn("predicted_label", label_of(best, classes))


def label_of(index: Column, classes: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in classes]), index.cast("int") + 1)


def network_outputs(model: Network | None, df: DataFrame, classes: list[str]) -> DataFrame:
    """Adds ``logits`` (raw class scores), ``probabilities``, ``prediction`` and ``predicted_label``.

    Ties in the largest score go to the lower class index.
    """
    if model is None:
        raise ValueError("the network is not trained")
    scored = df.withColumn("logits", model.logits("features"))
    powers = F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    best = F.array_position("logits", F.array_max("logits")) - 1
    return (scored.withColumn("probabilities", F.transform(powers, lambda x: x / total))
            .withColumn("prediction", best.cast("double"))
            .withColumn("predicted_label", label_of(best, classes)))


def cross_entropy(df: DataFrame, eps: float = 1e-15) -> DataFrame:
    """One row: row-weighted mean cross-entropy and accuracy (``probabilities``, ``label``, ``prediction``)."""
    p = F.element_at(F.col("probabilities"), F.col("label").cast("int") + 1)
    p = F.when(F.col("label") >= 0, p).otherwise(F.lit(0.0))
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return df.agg(F.avg(-F.log(clipped)).alias("loss"),
                  F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def early_stopping(train: DataFrame, validation: DataFrame, classes: list[str],
                   p: NetworkParams | None = None) -> tuple[Network, list[dict]]:
    """Train epoch by epoch; keep the weights of the best validation loss.

    An epoch improves when its loss is below the best so far by more than
    ``min_delta``; training stops after ``patience`` epochs in a row without
    improvement, or after ``epochs``.
    """
    p = p or NetworkParams()
    if validation.isEmpty():
        raise ValueError("empty validation data")
    training = Training(train, len(classes), p)
    best_loss, best_model, misses, rows = None, None, 0, []
    for epoch in range(1, p.epochs + 1):
        model = training.epoch()
        m = cross_entropy(network_outputs(model, validation, classes)).first()
        improved = best_loss is None or m["loss"] < best_loss - p.min_delta
        rows.append({"epoch": epoch, "val_loss": float(m["loss"]), "val_accuracy": float(m["accuracy"]),
                     "improved": bool(improved), "kept": False})
        if improved:
            best_loss, best_model, misses = m["loss"], model, 0
        else:
            misses += 1
            if misses >= p.patience:
                break
    training.close()
    kept = max(r["epoch"] for r in rows if r["improved"])
    for r in rows:
        r["kept"] = r["epoch"] == kept
    return best_model, rows
