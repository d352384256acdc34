"""Classification reports: per-label scores, summaries and validation loss.

Rows are first reduced to a confusion table (one row per group, true label
and predicted label) with map-side combining; everything after that works on
that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def report_per_label(df: DataFrame, groups: list[str], true_col: str = "true_label",
                     pred_col: str = "predicted_label") -> DataFrame:
    """Precision, recall, F1 and support per group and label.

    Labels are the union of true and predicted values of the group, compared
    exactly; any 0/0 is 0.
    """
    confusion = df.groupBy(*groups, F.col(true_col).alias("t"), F.col(pred_col).alias("p")).agg(
        F.count(F.lit(1)).alias("c"))
    by_true = confusion.groupBy(*groups, F.col("t").alias("label")).agg(
        F.sum("c").alias("support"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0)).alias("tp"))
    by_pred = confusion.groupBy(*groups, F.col("p").alias("label")).agg(F.sum("c").alias("predicted"))
    joined = by_true.join(by_pred, [*groups, "label"], "full_outer")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    support = F.coalesce(F.col("support"), F.lit(0))
    predicted = F.coalesce(F.col("predicted"), F.lit(0))
    precision = _ratio(tp, predicted)
    recall = _ratio(tp, support)
    out = joined.select(*groups, "label", precision.alias("precision"), recall.alias("recall"),
                        support.cast("bigint").alias("support"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select(*groups, "label", "precision", "recall", f1.alias("f1"), "support")


def report_summary(df: DataFrame, groups: list[str], true_col: str = "true_label",
                   pred_col: str = "predicted_label") -> DataFrame:
    """Rows, accuracy, and macro and support-weighted precision, recall and F1 per group."""
    per = report_per_label(df, groups, true_col, pred_col)
    totals = df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col(true_col) == F.col(pred_col)).cast("double")).alias("accuracy"))
    w = F.col("support").cast("double")
    agg = per.groupBy(*groups).agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("precision") * w), F.sum(w)).alias("weighted_precision"),
        _ratio(F.sum(F.col("recall") * w), F.sum(w)).alias("weighted_recall"),
        _ratio(F.sum(F.col("f1") * w), F.sum(w)).alias("weighted_f1"),
    )
    return totals.join(agg, groups).select(
        *groups, "rows", "accuracy", "macro_precision", "macro_recall", "macro_f1",
        "weighted_precision", "weighted_recall", "weighted_f1")


def validation_loss(df: DataFrame, groups: list[str], classes: list[str], true_col: str = "true_label",
                    pred_col: str = "predicted_label", prob_col: str = "class_probabilities",
                    eps: float = 1e-15) -> DataFrame:
    """Rows, mean cross-entropy and accuracy per group.

    The probability of the true class is read at its position in ``classes``
    and clipped to ``[eps, 1 - eps]``; a true label outside ``classes`` is an error.
    """
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(true_col))
    p = F.when(pos > 0, F.element_at(F.col(prob_col), pos.cast("int"))).otherwise(
        F.raise_error(F.concat(F.lit("true label not among the classes: "),
                               F.coalesce(F.col(true_col), F.lit("null")))).cast("double"))
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(-F.log(clipped)).alias("loss"),
        F.avg((F.col(true_col) == F.col(pred_col)).cast("double")).alias("accuracy"),
    )
