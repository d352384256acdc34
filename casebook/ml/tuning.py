"""Grid search for the boosted-tree classifier by cross-validated macro F1."""

from __future__ import annotations

import itertools
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.ml.boosting import BoostedParams, fit_boosted
from casebook.operators.evaluation import report_summary

# The tuned settings: rounds, depth, learning rate, row subsample, feature
# subsample and L2 leaf penalty, in the order their combinations are listed.
DEFAULT_GRID = {
    "rounds": [500, 1000],
    "max_depth": [4, 6, 8],
    "learning_rate": [0.05, 0.1],
    "subsample": [0.8, 0.9, 1.0],
    "feature_subsample": [0.7, 0.9],
    "l2_penalty": [0.5, 1.0],
}
GRID_KEYS = list(DEFAULT_GRID)


def combinations(grid: dict[str, list] | None = None, base: BoostedParams | None = None) -> list[BoostedParams]:
    grid = grid or DEFAULT_GRID
    base = base or BoostedParams()
    return [replace(base, **dict(zip(GRID_KEYS, values)))
            for values in itertools.product(*[grid[k] for k in GRID_KEYS])]


def macro_f1(scored: DataFrame) -> float:
    """Macro F1 over the union of true and predicted labels (as in the per-label report)."""
    s = report_summary(scored.select(F.lit(0).alias("g"), F.col("label").cast("double").cast("string").alias("true_label"),
                                     F.col("prediction").cast("string").alias("predicted_label")), ["g"])
    return float(s.first()["macro_f1"])


def grid_search(spark: SparkSession, folds: DataFrame, grid: dict[str, list] | None = None,
                k: int = 3, base: BoostedParams | None = None) -> tuple[DataFrame, BoostedParams]:
    """Score every combination by mean macro F1 over ``k`` folds of ``folds`` (features, label, fold).

    Combinations that differ in their rounds alone share one fit: the first rounds of a longer
    training are those of a shorter one.

    Returns one row per combination (its settings, ``mean_macro_f1``, ``best``)
    and the best settings; ties go to the earlier combination.
    """
    combos = combinations(grid, base)
    classes = int(folds.agg(F.max("label")).first()[0]) + 1
    scores: dict[int, list[float]] = {i: [] for i in range(len(combos))}
    shared: dict[tuple, list[int]] = {}
    for i, p in enumerate(combos):
        shared.setdefault(astuple(replace(p, rounds=0)), []).append(i)
    for same in shared.values():
        longest = max((combos[i] for i in same), key=lambda p: p.rounds)
        for f in range(k):
            model = fit_boosted(folds.where(F.col("fold") != f), None, classes, longest)
            held = folds.where(F.col("fold") == f)
            for i in same:
                chance = model.first_rounds(combos[i].rounds).probabilities("features")
                scores[i].append(macro_f1(held.withColumn("_p", chance).withColumn("prediction", (F.array_position("_p", F.array_max("_p")) - 1).cast("double"))))
    means = [sum(scores[i]) / k for i in range(len(combos))]
    best_i = means.index(max(means))
    rows = [(p.rounds, p.max_depth, p.learning_rate, p.subsample, p.feature_subsample, p.l2_penalty, mean) for p, mean in zip(combos, means)]
    out = [(*r, i == best_i) for i, r in enumerate(rows)]
    schema = ("rounds int, max_depth int, learning_rate double, subsample double, feature_subsample double, "
              "l2_penalty double, mean_macro_f1 double, best boolean")
    return spark.createDataFrame(out, schema), combos[best_i]


__all__ = ["DEFAULT_GRID", "combinations", "grid_search", "macro_f1"]
