"""How far the newest raw batch has drifted from the request history, feature by feature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.contract import DOUBLE_FIELDS, LONG_FIELDS
from casebook.functions.numbers import coerce_number
from casebook.plans.common import Tables, materialize, new_run_folder
from casebook.sources import raw_json as R

NUMBERS = LONG_FIELDS + DOUBLE_FIELDS


def _exploded(rows: DataFrame, features: list[str], entry: Callable[[str], list[Column]]) -> DataFrame:
    """One row per row and feature: the feature and its columns by ``entry``."""
    entries = [F.struct(F.lit(f).alias("feature"), *entry(f)) for f in features]
    return rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def value_counts(history: DataFrame, raw: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and distinct value: its rows in the history (``old``) and in the raw batch (``new``).

    A value stands in ``text`` or in ``number``; both are null where it is missing.
    """
    def typed(f: str) -> list[Column]:
        text, number = (F.lit(None), F.col(f)) if f in NUMBERS else (F.col(f), F.lit(None))
        return [text.cast("string").alias("text"), number.cast("double").alias("number")]

    old = _exploded(history, features, typed)
    bodies = raw.select(R.parse_body(F.col("body")).alias("_v")).where(R.is_object(F.col("_v")))
    # Values are converted after they are laid out in rows: one conversion in the plan, not one per feature.
    found = _exploded(bodies, features, lambda f: [R.field_value(F.col("_v"), f).alias("value")])
    is_number, value = F.col("feature").isin(NUMBERS), F.col("value")
    new = found.select("feature", F.when(~is_number, R.as_string(value)).alias("text"),
                       F.when(is_number, coerce_number(value)).cast("double").alias("number"))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    both = both.withColumn("number", F.when(~F.isnan("number"), F.col("number")))
    return both.groupBy("feature", "text", "number").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))


def largest_gap(counts: DataFrame, folder: str) -> DataFrame:
    """Per feature the largest difference of the two cumulative distributions of its numbers.

    Values are laid out in ranges and summed up within each; what lies before a range is one row per
    range, so that no task orders all values of a feature.
    """
    ranges = counts.repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id())
    ranges = materialize(ranges, f"{folder}/ranges")
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("feature", "part").agg(F.sum("old").alias("o"), F.sum("new").alias("n")).select(
        "feature", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "on"])
    within = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c, total: F.try_divide(F.sum(c).over(within) + F.col(f"{c[0]}_before"), F.col(total))
    gaps = ranges.join(starts, ["feature", "part"]).select("feature", F.abs(share("old", "history_values") - share("new", "batch_values")).alias("gap"))
    return gaps.groupBy("feature").agg(F.max("gap").alias("distance"), F.lit(None).cast("long").alias("new_values"))


def drift(history: DataFrame, raw: DataFrame, categorical: list[str], folder: str) -> DataFrame:
    """One row per feature: distance between history and batch, missing shares, values new to the history.

    ``distance`` is half the summed difference of shares for categories and the largest gap of the
    cumulative distributions for numbers; null when a side has no values.
    """
    kinds = [(f, "categorical") for f in categorical] + [(f, "numeric") for f in NUMBERS if f not in categorical]
    counts = materialize(value_counts(history, raw, [f for f, _ in kinds]), f"{folder}/counts")
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.sum(F.when(present, F.col("old")).otherwise(0)).alias("history_values"),
        F.sum(F.when(present, F.col("new")).otherwise(0)).alias("batch_values"))
    values = counts.where(present).join(totals, "feature")
    is_category = F.col("feature").isin(categorical)
    apart = F.abs(F.try_divide("old", "history_values") - F.try_divide("new", "batch_values"))
    shares = values.where(is_category).groupBy("feature").agg(
        (F.sum(apart) / 2).alias("distance"), F.count_if(F.col("old") == 0).alias("new_values"))
    found = shares.unionByName(largest_gap(values.where(~is_category), folder))
    missing = lambda side: F.try_divide(F.col(f"{side}_rows") - F.col("history_values" if side == "old" else "batch_values"), F.col(f"{side}_rows"))
    features = history.sparkSession.createDataFrame(kinds, "feature string, kind string")
    return features.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature", "kind", "distance", missing("old").alias("missing_history"), missing("new").alias("missing_batch"),
        F.when(F.col("kind") == "categorical", F.coalesce("new_values", F.lit(0))).alias("new_values"))


def batch_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the raw batch from the request history, to tell when models need new training."""
    t = Tables(spark, tables_dir)
    return drift(t.requests, t("ticket_json"), sorted(t.domains), new_run_folder(t.spark, "drift"))
