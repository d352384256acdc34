"""Model inputs: the training frame and the assembled feature vector.

The vector is TF-IDF weights (indices ``0..V-1``), then the 8 booleans, the 11
numerics, then one one-hot block per categorical feature in alphabetical
order of column name. Every encoder is fitted on the train part only and
applied unchanged to the other parts.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.contract import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES, TEXT_LIST_FEATURES
from casebook.functions.text import combine_text
from casebook.operators import encoding as E
from casebook.operators import tfidf as TF
from casebook.operators.ordering import chronological_split, latest_n
from casebook.operators.quality import clean_dataset
from casebook.session import stored

ONLINE_ROWS = 10_000


def training_frame(requests: DataFrame, domains: dict[str, list[str]], n: int = ONLINE_ROWS,
                   partitions: int | None = None) -> DataFrame:
    """The newest ``n`` clean rows (required fields only), cut 70/15/15 in creation order.

    Adds ``position`` (0-based, creation order) and ``split``. The newest rows are stored once, so
    that cutting them does not read and clean the whole table again.
    """
    clean = clean_dataset(requests, domains, required_only=True)
    online = stored(latest_n(clean, n).drop("position"))
    return chronological_split(online, partitions=partitions)


@dataclass
class Inputs:
    """The columns that a model sees, by role."""

    text: list[str] = field(default_factory=lambda: list(TEXT_FEATURES))
    text_lists: list[str] = field(default_factory=lambda: list(TEXT_LIST_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
    boolean: list[str] = field(default_factory=lambda: list(BOOLEAN_FEATURES))
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))

    @property
    def names(self) -> list[str]:
        return [*self.text, *self.text_lists, *self.categorical, *self.boolean, *self.numeric]

    def combined_text(self) -> Column:
        return combine_text(self.text, self.text_lists)


@dataclass
class FeatureModel:
    """Fitted encoders: vocabulary, feature dictionaries and the label dictionary."""

    vocab: TF.Vocabulary
    dictionaries: dict[str, list[str]]
    labels: list[str]
    target: str
    handle_unknown: bool
    inputs: Inputs = field(default_factory=Inputs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoders to a new folder, one row for each of their parts."""
        parts = {name: getattr(self, name) for name in ("labels", "target", "handle_unknown")}
        parts |= {"vocab": asdict(self.vocab), "inputs": asdict(self.inputs)}
        rows = [(name, json.dumps(value)) for name, value in parts.items()]
        rows += [(f"dictionary {name}", json.dumps(values)) for name, values in self.dictionaries.items()]
        spark.createDataFrame(rows, "part string, value string").write.parquet(folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FeatureModel:
        parts = {r.part: json.loads(r.value) for r in spark.read.parquet(folder).collect()}
        dictionaries = {name.removeprefix("dictionary "): parts.pop(name) for name in sorted(parts) if name.startswith("dictionary ")}
        return FeatureModel(TF.Vocabulary(**parts.pop("vocab")), dictionaries, inputs=Inputs(**parts.pop("inputs")), **parts)

    @property
    def blocks(self) -> list[tuple[str, int, int]]:
        return E.one_hot_blocks(self.dictionaries, self.inputs.categorical)

    @property
    def tfidf_width(self) -> int:
        return len(self.vocab.terms)

    @property
    def width(self) -> int:
        return self.tfidf_width + len(self.inputs.boolean) + len(self.inputs.numeric) + sum(w for _, _, w in self.blocks)

    def label(self) -> Column:
        """The target's index in the label dictionary; -1 for a label unseen in training."""
        idx = E.ordinal(self.target, self.labels)
        if self.handle_unknown:
            return F.coalesce(idx, F.lit(-1)).cast("double")
        return F.when(idx.isNotNull(), idx).otherwise(
            F.raise_error(F.concat(F.lit(f"{self.target} not seen in training: "),
                                   F.coalesce(F.col(self.target), F.lit("null"))))).cast("double")

    def entries(self, tfidf: str = "tfidf") -> Column:
        """The row's non-zero vector entries as ``array<struct<index:int, value:double>>``."""
        v = self.tfidf_width
        tf = F.transform(F.col(tfidf), lambda t: F.struct(t["index"].alias("index"), t["weight"].alias("value")))
        dense = [(v + i, c) for i, c in enumerate(E.encode_bool(self.inputs.boolean))]
        dense += [(v + len(self.inputs.boolean) + i, c) for i, c in enumerate(E.fill_numeric(self.inputs.numeric))]
        dense_entries = F.filter(
            F.array(*[F.struct(F.lit(i).alias("index"), c.cast("double").alias("value")) for i, c in dense]),
            lambda e: e["value"] != 0)
        base = v + len(self.inputs.boolean) + len(self.inputs.numeric)
        hot = []
        for col, offset, _ in self.blocks:
            values = self.dictionaries[col]
            val = E.sanitize(col, values, self.handle_unknown)
            idx = F.try_element_at(E.lookup_map(values), val)
            hot.append(F.when(idx.isNotNull(), F.struct(
                (F.lit(base + offset) + idx).cast("int").alias("index"), F.lit(1.0).alias("value"))))
        hot_entries = F.filter(F.array(*hot), lambda e: e.isNotNull())
        return F.concat(tf, dense_entries, hot_entries)

    def vector(self, weights: str) -> Column:
        """All vector slots of a row as one array; ``weights`` is a map of its TF-IDF entries."""
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        v, w = self.tfidf_width, F.col(weights)
        # Reading the map in two places keeps it a computed column, not one derived anew for each slot.
        text = F.when(F.size(w) == 0, zeros(v)).otherwise(
            F.transform(F.sequence(F.lit(0), F.lit(v - 1)), lambda i: F.coalesce(F.try_element_at(w, i), F.lit(0.0))))
        dense = [c.cast("double") for c in E.encode_bool(self.inputs.boolean) + E.fill_numeric(self.inputs.numeric)]
        hot = []
        for col, _, width in self.blocks:
            values = self.dictionaries[col]
            at = F.try_element_at(E.lookup_map(values), E.sanitize(col, values, self.handle_unknown))
            hot += [zeros(at), F.array(F.lit(1.0)), zeros(F.lit(width - 1) - at)]
        return F.concat(text, F.array(*dense).cast("array<double>"), *hot)


def fit_features(train: DataFrame, target: str = "category", handle_unknown: bool = True,
                 max_terms: int = TF.MAX_TERMS, inputs: Inputs | None = None) -> FeatureModel:
    """Fit the vocabulary and dictionaries on the train rows."""
    inputs = inputs or Inputs()
    vocab = TF.fit_vocabulary(train.select(inputs.combined_text().alias("text")), max_terms=max_terms)
    feat = E.collect_dictionaries(E.category_dictionary(train, inputs.categorical, needs_unknown=handle_unknown))
    labels = E.collect_dictionaries(E.category_dictionary(train, [target]))[target]
    return FeatureModel(vocab, feat, labels, target, handle_unknown, inputs)


def with_tfidf(df: DataFrame, model: FeatureModel) -> DataFrame:
    return TF.with_weights(df.withColumn("_text", model.inputs.combined_text()), "_text", model.vocab, "tfidf").drop("_text")


def assemble_long(df: DataFrame, model: FeatureModel, key: str = "position") -> DataFrame:
    """Per row and non-zero entry: key, index, value, label."""
    entries = with_tfidf(df, model).select(F.col(key), model.label().alias("label"),
                                           F.explode_outer(model.entries()).alias("e"))
    return entries.where(F.col("e").isNotNull()).select(
        key, F.col("e.index").cast("int").alias("index"), F.col("e.value").alias("value"), "label")


def assemble_vectors(df: DataFrame, model: FeatureModel, keep: list[str], labelled: bool = True) -> DataFrame:
    """``keep`` columns, ``label`` (where rows are ``labelled``) and a ``features`` vector."""
    entries = F.transform("tfidf", lambda t: F.struct(t["index"], t["weight"]))
    rows = with_tfidf(df, model).withColumn("_weights", F.map_from_entries(entries))
    label = [model.label().alias("label")] if labelled else []
    return rows.select(*keep, *label, array_to_vector(model.vector("_weights")).alias("features"))


__all__ = ["training_frame", "Inputs", "FeatureModel", "fit_features", "assemble_long", "assemble_vectors",
           "CATEGORICAL_FEATURES"]
