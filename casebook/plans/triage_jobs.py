"""Route new requests: predict the category of raw lines with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.ml.boosting import BoostedModel, BoostedParams
from casebook.ml.models import boosted_probabilities
from casebook.operators.features import FeatureModel, Inputs, assemble_vectors
from casebook.plans.common import Tables, new_run_folder
from casebook.plans.training_jobs import prepare, train_boosted_model
from casebook.sources.raw_json import typed_fields

#: What is known about a request when it arrives.
ON_ARRIVAL = Inputs(
    text=["subject", "description", "error_logs", "stack_trace"], text_lists=[],
    categorical=["customer_tier", "product", "product_module", "channel", "environment", "language", "region"],
    boolean=[], numeric=[],
)


@dataclass
class Classifier:
    """A boosted model with the encoders it was trained on, so that it can score new rows."""

    features: FeatureModel
    model: BoostedModel

    def save(self, spark: SparkSession, folder: str) -> str:
        self.features.save(spark, f"{folder}/encoders")
        self.model.save(spark, f"{folder}/model")
        return folder

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Classifier:
        return Classifier(FeatureModel.load(spark, f"{folder}/encoders"), BoostedModel.load(spark, f"{folder}/model"))

    def classify(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns with ``predicted_label`` and ``probabilities``; labels aren't needed."""
        vectors = assemble_vectors(rows, self.features, keep, labelled=False)
        return boosted_probabilities(self.model, vectors, self.features.labels).drop("features", "prediction")


def train_triage(t: Tables, folder: str, params: BoostedParams | None = None) -> str:
    """Train a category classifier on the fields known on arrival and save it; return its folder."""
    prep = prepare(t, "category", inputs=ON_ARRIVAL)
    return Classifier(prep.features, train_boosted_model(prep, params)).save(t.spark, folder)


def triage(raw: DataFrame, classifier: Classifier) -> DataFrame:
    """The likeliest category of each raw line that is a JSON object, and its probability.

    Other rules for lines don't matter here: an absent, null or mistyped field counts as an empty
    text or an unknown value, as does a value that training has not seen.
    """
    fields = classifier.features.inputs.names
    rows = typed_fields(raw, ["ticket_id", *fields], ["line_id"])
    scored = classifier.classify(rows, ["line_id", "ticket_id"])
    return scored.select("line_id", "ticket_id", F.col("predicted_label").alias("predicted_category"), F.array_max("probabilities").alias("confidence"))


def triage_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, load and apply the triage model to the newest raw batch."""
    t = Tables(spark, tables_dir)
    folder = train_triage(t, new_run_folder(t.spark, "triage"))
    return triage(t("ticket_json"), Classifier.load(t.spark, folder))
