"""Training jobs: the training frame, boosted trees and the network, reports and saved runs.

The training frame is the newest 10,000 rows of the cleaned table (required
fields only), cut 70/15/15 in creation order. Encoders are fitted on the
train part only. Assembled vectors are checkpointed once, so the iterative
fits read a short lineage that survives the loss of an executor.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.ml import models as ML
from casebook.ml.boosting import BoostedModel, BoostedParams, fit_boosted
from casebook.ml.network import Network, NetworkParams
from casebook.ml.tuning import grid_search as run_grid_search
from casebook.operators import ordering as O
from casebook.operators.evaluation import report_per_label
from casebook.operators.features import FeatureModel, Inputs, assemble_vectors, fit_features, training_frame
from casebook.plans.common import Tables, new_run_folder, new_run_id
from casebook.session import checkpoint_root, workspace

REPORT_COLUMNS = ["label", "precision", "recall", "f1", "support"]


@dataclass
class Prepared:
    spark: SparkSession
    target: str
    features: FeatureModel
    vectors: DataFrame

    @property
    def classes(self) -> list[str]:
        return self.features.labels

    def part(self, name: str) -> DataFrame:
        return self.vectors.where(F.col("split") == name)


def prepare(t: Tables, target: str = "category", handle_unknown: bool = True, inputs: Inputs | None = None) -> Prepared:
    """Cut the training frame, fit encoders on its train part and assemble every row's vector."""
    checkpoint_root(t.spark)
    frame = training_frame(t.requests, t.domains)
    features = fit_features(frame.where(F.col("split") == "train"), target, handle_unknown, inputs=inputs)
    # Checkpointed to the shared folder (survives a lost executor), then kept in
    # memory for the iterative fits; the frame is bounded by the online slice.
    vectors = assemble_vectors(frame, features, keep=["position", "split", target]).checkpoint(eager=True)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(t.spark, target, features, vectors)


def _report(scored: DataFrame, target: str, model_name: str | None = None) -> DataFrame:
    rows = scored.select(F.col(target).alias("true_label"), "predicted_label")
    if model_name is None:
        return report_per_label(rows, []).select(*REPORT_COLUMNS)
    return report_per_label(rows.withColumn("model_name", F.lit(model_name)), ["model_name"]).select(
        "model_name", *REPORT_COLUMNS)


def append_runs(spark: SparkSession, run_id: str, model_name: str, target: str, split: str,
                params: dict, report: DataFrame, folder: str | None = None) -> str:
    """Append a run's parameters and per-label metrics to the runs table."""
    folder = folder or f"{workspace(spark)}/runs"
    now = dt.datetime.now(dt.timezone.utc)
    rows = report.select(*REPORT_COLUMNS).collect()
    data = [(run_id, model_name, target, split, json.dumps(params, sort_keys=True), r["label"],
             float(r["precision"]), float(r["recall"]), float(r["f1"]), int(r["support"]), now) for r in rows]
    schema = ("run_id string, model_name string, target string, split string, params string, label string, "
              "precision double, recall double, f1 double, support bigint, logged_at timestamp")
    spark.createDataFrame(data, schema).write.mode("append").parquet(folder)
    return folder


def train_boosted_model(prep: Prepared, params: BoostedParams | None = None, save_to: str | None = None):
    """Fit the boosted classifier; optionally save it and check that the reload predicts the same."""
    model = fit_boosted(prep.part("train"), prep.part("validation"), len(prep.classes), params)
    if save_to:
        model.save(prep.spark, save_to)
        again = BoostedModel.load(prep.spark, save_to)
        val = prep.part("validation").select(model.probabilities("features").alias("a"), again.probabilities("features").alias("b"))
        if val.where("a != b").count():
            raise RuntimeError("reloaded boosted model predicts differently")
    return model


def train_mlp_model(prep: Prepared, params: NetworkParams | None = None, save_to: str | None = None):
    params = params or NetworkParams()
    model, history = ML.early_stopping(prep.part("train"), prep.part("validation"), prep.classes, params)
    if save_to:
        model.save(prep.spark, save_to)
        again = Network.load(prep.spark, save_to)
        val = prep.part("validation").select(model.logits("features").alias("a"), again.logits("features").alias("b"))
        if val.where("a != b").count():
            raise RuntimeError("reloaded network predicts differently")
    return model, history


def train_classifiers(spark: SparkSession, tables_dir: str, target: str = "category", boosted: bool = True,
                      mlp: bool = True, score_split: str = "validation", grid: dict | None = None,
                      boosted_params: BoostedParams | None = None,
                      mlp_params: NetworkParams | None = None) -> DataFrame:
    """Train the enabled models and report per label on ``score_split``; save models and runs.

    With ``grid`` the boosted settings are tuned first (see ``grid_search``).
    """
    if not (boosted or mlp):
        raise ValueError("enable at least one model")
    t = Tables(spark, tables_dir)
    prep = prepare(t, target)
    folder = new_run_folder(t.spark, f"train-{target}")
    run_id = new_run_id()
    reports = []
    if boosted:
        params = boosted_params or BoostedParams()
        if grid is not None:
            _, params = tune(prep, grid)
        model = train_boosted_model(prep, params, save_to=f"{folder}/boosted_trees")
        scored = ML.boosted_probabilities(model, prep.part(score_split), prep.classes)
        rep = _report(scored, target, "boosted_trees")
        append_runs(t.spark, run_id, "boosted_trees", target, score_split, asdict(params), rep)
        reports.append(rep)
    if mlp:
        params = mlp_params or NetworkParams()
        model, _ = train_mlp_model(prep, params, save_to=f"{folder}/mlp")
        scored = ML.network_outputs(model, prep.part(score_split), prep.classes)
        rep = _report(scored, target, "mlp")
        append_runs(t.spark, run_id, "mlp", target, score_split, asdict(params), rep)
        reports.append(rep)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return t.spark.createDataFrame(out.collect(), out.schema)


def tune(prep: Prepared, grid: dict | None = None, cap: int = 5_000, seed: int = 42):
    """Grid search on a capped, fold-stratified sample of the train part."""
    train = prep.part("train")
    sample = O.sample_capped(train, cap, seed)
    folds = O.stratified_folds(sample, "label", 3, seed).select("features", "label", "fold").checkpoint(eager=True)
    return run_grid_search(prep.spark, folds, grid)


def train_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_classifiers(spark, tables_dir, "category")


def train_subcategory_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_classifiers(spark, tables_dir, "subcategory")


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_classifiers(spark, tables_dir, "customer_sentiment")


def score_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_classifiers(spark, tables_dir, "category", score_split="test")


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(Tables(spark, tables_dir))
    folder = new_run_folder(prep.spark, "boosted")
    model = train_boosted_model(prep, save_to=f"{folder}/model")
    rep = _report(ML.boosted_probabilities(model, prep.part("validation"), prep.classes), prep.target)
    return prep.spark.createDataFrame(rep.collect(), rep.schema)


def train_mlp(spark: SparkSession, tables_dir: str, epochs: int = 1) -> DataFrame:
    prep = prepare(Tables(spark, tables_dir))
    folder = new_run_folder(prep.spark, "mlp")
    model, _ = train_mlp_model(prep, NetworkParams(epochs=epochs), save_to=f"{folder}/model")
    rep = _report(ML.network_outputs(model, prep.part("validation"), prep.classes), prep.target)
    return prep.spark.createDataFrame(rep.collect(), rep.schema)


def early_stopping(spark: SparkSession, tables_dir: str, epochs: int = 1) -> DataFrame:
    prep = prepare(Tables(spark, tables_dir))
    _, history = ML.early_stopping(prep.part("train"), prep.part("validation"), prep.classes, NetworkParams(epochs=epochs))
    return prep.spark.createDataFrame(
        [(r["epoch"], r["val_loss"], r["val_accuracy"], r["improved"], r["kept"]) for r in history],
        "epoch int, val_loss double, val_accuracy double, improved boolean, kept boolean")


def predict_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(Tables(spark, tables_dir))
    model = train_boosted_model(prep)
    scored = ML.boosted_probabilities(model, prep.part("validation"), prep.classes)
    return scored.select("position", "predicted_label", "probabilities")


def predict_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(Tables(spark, tables_dir))
    model, _ = train_mlp_model(prep)
    scored = ML.network_outputs(model, prep.part("validation"), prep.classes)
    return scored.select("position", "predicted_label", "logits")


def grid_search(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Score the boosted-tree grid by 3-fold macro F1 and refit the best on the whole train part."""
    prep = prepare(Tables(spark, tables_dir))
    table, best = tune(prep, grid)
    rows = table.collect()
    fit_boosted(prep.part("train"), prep.part("validation"), len(prep.classes), best)
    return prep.spark.createDataFrame(rows, table.schema)
