"""Ingest: raw JSON lines -> bronze -> offline -> newest-N online slice -> document store.

Each layer is written once as Parquet. ``daily_batch_run`` chains ingest,
quality checks and analysis; each stage leaves a completion marker, so a
rerun after a stop skips finished stages and produces the same tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.contract import FIELD_NAMES, TICKET_SCHEMA, TIMESTAMP_FIELDS
from casebook.functions.documents import row_hash
from casebook.functions.numbers import coerce_number, format_metric
from casebook.operators import docstore as D
from casebook.operators import metrics as M
from casebook.operators.ordering import latest_n
from casebook.plans.analysis_jobs import run_analysis
from casebook.plans.common import Tables, append_audit, materialize, new_run_folder, new_run_id
from casebook.plans.quality_jobs import REPORT_KEYS, run_quality_checks
from casebook.session import path_exists, workspace
from casebook.sources import raw_json as R
from casebook.sources.tables import read_requests

ONLINE_ROWS = 10_000


def _stage(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write a stage's table unless a finished copy (``_SUCCESS``) exists; read it back."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        build().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Typed ticket rows of every raw line that is a JSON object; values that do not convert are null."""
    return R.typed_rows(raw)


def publish_counts(store: DataFrame, docs: DataFrame) -> tuple[int, int]:
    """How many documents the written store holds as published, and how many it does not."""
    written = docs.join(store, ["doc_key", "doc"], "left_semi").count()
    return written, docs.count() - written


def ingest(spark: SparkSession, raw: DataFrame, store: DataFrame, folder: str,
           n: int = ONLINE_ROWS, offline_hook: Callable[[DataFrame], DataFrame] | None = None,
           run_id: str | None = None) -> dict:
    """Write bronze, offline, online and the published store under ``folder``.

    ``offline_hook`` transforms bronze into offline (identity by default).
    Returns the layer paths and the publish counts.
    """
    run_id = run_id or new_run_id()
    hook = offline_hook or (lambda df: df)
    bronze = _stage(spark, f"{folder}/bronze", lambda: bronze_rows(raw))
    offline = _stage(spark, f"{folder}/offline", lambda: hook(bronze))
    online = _stage(spark, f"{folder}/online", lambda: latest_n(offline, n).drop("position"))
    docs = _stage(spark, f"{folder}/documents", lambda: D.latest_documents(online))
    published = _stage(spark, f"{folder}/store", lambda: D.upsert(store, docs))
    written, failed = publish_counts(published, docs)
    append_audit(spark, [("publish", "documents_written", written), ("publish", "documents_failed", failed)], run_id)
    return {"bronze": f"{folder}/bronze", "offline": f"{folder}/offline", "online": f"{folder}/online",
            "store": f"{folder}/store", "written": written, "failed": failed, "published": published}


def check_schema_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    judged = R.judge_lines(t("ticket_json"), t.domains)
    return judged.select("line_id", F.col("reason").isNotNull().alias("invalid"))


def parse_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each present, non-null raw timestamp with its parsed UTC instant."""
    t = Tables(spark, tables_dir)
    vals = R.field_values(t("ticket_json"), TIMESTAMP_FIELDS).where(R.kind(F.col("value")) != "VOID")
    raw = F.when(R.kind(F.col("value")) == "STRING", F.try_variant_get("value", "$", "string")).otherwise(
        F.to_json(F.col("value")))
    return vals.select("line_id", "field", raw.alias("raw"), R.as_timestamp(F.col("value")).alias("parsed"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw satisfaction scores (as JSON text) and their numeric value, null when they do not convert."""
    t = Tables(spark, tables_dir)
    raw = t("ticket_json")
    vals = R.field_values(raw, ["satisfaction_score"]).join(raw.select("line_id", "body"), "line_id")
    # Numbers keep the digits they were written with; the parsed value would turn 4.50 into 4.5. A quote
    # inside a JSON string is escaped, so the key is found outside of strings only.
    written = F.regexp_extract("body", r'"satisfaction_score"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    number = F.col("text").rlike(r"^-?[0-9]") & (written.try_cast("double") == F.col("text").try_cast("double"))
    return vals.withColumn("text", F.to_json(F.col("value"))).select(
        "line_id", F.when(number, written).otherwise(F.col("text")).alias("raw"), coerce_number(F.col("value")).alias("value"))


def online_upsert(spark: SparkSession, tables_dir: str, n: int = ONLINE_ROWS) -> DataFrame:
    """Publish the newest-N slice of ticket_records into the store; return the store."""
    t = Tables(spark, tables_dir)
    folder = new_run_folder(t.spark, "publish")
    slice_ = latest_n(t.requests, n).drop("position")
    docs = materialize(D.latest_documents(slice_), f"{folder}/documents")
    store = materialize(D.upsert(t("online_docs"), docs), f"{folder}/store")
    written, failed = publish_counts(store, docs)
    append_audit(t.spark, [("publish", "documents_written", written), ("publish", "documents_failed", failed)],
                 new_run_id())
    return store


def _fingerprint(df: DataFrame) -> list[str]:
    """Row count and order-free sums of two row hashes: equal for equal contents."""
    sums = [F.sum(row_hash(df.schema, seed).cast("decimal(38,0)")) for seed in (0, 1)]
    return [str(x) for x in df.agg(F.count(F.lit(1)), *sums).first()]


def _batch_folder(spark: SparkSession, tables_dir: str, inputs: list[DataFrame]) -> str:
    """A folder that the contents of all inputs decide, so only a rerun over the same ones resumes."""
    parts = [tables_dir.rstrip("/"), *map(_fingerprint, inputs)]
    tag = hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:24]
    return f"{workspace(spark)}/daily/{tag}"


def daily_batch_run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest the raw batch, check the offline layer, then analyse it; return the metric rows.

    Stages run in order and each starts only after the one before has
    written its outputs; a rerun with the same folder resumes.
    """
    t = Tables(spark, tables_dir)
    raw = t("ticket_json")
    folder = folder or _batch_folder(t.spark, tables_dir, [raw, t("online_docs"), t("field_domains")])
    run_id = new_run_id()
    layers = ingest(t.spark, raw, t("online_docs"), f"{folder}/ingest", run_id=run_id)
    offline = t.spark.read.parquet(layers["offline"])

    quality_file = f"{folder}/quality/counts.json"
    if not path_exists(t.spark, f"{folder}/quality/_DONE/_SUCCESS"):
        res = run_quality_checks(t.spark, offline, t.domains, run_id=run_id, folder=f"{folder}/quality")
        t.spark.createDataFrame([(json.dumps(res["counts"]),)], "json string").coalesce(1).write.mode(
            "overwrite").text(quality_file)
        t.spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{folder}/quality/_DONE")
    counts = json.loads(t.spark.read.text(quality_file).first()[0])

    result_folder = f"{folder}/analysis/result"
    if not path_exists(t.spark, f"{result_folder}/_SUCCESS"):
        result, _ = run_analysis(t.spark, offline, run_id=run_id, json_folder=f"{folder}/analysis/metrics_json")
        result.write.mode("overwrite").parquet(result_folder)
    result = t.spark.read.parquet(result_folder)

    metrics = M.metrics_flatten(result).select("metric", format_metric(F.col("value")).alias("value"))
    quality_rows = [(f"quality.{k}", str(counts[k])) for k in ["rows_evaluated", *REPORT_KEYS]]
    return metrics.unionByName(t.spark.createDataFrame(quality_rows, "metric string, value string"))


def merge_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """One current row per ticket of the history or the batch, and its ``change``.

    The latest ``updated_at`` wins, a null being the oldest. On a tie the history beats the batch,
    then the later ``resolved_at`` and the higher ``satisfaction_score`` win. ``change`` is inserted,
    updated or kept. Winners are found on a few columns with partial aggregates, so that a ticket
    with very many versions burdens no single task; only winners are then read in full.
    """
    tag = row_hash(TICKET_SCHEMA).alias("_hash")
    rows = history.select(*FIELD_NAMES, F.lit(True).alias("_old"), tag).unionByName(
        batch.select(*FIELD_NAMES, F.lit(False).alias("_old"), tag))
    known = lambda c: [F.col(c).isNotNull().alias(f"has_{c}"), F.col(c)]
    rank = F.struct(*known("updated_at"), "_old", *known("resolved_at"), *known("satisfaction_score"), "_hash")
    best = rows.groupBy("ticket_id").agg(F.max(rank).alias("_best"), F.max("_old").alias("_known"))
    best = best.select("ticket_id", F.col("_best._old").alias("_old"), F.col("_best._hash").alias("_hash"), "_known")
    change = F.when(~F.col("_known"), "inserted").when(~F.col("_old"), "updated").otherwise("kept")
    winners = rows.join(best, ["ticket_id", "_old", "_hash"]).dropDuplicates(["ticket_id"])
    return winners.select(*FIELD_NAMES, change.alias("change"))


def merge_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid lines of the raw batch into the request history; return what each ticket became.

    Writes the merged table in full and the invalid lines unchanged, and counts the changes.
    """
    t = Tables(spark, tables_dir)
    folder = new_run_folder(t.spark, "merge")
    judged = materialize(R.judge_lines(t("ticket_json"), t.domains), f"{folder}/judged")
    materialize(judged.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    valid = R.typed_rows(judged.where(F.col("reason").isNull()))
    merged = materialize(merge_versions(t.requests, valid), f"{folder}/merged")
    counts = {r["change"]: r["count"] for r in merged.groupBy("change").count().collect()}
    append_audit(t.spark, [("merge", c, counts.get(c, 0)) for c in ("inserted", "updated", "kept")], new_run_id())
    return merged.select("ticket_id", "updated_at", "resolved_at", "satisfaction_score", "change")


def load_exports(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Load request exports, named by form, into one table with ``file_form`` and ``source_path``.

    The suffix of a path decides how it is read. The rows loaded from each file are written beside
    the table, to compare them with what the exporting system says it sent.
    """
    folder = new_run_folder(spark, "load")
    loaded = [read_requests(spark, path).select(F.lit(form).alias("file_form"), F.col("_metadata.file_path").alias("source_path"), *FIELD_NAMES)
              for form, path in files.items()]
    rows = materialize(reduce(DataFrame.unionByName, loaded), f"{folder}/rows", compression="zstd")
    materialize(rows.groupBy("file_form", "source_path").agg(F.count("*").alias("rows")), f"{folder}/rows_per_file")
    return rows


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw batch file: lines received, lines invalid, and invalid lines by first failed rule.

    Points at the upstream export that breaks the contract; one partial
    aggregate per file, so a file holding most lines costs one row per task.
    """
    t = Tables(spark, tables_dir)
    judged = R.judge_lines(t("ticket_json"), t.domains)
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("invalid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in R.REASONS],
    )
