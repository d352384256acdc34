"""What the jobs write and guarantee beyond the rows they return."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.contract import TICKET_SCHEMA
from casebook.operators import metrics as M
from casebook.operators import ordering as O
from casebook.plans import evaluation_jobs, ingest_jobs, quality_jobs
from casebook.plans.common import Tables
from casebook.sources.tables import read_requests


def test_daily_run_follows_changed_bodies(spark, small, tmp_path):
    for name in ("ticket_json", "online_docs", "field_domains"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    value = lambda: {r.metric: r.value for r in ingest_jobs.daily_batch_run(spark, str(tmp_path)).collect()}
    first = value()
    assert value() == first
    changed = spark.read.parquet(f"{small}/ticket_json.parquet").withColumn("body", F.lit("{}"))
    changed.coalesce(1).write.parquet(str(tmp_path / "new"))
    shutil.copyfile(next((tmp_path / "new").glob("part-*.parquet")), tmp_path / "ticket_json.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "ticket_json.parquet"))
    assert value() != first


def test_failure_samples_are_written(spark, small):
    t = Tables(spark, small)
    res = quality_jobs.run_quality_checks(spark, t.requests, t.domains)
    rows = spark.read.parquet(res["samples"]).orderBy("check", "rank").collect()
    assert [r.ticket_id for r in rows] == [x["ticket_id"] for k in ("schema", "timing") for x in res[f"{k}_samples"]]


def test_publish_counts_what_the_store_holds(spark):
    docs = spark.createDataFrame([("a", "1"), ("b", "2")], "doc_key string, doc string")
    store = spark.createDataFrame([("a", "1"), ("b", "old"), ("c", "3")], "doc_key string, doc string")
    assert ingest_jobs.publish_counts(store, docs) == (1, 1)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_split_needs_three_rows(spark, n):
    rows = spark.range(n).select(F.col("id").cast("string").alias("ticket_id"), F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    with pytest.raises(ValueError, match="3 rows"):
        O.chronological_split(rows)


def test_empty_table_has_an_overall_row(spark):
    none = spark.createDataFrame([], TICKET_SCHEMA)
    assert [tuple(r) for r in M.measure_summary(none, "res_time").collect()] == [(0, 0, 0, 0, 0)]
    assert [(r.segment, r.volume, r.res_time_p50) for r in M.ticket_analysis(none).collect()] == [("__all__", 0, 0)]


def test_raw_numbers_keep_their_digits(spark, tmp_path):
    bodies = ['{"satisfaction_score": 4.0}', '{"satisfaction_score": " 4.50 "}', '{"satisfaction_score": 5}', '{"satisfaction_score": null}', '{"satisfaction_score": true}',
              '{"subject": "\\"satisfaction_score\\": 9", "satisfaction_score" : 4.50}', '{"satisfaction_score":1e2}']
    spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string").coalesce(1).write.parquet(str(tmp_path / "ticket_json.parquet"))
    got = [tuple(r) for r in ingest_jobs.coerce_numeric(spark, str(tmp_path)).orderBy("line_id").collect()]
    assert got == [(0, "4.0", 4.0), (1, '" 4.50 "', 4.5), (2, "5", 5.0), (3, "null", None), (4, "true", None), (5, "4.50", 4.5), (6, "1e2", 100.0)]


def test_exports_load_in_full(spark, small, tmp_path):
    rows = Tables(spark, small).requests.limit(3).select("ticket_id", "region", "tags", "response_count")
    docs = [json.loads(r) for r in rows.toJSON().collect()]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, docs)))
    (tmp_path / "array.json").write_text(json.dumps(docs, indent=1))
    rows.toPandas().assign(tags=[json.dumps(d.get("tags")) for d in docs]).to_csv(tmp_path / "table.csv", index=False)
    want = sorted(map(str, rows.collect()))
    for name in ("lines.json", "array.json", "table.csv"):
        assert sorted(map(str, read_requests(spark, str(tmp_path / name), rows.schema).collect())) == want, name


def test_run_history_keeps_one_entry_per_run(spark, small, tmp_path):
    folder = str(tmp_path / "history")
    older = spark.createDataFrame([("older", "m", 0.5, 0.5, None, None)], "run_id string, model_name string, validation_accuracy double, validation_macro_f1 double, test_accuracy double, test_macro_f1 double")
    params = spark.createDataFrame([("older", "m", "{}")], "run_id string, model_name string, params string")
    evaluation_jobs.register_runs(spark, older.withColumn("last_scored_at", F.current_timestamp()), folder, params)
    runs = evaluation_jobs.run_history(spark, small, folder).count()
    evaluation_jobs.run_history(spark, small, folder)
    assert spark.read.parquet(folder).count() == runs + 1
    history = {(r.run_id, r.model_name): r.params for r in evaluation_jobs.read_run_history(spark, folder).collect()}
    assert len(history) == runs + 1 and history["older", "m"] == "{}"


def test_merge_picks_the_current_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    row = lambda i, updated, resolved=None, score=None: {"ticket_id": i, "updated_at": updated, "resolved_at": resolved, "satisfaction_score": score}
    table = lambda rows: spark.createDataFrame([{**dict.fromkeys(TICKET_SCHEMA.names), **r} for r in rows], T.StructType([T.StructField(f.name, f.dataType) for f in TICKET_SCHEMA]))
    history = table([row("a", day(2)), row("b", day(2), day(3), 1), row("b", day(2), day(3), 4), row("c", None), row("late", day(9)), row("same", day(1)), row("same", day(1))])
    batch = table([row("a", day(3)), row("a", day(3)), row("b", day(2), day(8), 5), row("c", day(1)), row("late", day(8)), row("new", None, day(4)), row("new", None)])
    merged = ingest_jobs.merge_versions(history, batch)
    got = {r.ticket_id: (r.updated_at, r.resolved_at, r.satisfaction_score, r.change) for r in merged.collect()}
    assert got == {"a": (day(3), None, None, "updated"), "b": (day(2), day(3), 4, "kept"), "c": (day(1), None, None, "updated"),
                   "late": (day(9), None, None, "kept"), "same": (day(1), None, None, "kept"), "new": (None, day(4), None, "inserted")}
    again = ingest_jobs.merge_versions(merged, batch)
    assert {r.change for r in again.collect()} == {"kept"}
    columns = ["ticket_id", "updated_at", "resolved_at", "satisfaction_score"]
    assert set(again.select(columns).collect()) == set(merged.select(columns).collect())
    assert merged.count() == again.count() == 6


def test_merge_tells_equal_times_in_different_columns_apart(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    row = lambda i, **given: {**dict.fromkeys(TICKET_SCHEMA.names), "ticket_id": str(i), **given}
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in TICKET_SCHEMA])
    versions = [{"updated_at": noon}, {"resolved_at": noon}, {"created_at": noon}, {"tags": [None]}, {"tags": []}]
    for order in (versions, versions[::-1]):
        history = spark.createDataFrame([row(i, **v) for v in order for i in range(20)], schema)
        merged = ingest_jobs.merge_versions(history, history.limit(0)).collect()
        assert len(merged) == 20 and {(r.updated_at, r.resolved_at) for r in merged} == {(noon, None)}


def test_merge_job_covers_history_and_valid_lines(spark, small):
    t = Tables(spark, small)
    got = ingest_jobs.merge_raw_batch(spark, small).collect()
    ids = {r.ticket_id for r in got}
    assert len(ids) == len(got) and ids >= {r.ticket_id for r in t.requests.select("ticket_id").collect()}
    assert {r.change for r in got} <= {"inserted", "updated", "kept"}
