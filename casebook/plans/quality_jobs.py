"""Quality jobs: row checks, the cleaned table, the quality report and its audit figures."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casebook.operators import quality as Q
from casebook.operators.quality_sql import (
    MISSING_FLAG_SQL_EXPR,
    MISSING_REQUIRED_FLAG_SQL_EXPR,
    SCHEMA_FLAG_SQL_EXPR,
    TIMING_FLAG_SQL_EXPR,
)
from casebook.plans.analysis_jobs import run_analysis
from casebook.plans.common import (
    Tables,
    append_audit,
    new_run_folder,
    new_run_id,
    read_audit,
)

REPORT_KEYS = ["invalid_schema", "invalid_timing", "missing_row", "invalid_business"]
TIMING_COLUMNS = ["ticket_id", "created_at", "updated_at", "resolved_at"]


def run_quality_checks(
    spark: SparkSession,
    offline: DataFrame,
    domains: dict[str, list[str]],
    business_rules: dict[str, Column] | None = None,
    run_id: str | None = None,
    folder: str | None = None,
    samples: bool = True,
) -> dict:
    """Flag every row, store the cleaned table, write the JSON report and audit the counts.

    The counts are observed while the cleaned table is written, so flags are
    computed in a single pass. Returns the counts, the paths written and the
    first schema and timing failures.
    """
    run_id = run_id or new_run_id()
    folder = folder or new_run_folder(spark, "quality")
    flagged = Q.with_flags(offline, domains, business_rules)
    obs = Observation("quality")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_evaluated"),
        *[F.count_if(F.col(c)).alias(c) for c in Q.FLAG_COLUMNS],
        F.count_if(~Q.any_flag()).alias("clean_rows"),
    )
    Q.clean_rows(observed, offline.columns).write.mode("overwrite").parquet(f"{folder}/cleaned")
    counts = {k: int(v) for k, v in obs.get.items()}

    report = {k: counts[k] for k in REPORT_KEYS}
    spark.createDataFrame([(json.dumps(report),)], "json string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/report_json")

    out = {"counts": counts, "folder": folder, "run_id": run_id,
           "cleaned": f"{folder}/cleaned", "report_json": f"{folder}/report_json"}
    if samples:
        flags_only = Q.with_flags(offline, domains, business_rules).select(*TIMING_COLUMNS, *Q.FLAG_COLUMNS)
        out["schema_samples"] = [r.asDict() for r in flags_only.where("invalid_schema")
                                 .orderBy(F.col("ticket_id").asc_nulls_first(),
                                          F.col("updated_at").asc_nulls_first())
                                 .select("ticket_id", "updated_at").limit(5).collect()]
        out["timing_samples"] = [r.asDict() for r in flags_only.where("invalid_timing")
                                 .orderBy(*[F.col(c).asc_nulls_first() for c in TIMING_COLUMNS])
                                 .select(*TIMING_COLUMNS).limit(3).collect()]
        found = [(check, rank, r["ticket_id"], json.dumps(r, default=str)) for check in ("schema", "timing")
                 for rank, r in enumerate(out[f"{check}_samples"], 1)]
        out["samples"] = f"{folder}/samples"
        spark.createDataFrame(found, "check string, rank int, ticket_id string, row string").write.parquet(out["samples"])
    append_audit(spark, [
        ("load", "rows_loaded", counts["rows_evaluated"]),
        ("schema", "rows_flagged", counts["invalid_schema"]),
        ("timing", "rows_flagged", counts["invalid_timing"]),
        ("missing", "rows_flagged", counts["missing_row"]),
        ("business", "rows_flagged", counts["invalid_business"]),
        ("clean", "rows_written", counts["clean_rows"]),
        ("clean", "rows_removed", counts["rows_evaluated"] - counts["clean_rows"]),
    ], run_id)
    return out


def _keyed(df: DataFrame, flag: Column, name: str) -> DataFrame:
    return df.select("ticket_id", "updated_at", flag.alias(name))


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    df = t.requests
    return _keyed(df, Q.schema_flag(df, t.domains), "invalid_schema")


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation; the first failing rows and their total are written as a report beside it."""
    t = Tables(spark, tables_dir)
    schema_failure_report(spark, tables_dir).write.parquet(f"{new_run_folder(t.spark, 'violations')}/first_failures")
    return Q.schema_violations(t.requests, t.domains)


def schema_failure_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` failing rows by ticket_id with the total failing count."""
    t = Tables(spark, tables_dir)
    df = t.requests
    flagged = df.select("ticket_id", "updated_at", Q.schema_flag(df, t.domains).alias("invalid_schema"))
    order = [F.col("ticket_id").asc_nulls_first(), F.col("updated_at").asc_nulls_first()]
    return Q.first_failures(flagged, "invalid_schema", order, k, ["ticket_id", "updated_at"])


def check_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return df.select(*TIMING_COLUMNS, Q.timing_flag().alias("invalid_timing"))


def timing_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    flagged = df.select(*TIMING_COLUMNS, Q.timing_flag().alias("invalid_timing"))
    order = [F.col(c).asc_nulls_first() for c in TIMING_COLUMNS]
    return Q.first_failures(flagged, "invalid_timing", order, 3, TIMING_COLUMNS)


def check_business(spark: SparkSession, tables_dir: str, rules: dict[str, Column] | None = None) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return _keyed(df, Q.business_flag(rules), "invalid_business")


def check_category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    df = t.requests.select("ticket_id", "updated_at", "category", "subcategory")
    return Q.with_hierarchy_flag(df, t("category_tree"))


def check_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return _keyed(df, Q.missing_flag(df), "missing_row")


def check_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return _keyed(df, Q.missing_flag(df, required_only=True), "missing_row")


def quality_report(spark: SparkSession, tables_dir: str, required_only_missing: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    flagged = Q.with_flags(t.requests, t.domains, required_only_missing=required_only_missing)
    return Q.quality_counts(flagged).select("rows_evaluated", *REPORT_KEYS)


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the checks over the offline table, store the cleaned table, return the counts."""
    t = Tables(spark, tables_dir)
    res = run_quality_checks(t.spark, t.requests, t.domains)
    c = res["counts"]
    cols = ["rows_evaluated", *REPORT_KEYS, "clean_rows"]
    return t.spark.createDataFrame([tuple(c[k] for k in cols)], ", ".join(f"{k} bigint" for k in cols))


def sink_quality_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quality report as one JSON file and return the written text."""
    t = Tables(spark, tables_dir)
    res = run_quality_checks(t.spark, t.requests, t.domains, samples=False)
    return t.spark.read.text(res["report_json"]).select(F.col("value").alias("json"))


def audit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the check and analyse jobs once and return the audit rows of that run."""
    t = Tables(spark, tables_dir)
    run_id = new_run_id()
    run_quality_checks(t.spark, t.requests, t.domains, run_id=run_id, samples=False)
    run_analysis(t.spark, t.requests, run_id=run_id)
    wanted = [("load", "rows_loaded"), ("schema", "rows_flagged"), ("timing", "rows_flagged"),
              ("missing", "rows_flagged"), ("business", "rows_flagged"), ("clean", "rows_written"),
              ("clean", "rows_removed"), ("res_time", "records_aggregated"),
              ("sat_score", "records_aggregated")]
    keep = F.struct("stage", "figure").isin([F.struct(F.lit(s), F.lit(f)) for s, f in wanted])
    return read_audit(t.spark, run_id).where(keep)


CHECK_SCHEMA_SQL = f"SELECT ticket_id, updated_at, {SCHEMA_FLAG_SQL_EXPR} AS invalid_schema FROM ticket_records"
CHECK_TIMING_SQL = (f"SELECT ticket_id, created_at, updated_at, resolved_at, {TIMING_FLAG_SQL_EXPR} "
                    "AS invalid_timing FROM ticket_records")
CHECK_MISSING_SQL = f"SELECT ticket_id, updated_at, {MISSING_FLAG_SQL_EXPR} AS missing_row FROM ticket_records"
CHECK_MISSING_REQUIRED_SQL = (f"SELECT ticket_id, updated_at, {MISSING_REQUIRED_FLAG_SQL_EXPR} AS missing_row "
                              "FROM ticket_records")
CHECK_BUSINESS_SQL = "SELECT ticket_id, updated_at, false AS invalid_business FROM ticket_records"
CHECK_CATEGORY_HIERARCHY_SQL = """
SELECT r.ticket_id, r.updated_at, r.category, r.subcategory,
  (r.category IS NOT NULL AND r.subcategory IS NOT NULL AND NOT EXISTS (
     SELECT 1 FROM category_tree c WHERE c.subcategory = r.subcategory AND c.category = r.category))
  AS invalid_hierarchy
FROM ticket_records r
"""
QUALITY_REPORT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows_evaluated,
  CAST(COUNT(*) FILTER (WHERE {SCHEMA_FLAG_SQL_EXPR}) AS BIGINT) AS invalid_schema,
  CAST(COUNT(*) FILTER (WHERE {TIMING_FLAG_SQL_EXPR}) AS BIGINT) AS invalid_timing,
  CAST(COUNT(*) FILTER (WHERE {MISSING_FLAG_SQL_EXPR}) AS BIGINT) AS missing_row,
  CAST(0 AS BIGINT) AS invalid_business
FROM ticket_records
"""
QUALITY_CHECKS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows_evaluated,
  CAST(COUNT(*) FILTER (WHERE {SCHEMA_FLAG_SQL_EXPR}) AS BIGINT) AS invalid_schema,
  CAST(COUNT(*) FILTER (WHERE {TIMING_FLAG_SQL_EXPR}) AS BIGINT) AS invalid_timing,
  CAST(COUNT(*) FILTER (WHERE {MISSING_FLAG_SQL_EXPR}) AS BIGINT) AS missing_row,
  CAST(0 AS BIGINT) AS invalid_business,
  CAST(COUNT(*) FILTER (WHERE NOT ({SCHEMA_FLAG_SQL_EXPR} OR {TIMING_FLAG_SQL_EXPR}
                                   OR {MISSING_FLAG_SQL_EXPR})) AS BIGINT) AS clean_rows
FROM ticket_records
"""
TIMING_SAMPLES_SQL = f"""
WITH f AS (SELECT ticket_id, created_at, updated_at, resolved_at FROM ticket_records
           WHERE {TIMING_FLAG_SQL_EXPR}),
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS flagged_count FROM f),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY ticket_id NULLS FIRST, created_at NULLS FIRST,
                  updated_at NULLS FIRST, resolved_at NULLS FIRST) AS INTEGER) AS rank FROM f)
SELECT CAST(COALESCE(top.rank, 0) AS INTEGER) AS rank, top.ticket_id, top.created_at, top.updated_at,
  top.resolved_at, c.flagged_count, c.flagged_count = 0 AS passed
FROM c LEFT JOIN top ON top.rank <= 3
"""
