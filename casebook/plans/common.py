"""Shared plumbing for the jobs: table loading, materialised results, JSON files, audit rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.contract import load_domains
from casebook.session import configure, new_run_folder, workspace
from casebook.sources.tables import read_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("figure", T.StringType(), False),
    T.StructField("value", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
])


class Tables:
    """Named input tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base
        self._domains: dict[str, list[str]] | None = None

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def requests(self) -> DataFrame:
        return self("ticket_records")

    @property
    def domains(self) -> dict[str, list[str]]:
        if self._domains is None:
            self._domains = load_domains(self("field_domains"))
        return self._domains


def materialize(df: DataFrame, folder: str, compression: str = "snappy") -> DataFrame:
    """Write a result as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").option("compression", compression).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_json_document(doc: DataFrame, folder: str) -> str:
    """Write a one-row ``json`` column as one text file, replacing an older one.

    Returns the file's text, read back from what was written.
    """
    doc.select("json").coalesce(1).write.mode("overwrite").text(folder)
    text = doc.sparkSession.read.text(folder).first()
    return text[0] if text else ""


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_audit(spark: SparkSession, rows: list[tuple[str, str, int]], run_id: str,
                 folder: str | None = None) -> str:
    """Append per-stage figures to the audit table (Parquet, append-only)."""
    folder = folder or f"{workspace(spark)}/audit"
    now = dt.datetime.now(dt.timezone.utc)
    data = [(stage, figure, int(value), run_id, now) for stage, figure, value in rows]
    spark.createDataFrame(data, AUDIT_SCHEMA).write.mode("append").parquet(folder)
    return folder


def read_audit(spark: SparkSession, run_id: str, folder: str | None = None) -> DataFrame:
    folder = folder or f"{workspace(spark)}/audit"
    return spark.read.schema(AUDIT_SCHEMA).parquet(folder).where(F.col("run_id") == run_id)


__all__ = ["Tables", "materialize", "write_json_document", "new_run_id", "append_audit", "read_audit",
           "new_run_folder"]
