"""Readers and writers for the tables the jobs exchange.

Readers pick the format from the path suffix:
``.json`` (one JSON document or JSON lines), ``.csv`` (with header) and
``.parquet``. An explicit schema is always applied to JSON and CSV, so text
such as region ``NA`` or numeric-looking strings stay strings.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.contract import TICKET_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def _is_json_lines(spark: SparkSession, path: str) -> bool:
    """Whether the first line that is not blank is a whole JSON object, as in JSON Lines."""
    line = spark.read.text(path).where("trim(value) <> ''").first()
    try:
        return bool(line) and isinstance(json.loads(line[0]), dict)
    except ValueError:
        return False


def read_requests(spark: SparkSession, path: str, schema: T.StructType = TICKET_SCHEMA) -> DataFrame:
    """Load a table of support requests by suffix; any other suffix is an error.

    ``.json`` holds JSON Lines or one document (an array of objects or one object). In ``.csv``,
    which has no lists, a list stands as a JSON array.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        return spark.read.parquet(path)
    if lower.endswith(".json"):
        return spark.read.schema(schema).option("multiLine", not _is_json_lines(spark, path)).json(path)
    if lower.endswith(".csv"):
        lists = {f.name: f.dataType for f in schema if isinstance(f.dataType, T.ArrayType)}
        flat = T.StructType([T.StructField(f.name, T.StringType() if f.name in lists else f.dataType) for f in schema])
        # An empty field is null and a quoted one an empty text; with Spark's own mark for null both would be null.
        told_apart = {"nullValue": "\0", "emptyValue": ""}
        rows = spark.read.schema(flat).options(header=True, multiLine=True, escape='"', **told_apart).csv(path)
        return rows.withColumns({name: F.from_json(name, kind) for name, kind in lists.items()}) if lists else rows
    raise ValueError(f"unsupported file type: {path}")


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite a folder with Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path
