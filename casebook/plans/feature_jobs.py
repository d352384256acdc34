"""Row-level functions, orderings, encoders and TF-IDF over the ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.contract import CATEGORICAL_FEATURES, TIMESTAMP_FIELDS, domain_text
from casebook.functions.documents import row_to_json as row_doc
from casebook.functions.text import combine_text as combined
from casebook.functions.timestamps import format_iso as iso, resolution_seconds as res_seconds
from casebook.operators import encoding as E
from casebook.operators import features as FT
from casebook.operators import ordering as O
from casebook.operators import tfidf as TF
from casebook.operators.quality import clean_dataset
from casebook.plans.common import Tables
from casebook.session import spread_once

KEY = ["ticket_id", "updated_at"]


def resolution_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).requests.select(*KEY, res_seconds().alias("resolution_seconds"))


def format_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return df.select(*KEY, *[iso(F.col(c)).alias(c.replace("_at", "_iso")) for c in TIMESTAMP_FIELDS])


def row_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).requests.select(*KEY, row_doc().alias("doc"))


def combine_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).requests.select(*KEY, combined().alias("text"))


def encode_bool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight booleans as 0/1 over the cleaned table (required fields only)."""
    t = Tables(spark, tables_dir)
    return clean_dataset(t.requests, t.domains, required_only=True).select(*KEY, *E.encode_bool())


def latest_n(spark: SparkSession, tables_dir: str, n: int = FT.ONLINE_ROWS) -> DataFrame:
    df = Tables(spark, tables_dir).requests
    return O.latest_n(df, n).select("position", "ticket_id", "created_at", "updated_at")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = Tables(spark, tables_dir).requests.select("ticket_id", "created_at", "updated_at")
    return O.chronological_split(df).select("position", "ticket_id", "created_at", "updated_at", "split")


def _training(t: Tables) -> DataFrame:
    return FT.training_frame(t.requests, t.domains)


def sample_capped(spark: SparkSession, tables_dir: str, cap: int = 5_000, seed: int = 42) -> DataFrame:
    t = Tables(spark, tables_dir)
    train = _training(t).where(F.col("split") == "train")
    return O.sample_capped(train, cap, seed).select("position", "ticket_id", "updated_at")


def stratified_folds(spark: SparkSession, tables_dir: str, cap: int = 5_000, seed: int = 42) -> DataFrame:
    t = Tables(spark, tables_dir)
    train = _training(t).where(F.col("split") == "train")
    sample = O.sample_capped(train, cap, seed).select("position", F.col("category").alias("label"))
    return O.stratified_folds(sample, "label", 3, seed).select("position", "label", "fold")


def category_dictionary(spark: SparkSession, tables_dir: str, needs_unknown: bool = False) -> DataFrame:
    return E.category_dictionary(Tables(spark, tables_dir).requests, needs_unknown=needs_unknown).select(
        "column", "value", "index", "num_classes")


def _long_categoricals(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), domain_text(c).alias("value")) for c in columns])).alias("cv")
    ).select(*keys, "cv.column", "cv.value")


def encode_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary index per row and categorical column, plus the label."""
    t = Tables(spark, tables_dir)
    cols = CATEGORICAL_FEATURES + ["category"]
    long = _long_categoricals(t.requests, KEY, cols)
    return E.look_up(long, E.category_dictionary(t.requests, cols), "index").select(*KEY, "column", "index")


def encode_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set slot of each one-hot block per row; blocks in alphabetical column order."""
    t = Tables(spark, tables_dir)
    slots = E.with_slots(E.category_dictionary(t.requests, CATEGORICAL_FEATURES))
    long = _long_categoricals(t.requests, KEY, CATEGORICAL_FEATURES).where(F.col("value").isNotNull())
    return E.look_up(long, slots, "slot").select(*KEY, "column", "slot")


def sanitize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test values checked against dictionaries fitted on the train part."""
    t = Tables(spark, tables_dir)
    split = O.chronological_split(t.requests.select(*KEY, "created_at", *CATEGORICAL_FEATURES))
    dictionary = E.category_dictionary(split.where(F.col("split") == "train"), CATEGORICAL_FEATURES)
    long = _long_categoricals(split.where(F.col("split") != "train"), ["position"], CATEGORICAL_FEATURES)
    sanitized = F.when(F.col("index").isNotNull(), F.col("value")).otherwise(F.lit(E.UNKNOWN))
    return E.look_up(long, dictionary, "index").select("position", "column", "value", sanitized.alias("sanitized"))


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    docs = t.requests.select(combined().alias("text"))
    return TF.fit_vocabulary(docs).to_frame(t.spark)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    texts = spread_once(t.requests.select(*KEY, combined().alias("text")))
    docs = TF.with_weights(texts, "text", TF.fit_vocabulary(texts), "w")
    return (docs.select(*KEY, F.explode_outer("w").alias("w")).where(F.col("w").isNotNull())
            .select(*KEY, "w.term", F.col("w.index").cast("int").alias("index"), "w.weight"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero entries of the train part's vectors, with encoders fitted on that part."""
    t = Tables(spark, tables_dir)
    train = _training(t).where(F.col("split") == "train")
    model = FT.fit_features(train, "category", handle_unknown=False)
    return FT.assemble_long(train, model)


RESOLUTION_SECONDS_SQL = """
SELECT ticket_id, updated_at, (epoch_us(resolved_at) - epoch_us(created_at)) / 1e6 AS resolution_seconds
FROM ticket_records
"""

FORMAT_ISO_SQL = """
SELECT ticket_id, updated_at,
  strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '+0000' AS created_iso,
  strftime(updated_at, '%Y-%m-%dT%H:%M:%S') || '+0000' AS updated_iso,
  strftime(resolved_at, '%Y-%m-%dT%H:%M:%S') || '+0000' AS resolved_iso
FROM ticket_records
"""

COMBINE_TEXT_SQL = """
SELECT ticket_id, updated_at,
  concat_ws(' ', subject, description, error_logs, stack_trace, resolution, feedback_text,
            array_to_string(agent_actions, ' '), array_to_string(tags, ' ')) AS text
FROM ticket_records
"""

LATEST_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, ticket_id ASC, updated_at DESC NULLS LAST) AS INTEGER)
         AS position, ticket_id, created_at, updated_at
FROM ticket_records WHERE created_at IS NOT NULL
ORDER BY position LIMIT 10000
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, ticket_id ASC NULLS LAST,
                                 updated_at ASC NULLS LAST) - 1 AS BIGINT) AS position,
         ticket_id, created_at, updated_at, COUNT(*) OVER () AS n
  FROM ticket_records),
c AS (SELECT *, LEAST(GREATEST(CAST(floor(CAST(n AS DOUBLE) * 0.7::DOUBLE) AS BIGINT), 1), n - 2) AS train_end FROM r),
d AS (SELECT *, LEAST(GREATEST(CAST(floor(CAST(n AS DOUBLE) * (0.7::DOUBLE + 0.15::DOUBLE)) AS BIGINT),
                               train_end + 1), n - 1) AS val_end FROM c)
SELECT position, ticket_id, created_at, updated_at,
  CASE WHEN position < train_end THEN 'train' WHEN position < val_end THEN 'validation' ELSE 'test' END AS split
FROM d
"""

_DICTIONARY_COLUMNS_SQL = CATEGORICAL_FEATURES + ["category", "subcategory", "customer_sentiment"]

CATEGORY_DICTIONARY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at ASC NULLS LAST, ticket_id ASC NULLS LAST,
                               updated_at ASC NULLS LAST) AS rn
  FROM ticket_records),
l AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, rn FROM r WHERE {c} IS NOT NULL"
    for c in _DICTIONARY_COLUMNS_SQL) + """),
f AS (SELECT "column", value, MIN(rn) AS first_rn FROM l GROUP BY "column", value)
SELECT "column", value,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY first_rn) - 1 AS INTEGER) AS index,
  CAST(COUNT(*) OVER (PARTITION BY "column") AS INTEGER) AS num_classes
FROM f
"""
