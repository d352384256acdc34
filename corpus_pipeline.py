"""From raw documents to training shards: each stage works on all that the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.decontamination import cut_passages
from casebook.llm.mixing import mixed_documents
from casebook.llm.near_copies import one_of_each_group
from casebook.llm.quality import good_documents
from casebook.llm.sharding import assign_shards
from casebook.llm.shared import read_corpus
from casebook.session import checkpoint_root
from casebook.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a classifier of the quality labels rejects."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return good_documents(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut benchmark passages out of the texts; n_chars follows the text."""
    out = cut_passages(docs, read_table(spark, tables, "benchmark"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place each remaining document in one of 24 even shards, copies together."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read again."""
    docs = read_corpus(spark, tables)
    folder = f"{checkpoint_root(spark)}/llm/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
