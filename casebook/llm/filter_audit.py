"""Audit of document filters: what each one removes in any order, and what only it would remove."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.shared import saved
from casebook.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: A document fails a filter when its condition holds; REPEATED takes the whole table to judge.
SHORT, MONOTONOUS, SHOUTING, SIGNS, REPEATED = (1 << k for k in range(5))
NAMES = "ABCDE"
EVERY_ORDER = [tuple(1 << NAMES.index(c) for c in order) for order in permutations(NAMES)]


def text_failures(text: Column) -> Column:
    """The bits of the filters that a text fails by itself."""
    words = F.array_remove(F.split(text, SPACE), "")
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        SHORT: n < 200,
        MONOTONOUS: 100 * F.size(F.array_distinct(words)) < 50 * n,
        SHOUTING: 100 * capitals > 2 * F.length(text),
        SIGNS: text.rlike("[#$%&*|]"),
    }
    return sum((F.when(failed, bit).otherwise(0) for bit, failed in fails.items()), F.lit(0))


def repeated_ids(texts: DataFrame) -> DataFrame:
    """(doc_id, hash) of the rows of ``texts`` whose text a smaller doc_id also has.

    Only the first holder of each repeated text is looked up, so a text with many copies costs one
    row on that side; the copies themselves are a skewed side that adaptive execution splits.
    """
    holders = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    earlier = saved(holders.where("first < last").select("hash", "text", F.col("first").alias("doc_id"))).alias("earlier")
    here = texts.alias("here")
    same = (F.col("here.hash") == F.col("earlier.hash")) & (F.col("here.text") == F.col("earlier.text"))
    return here.join(earlier, same & (F.col("earlier.doc_id") < F.col("here.doc_id")), "left_semi").select("doc_id", "hash")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the exact set of filters they fail: part, fails, n, good and toxic."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    facts = saved(texts.select("doc_id", "hash", "part", text_failures(F.col("text")).alias("bits")))
    failed = facts.where("bits > 0").select("doc_id", "hash", "bits")
    failed = failed.union(repeated_ids(texts.drop("part")).select("doc_id", "hash", F.lit(REPEATED)))
    failed = failed.groupBy("doc_id", "hash").agg(F.bit_or("bits").alias("fails")).alias("failed")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[
        F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))])
    here = facts.drop("bits").alias("here")
    same = F.col("here.doc_id").eqNullSafe(F.col("failed.doc_id")) & (F.col("here.hash") == F.col("failed.hash"))
    rows = here.join(failed, same, "left").select("here.doc_id", "part", F.coalesce("fails", F.lit(0)).alias("fails")).join(marks, "doc_id", "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return rows.groupBy("part", "fails").agg(F.count("*").alias("n"), total("good"), total("toxic"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at each place of each order in which they can run.

    The filters remove documents that (A) have under 200 words, (B) repeat more than half of their
    words, (C) have over 2 % capitals A-Z, (D) hold one of ``#$%&*|``, or (E) equal the text of a
    document with a smaller id anywhere in the table. ``documents`` has doc_id, text and source;
    ``labels`` has doc_id, quality and toxic.

    Returns a row for each part (a source), filter_order and step: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (it fails them, but an earlier step removed them),
    ``unique_fails`` (no other filter fails them), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what the filter removes summed over all orders.

    A null text is empty; a null source is the empty one. Every row counts, repeated ones too; a
    row does not repeat one with its own doc_id, nor does a row without doc_id repeat any. An
    empty table has no parts and gives no rows.
    """
    spark = documents.sparkSession
    # Which filters ran before decides, not their order: 80 cases stand for all 600 steps.
    steps = [("".join(NAMES[bit.bit_length() - 1] for bit in order), k + 1, bit, sum(order[:k])) for order in EVERY_ORDER for k, bit in enumerate(order)]
    cases = sorted({(bit, before) for _, _, bit, before in steps})
    case = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in cases]))
    counts = failure_counts(documents, labels).select("*", case.alias("case")).select("part", "fails", "n", "good", "toxic", "case.*")
    fails, free = F.expr("fails & bit") != 0, F.expr("fails & before") == 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    results = counts.groupBy("part", "bit", "before").agg(
        total(~fails & free).alias("kept"), total(fails & free).alias("removed"), total(fails & ~free).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(fails & free, "good").alias("good_lost"), total(fails & free, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each is the first in an equal share of the orders.
        F.sum(F.when(fails, F.col("n") * F.expr(f"{len(EVERY_ORDER)} div bit_count(fails)")).otherwise(0)).cast("long").alias("shapley"),
    )
    fixed = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, bit int, before int"))
    return results.join(fixed, ["bit", "before"]).select("part", "filter_order", "step", *results.columns[3:])


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The interaction of five usual filters over the corpus, by source."""
    return filter_interactions(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
