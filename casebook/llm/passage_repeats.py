"""Passage removal on words: sequences of 13 words that a document with a smaller id also holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.repeats import Windows, without_repeats, word_symbols
from casebook.llm.shared import read_corpus


def remove_repeated_passages(documents: DataFrame, words: int = 13) -> DataFrame:
    """Remove each word under ``words`` consecutive words that a document with a smaller id also holds.

    The corpus serves as the reference of a relative Lempel-Ziv parse. Its blocks, cut where the
    words themselves say so, are indexed by hash over the cluster. Each document is factored into
    the longest stretches that the index holds, which become removal spans; at factor boundaries
    finer blocks and then single windows decide how far a factor reaches.

    Returns doc_id, kept (UTF-8 bytes, words joined by one space), length (words) and removed
    (spans in words). Words are runs without white space. A null text has no words; repeated
    rows get the same result each.
    """
    parts = (max(1, words * 5 // 13), max(1, words * 10 // 13), words)
    return without_repeats(documents, Windows(parts, word_symbols, False), b" ")


def passage_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of what remains."""
    out = remove_repeated_passages(read_corpus(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", F.col("length").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
