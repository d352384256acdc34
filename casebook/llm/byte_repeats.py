"""Substring removal on bytes: strings of 100 bytes that already occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.repeats import Windows, byte_symbols, without_repeats
from casebook.llm.shared import read_corpus


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same document; matches
    never cross documents, overlaps count, and strings are judged on the input. Prefix polynomial
    hashes give the hash of any stretch at once; stretches are sorted by these hashes, and blocks
    with a common part are narrowed down until whole strings are compared under two hashes.

    Returns doc_id, kept (bytes), length and removed (spans in bytes). A null text is empty; a
    text shorter than ``length`` is kept whole; repeated rows get the same result each.
    """
    parts = (max(1, length * 44 // 100), max(1, length * 4 // 5), length)
    return without_repeats(documents, Windows(parts, byte_symbols, True))


def byte_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    out = remove_repeated_strings(read_corpus(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", F.col("length").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
