"""The keyed document store: one JSON document per ticket id.

The store is a table ``(doc_key, doc)``. Publishing replaces the documents
of the published keys and keeps every other key; it is one full outer join
on the key, so both sides are shuffled once by key and no key is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.documents import row_to_json


def newest_version_key() -> Column:
    """Order of versions of one ticket: a null ``updated_at`` is the oldest."""
    return F.struct(F.col("updated_at").isNotNull().alias("has"), F.col("updated_at").alias("ts"))


def latest_documents(rows: DataFrame, key: str = "ticket_id") -> DataFrame:
    """One document per key: the row with the latest ``updated_at`` (a null counts as oldest).

    ``max_by`` is combined map-side, so a hot key costs one row per task.
    """
    return (rows.select(F.col(key).alias("doc_key"), newest_version_key().alias("_k"), row_to_json().alias("doc"))
            .groupBy("doc_key").agg(F.max_by("doc", "_k").alias("doc")))


def upsert(store: DataFrame, docs: DataFrame) -> DataFrame:
    """The store after publishing ``docs``: their keys get the new doc, others keep theirs."""
    old = store.select("doc_key", F.col("doc").alias("_old"))
    new = docs.select("doc_key", F.col("doc").alias("_new"))
    return old.join(new, "doc_key", "full_outer").select(
        "doc_key", F.coalesce(F.col("_new"), F.col("_old")).alias("doc"))
