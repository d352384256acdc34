"""Ordering operators: newest-N slice, exact global positions, time splits, sampling, folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.contract import require_columns
from casebook.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1

# Creation order used by the split and the category dictionaries: created_at
# ascending with nulls last, then ticket_id, then updated_at with nulls last.
def creation_order() -> list[Column]:
    return [F.col("created_at").asc_nulls_last(), F.col("ticket_id").asc_nulls_last(),
            F.col("updated_at").asc_nulls_last()]

# Newest first: created_at descending, then ticket_id, then updated_at descending with nulls last.
def newest_order() -> list[Column]:
    return [F.col("created_at").desc(), F.col("ticket_id").asc(), F.col("updated_at").desc_nulls_last()]


def newest_cutoff(df: DataFrame, n: int, unit: str = "minute"):
    """Epoch microseconds at or below the ``n``-th newest creation time, or None when all rows are needed.

    Rows are counted per ``unit`` bucket (a table that grows with the time
    span, not with the row count); the newest bucket at which the running
    count reaches ``n`` is the cut-off. Filtering on it is pushed to the
    Parquet scan, so only the newest row groups are read for the top-N.
    """
    buckets = (df.where(F.col("created_at").isNotNull())
               .groupBy(F.date_trunc(unit, "created_at").alias("b")).agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy(F.lit(0)).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, 0)
    row = (buckets.withColumn("cum", F.sum("c").over(running)).where(F.col("cum") >= n)
           .agg(F.max(F.unix_micros("b"))).first())
    return row[0] if row else None


def latest_n(df: DataFrame, n: int = 10_000) -> DataFrame:
    """The newest ``n`` rows with non-null ``created_at``, with ``position`` 1..n.

    A cut-off time first narrows the input to about ``n`` rows (see
    ``newest_cutoff``); the top-N then merges per-task heaps of at most
    ``n`` rows each.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    require_columns(df, ["created_at"])
    recent = df.where(F.col("created_at").isNotNull())
    cut = newest_cutoff(df, n)
    if cut is not None:
        # A folded literal, so the comparison reaches the Parquet scan as a pushed filter.
        recent = recent.where(F.col("created_at") >= F.timestamp_micros(F.lit(cut)))
    top = recent.orderBy(*newest_order()).limit(n)
    # At most n rows reach this window; a single group is what a top-N is.
    w = Window.partitionBy(F.lit(0)).orderBy(*newest_order())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def with_global_position(df: DataFrame, order: list[Column], partitions: int | None = None,
                         name: str = "position") -> DataFrame:
    """Add the exact 0-based position of each row in ``order``, without a single-task sort.

    Rows are range-partitioned on the order (sampled boundaries keep the
    partitions balanced, also under skewed times), sorted within partitions
    and numbered locally; a running total over the per-partition counts,
    one row per partition, gives each partition its offset. The numbered
    rows are checkpointed so both uses see the same numbering. Unless
    ``partitions`` are given, there are as many as the size of the rows needs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = [partitions, *order] if partitions else order
    numbered = (df.repartitionByRange(*ranges).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy(F.shiftright("_mid", 33).alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, broadcast to every task.
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy(F.lit(0))).alias("_total"))
    out = numbered.join(F.broadcast(offsets), F.shiftright(numbered["_mid"], 33) == offsets["_pid"])
    return out.withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint")) \
              .drop("_mid", "_pid", "_off")


def chronological_split(df: DataFrame, train: float = 0.7, validation: float = 0.15,
                        order: list[Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Cut rows 70/15/15 by position in creation order; adds ``position`` and ``split``.

    With ``n`` rows, in double arithmetic, ``train_end = min(max(floor(n*train), 1), n-2)``
    and ``val_end = min(max(floor(n*(train+validation)), train_end+1), n-1)``.
    Fewer than 3 rows is an error.
    """
    require_columns(df, ["created_at"])
    order = order or creation_order()
    pos = with_global_position(df, order, partitions)
    first = pos.select("_total").first()
    if not first or first[0] < 3:
        raise ValueError("a split needs at least 3 rows")
    n = F.col("_total").cast("double")
    train_end = F.least(F.greatest(F.floor(n * F.lit(train)), F.lit(1)), F.col("_total") - 2)
    val_end = F.least(F.greatest(F.floor(n * F.lit(train + validation)), train_end + 1), F.col("_total") - 1)
    split = (F.when(F.col("position") < train_end, F.lit("train"))
             .when(F.col("position") < val_end, F.lit("validation"))
             .otherwise(F.lit("test")))
    return pos.withColumn("split", split).drop("_total")


def sample_capped(df: DataFrame, cap: int = 5_000, seed: int = 42, key: str = "position") -> DataFrame:
    """Exactly ``cap`` distinct rows, each equally likely, the same for the same seed and input.

    Rows are ranked by a seeded hash of their key and the first ``cap`` kept
    (a per-partition top-k). With ``cap`` not in ``(0, n)`` all rows are kept.
    """
    if cap is None or cap <= 0:
        return df
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(cap)


def stratified_folds(df: DataFrame, label: str = "label", k: int = 3, seed: int = 42,
                     key: str = "position") -> DataFrame:
    """Assign ``fold`` 0..k-1 so that within each label the fold sizes differ by at most one.

    Rows are shuffled per label by a seeded hash and dealt round-robin.
    """
    w = Window.partitionBy(label).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("fold", ((F.row_number().over(w) - 1) % k).cast("int"))
