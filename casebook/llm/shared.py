"""Tables written to the folder that all executors share, and positions without a one-task sort."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.session import checkpoint_root, spread_once
from casebook.sources.tables import read_table

#: Whole texts that Python gets at once at most.
BATCH_TEXTS = 2_000


def few_texts_at_once(df: DataFrame) -> DataFrame:
    """Make Spark hand texts to Python in smaller batches than usual, for the rest of the session.

    An executor and each of its Python workers hold a batch several times over while it is passed
    on and worked on, and keep that memory afterwards.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, str(BATCH_TEXTS))
    return df


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts its lineage: a lost executor costs a read, not a new computation. The files stay as
    long as the checkpoint folder keeps them.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents for costly work on each text, evenly spread over the tasks.

    A table stored in few large blocks is written anew once, so that no later step reads it in few tasks.
    """
    return spread_once(read_table(spark, tables, "documents"))


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: Column, rows: int, name: str = "before",
                  per_bucket: int = 20_000) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before a row within its keys, which are not null.

    ``order`` starts with a column that is spread evenly over the long integers, such as a hash;
    its ranges cut each key into buckets of about ``per_bucket`` rows, so that one key with most
    rows is summed by many tasks. ``rows`` is the number of rows in the table.
    """
    bits = (rows // per_bucket).bit_length()
    spread = F.shiftright(order[0], 64 - bits) if bits else F.lit(0).cast("long")
    df = df.withColumn("_bucket", spread).withColumn("_value", value.cast("long"))
    sums = df.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    joined = df.join(sums, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return joined.withColumn(name, total).drop("_bucket", "_value", "_offset")
