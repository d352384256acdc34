from helpers import rows_by_task

from casebook.session import spread, spread_once


def test_rows_of_one_large_block_are_spread(spark, one_block):
    cores = spark.sparkContext.defaultParallelism
    stored = spark.read.parquet(f"{one_block}/documents.parquet")
    assert stored.rdd.getNumPartitions() >= cores and len(rows_by_task(stored)) == 1
    assert max(rows_by_task(spread(stored))) * cores <= 2 * 40_000
    even = spark.range(0, 40_000, 1, cores)
    assert spread(even) is even


def test_rows_for_several_steps_are_stored_evenly_once(spark, one_block):
    stored = spark.read.parquet(f"{one_block}/documents.parquet")
    even = spread_once(stored)
    assert max(rows_by_task(even)) * spark.sparkContext.defaultParallelism <= 2 * 40_000
    assert spread_once(even) is even
