import pyarrow as pa
from helpers import rows_by_task
from pyspark.sql import functions as F

from casebook.llm.near_copies import near_copies
from casebook.llm.shared import BATCH_TEXTS, read_corpus


def test_documents_of_one_large_block_are_read_by_many_tasks(spark, one_block):
    docs = read_corpus(spark, one_block)
    assert max(rows_by_task(docs)) * spark.sparkContext.defaultParallelism <= 2 * 40_000
    assert docs.exceptAll(spark.read.parquet(f"{one_block}/documents.parquet")).count() == 0 and docs.count() == 40_000


def test_operators_pass_few_texts_to_python_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        docs = spark.range(0, 5_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
        near_copies(docs.limit(3))
        sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()
        assert sum(r.n for r in sizes) == 5_000 and max(r.n for r in sizes) <= BATCH_TEXTS
    finally:
        spark.conf.set(name, before)
