from pyspark.sql import functions as F
import corpus_pipeline
from casebook.llm.decontamination import find_passages


def test_stages_take_effect(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = spark.createDataFrame(stage(spark, docs, tables).toArrow())
        assert docs.columns == columns
        kept.append(docs.count())
        if number == 0:
            ids = {r.doc_id for r in docs.select("doc_id").collect()}
            assert sum(i in ids for i, q in labels.items() if q == 1) >= 0.97 * sum(q == 1 for q in labels.values())
            assert sum(i in ids for i, q in labels.items() if q == 0) <= 0.1 * sum(q == 0 for q in labels.values())
        if number == 2:
            assert not find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where("size(hit) > 3").count()
    assert kept[0] > kept[1] > kept[2] == kept[3] and kept[4] != kept[3]
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert sum(sizes) == kept[4] and max(sizes) - min(sizes) <= 1


def test_odd_documents(spark, data_root):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, "x y", "en", "a", 3), (3, "word " * 30, "en", None, 150), (3, "word " * 30, "en", None, 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() <= 10
        assert stage(spark, docs.where("false"), f"{data_root}/sf0.001").count() == 0


def test_run_ends_in_shards(spark, small):
    assert {"doc_id", "shard", "slot"} <= set(corpus_pipeline.run(spark, small).columns)


def test_stages_keep_columns_of_any_name(spark, small):
    names = ["label", "times", "items", "hit", "n_words", "root", "size", "score", "row"]
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns({c: F.lit(c) for c in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, small)
        assert got.columns == docs.columns and got.count() > 0, name
        assert tuple(got.select(*names).distinct().first()) == tuple(names), name
