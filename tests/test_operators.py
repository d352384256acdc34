import math

import numpy as np
from pyspark.sql import functions as F

from casebook.operators import docstore as D
from casebook.operators import encoding as E
from casebook.operators import evaluation as EV
from casebook.operators import ordering as O
from casebook.operators.quantiles import exact_quantiles


def test_exact_quantiles_bracketed_and_skewed(spark):
    rng = np.random.default_rng(3)
    # One hot key with most rows, plus small keys, with repeated values.
    hot = [("hot", float(v)) for v in rng.normal(0, 100, 6000).round(1)]
    cold = [("cold", float(v)) for v in rng.exponential(5, 300)]
    tiny = [("tiny", 7.0)]
    df = spark.createDataFrame(hot + cold + tiny + [("hot", None)], "k string, v double")
    probs = [0.5, 0.75, 0.9]
    # A small accuracy forces the bracketed path on the hot key.
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], ["v"], probs, ["p50", "p75", "p90"], accuracy=200).collect()}
    for key, rows in [("hot", hot), ("cold", cold), ("tiny", tiny)]:
        vals = np.array([v for _, v in rows])
        for q, name in zip(probs, ["p50", "p75", "p90"]):
            assert math.isclose(got[key][f"v_{name}"], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-9)
        assert got[key]["v_n"] == len(vals)


def test_global_position_matches_sort(spark):
    rows = [(i % 7, f"id{i:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "t int, id string").repartition(5)
    out = O.with_global_position(df, [F.col("t").asc(), F.col("id").asc()], partitions=6).orderBy("position").collect()
    expected = sorted(rows)
    assert [(r["t"], r["id"]) for r in out] == expected
    assert [r["position"] for r in out] == list(range(500))


def _split_sizes(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("ticket_id"),
                               F.timestamp_seconds(F.col("id")).alias("created_at"),
                               F.lit(None).cast("timestamp").alias("updated_at"))
    counts = {r["split"]: r["count"] for r in O.chronological_split(df).groupBy("split").count().collect()}
    return counts.get("train"), counts.get("validation"), counts.get("test")


def test_chronological_split_cut_points(spark):
    assert _split_sizes(spark, 10) == (7, 1, 2)
    assert _split_sizes(spark, 90) == (62, 14, 14)
    assert _split_sizes(spark, 1000) == (700, 150, 150)
    assert _split_sizes(spark, 3) == (1, 1, 1)


def test_latest_n_example(spark):
    rows = [("0", 1), ("1", 2), ("2", 2), ("3", 1), ("4", None)]
    df = spark.createDataFrame(rows, "ticket_id string, t int").select(
        "ticket_id", F.timestamp_seconds("t").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    out = O.latest_n(df, 10).orderBy("position").collect()
    assert [r["ticket_id"] for r in out] == ["1", "2", "0", "3"]
    assert [r["position"] for r in out] == [1, 2, 3, 4]


def test_sample_and_folds(spark):
    df = spark.range(100).select(F.col("id").alias("position"), (F.col("id") % 3).cast("string").alias("label"))
    s = O.sample_capped(df, 40, 42)
    first = sorted(r[0] for r in s.select("position").collect())
    again = sorted(r[0] for r in O.sample_capped(df.repartition(7), 40, 42).select("position").collect())
    assert len(first) == 40 == len(set(first)) and first == again
    folds = O.stratified_folds(s, "label").groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_label.values())


def test_category_dictionary_first_appearance(spark):
    rows = [("a", 1, "email"), ("b", 2, "chat"), ("c", 3, "email"), ("d", 4, "api"), ("e", None, None)]
    df = spark.createDataFrame(rows, "ticket_id string, t int, channel string").select(
        "ticket_id", F.timestamp_seconds("t").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        "channel")
    d = {r["value"]: (r["index"], r["num_classes"])
         for r in E.category_dictionary(df, ["channel"], needs_unknown=True).collect()}
    assert d == {"email": (0, 4), "chat": (1, 4), "api": (2, 4), "unknown": (3, 4)}


def test_report_per_label_example(spark):
    df = spark.createDataFrame(list(zip("00112", "01113")), "true_label string, predicted_label string")
    rep = {r["label"]: r for r in EV.report_per_label(df, []).collect()}
    assert set(rep) == {"0", "1", "2", "3"}
    assert (rep["0"]["precision"], rep["0"]["recall"], rep["0"]["support"]) == (1.0, 0.5, 2)
    assert math.isclose(rep["0"]["f1"], 2 / 3)
    assert (rep["2"]["f1"], rep["2"]["support"], rep["3"]["support"]) == (0.0, 1, 0)
    s = EV.report_summary(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert math.isclose(s["accuracy"], 0.6)
    assert math.isclose(s["macro_precision"], 0.416667, abs_tol=1e-6)
    assert math.isclose(s["macro_recall"], 0.375)
    assert math.isclose(s["macro_f1"], 0.366667, abs_tol=1e-6)
    assert math.isclose(s["weighted_precision"], 0.666667, abs_tol=1e-6)
    assert math.isclose(s["weighted_f1"], 0.586667, abs_tol=1e-6)


def test_upsert_newest_wins_and_is_idempotent(spark):
    store = spark.createDataFrame([("k1", "old1"), ("k9", "old9")], "doc_key string, doc string")
    docs = spark.createDataFrame([("k1", "new1"), ("k2", "new2")], "doc_key string, doc string")
    once = D.upsert(store, docs)
    twice = D.upsert(once, docs)
    want = {("k1", "new1"), ("k2", "new2"), ("k9", "old9")}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}


def test_violations_exactly_for_flagged_rows(spark, data_root):
    from casebook.contract import load_domains
    from casebook.operators import quality as Q

    base = f"{data_root}/sf0.001"
    domains = load_domains(spark.read.parquet(f"{base}/field_domains.parquet"))
    table = spark.read.parquet(f"{base}/ticket_records.parquet")
    df = table.withColumn("rid", F.monotonically_increasing_id())
    flagged = {r[0] for r in df.where(Q.schema_flag(df, domains, table.columns)).select("rid").collect()}
    reported = {r[0] for r in Q.schema_violations(df, domains, ("rid",), table.columns).select("rid").collect()}
    assert flagged == reported
    rules = {r[0] for r in Q.schema_violations(table, domains).select("rule").distinct().collect()}
    assert rules <= {"required", "enum", "range", "item"}


def test_clean_plus_flagged_is_everything(spark, data_root):
    from casebook.contract import load_domains
    from casebook.operators import quality as Q

    base = f"{data_root}/odd"
    domains = load_domains(spark.read.parquet(f"{base}/field_domains.parquet"))
    df = spark.read.parquet(f"{base}/ticket_records.parquet")
    flagged = Q.with_flags(df, domains)
    c = Q.quality_counts(flagged).first()
    assert c["clean_rows"] + flagged.where(Q.any_flag()).count() == c["rows_evaluated"] == df.count()
    assert Q.clean_dataset(df, domains).count() == c["clean_rows"]


def test_missing_column_is_named(spark):
    import pytest

    from casebook.operators.metrics import project_required

    df = spark.createDataFrame([(1,)], "created_at int")
    with pytest.raises(ValueError, match="resolved_at, satisfaction_score, customer_sentiment"):
        project_required(df)


def test_few_rows_are_numbered_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        out = O.with_global_position(spark.range(100).withColumnRenamed("id", "n"), [F.desc("n")])
        assert out.rdd.getNumPartitions() < 64
        assert all(r.position == 99 - r.n for r in out.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
