import random

from pyspark.sql import functions as F

from casebook.llm.fingerprints import added, likeness, with_fingerprints, without


def lines(rng, n):
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(1, 20))) for _ in range(n)]


def test_fingerprints_are_sums_over_lines_in_any_order(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        some, more = lines(rng, rng.randrange(1, 30)), lines(rng, rng.randrange(1, 30))
        both = [*some, *more]
        rng.shuffle(both)
        rows.append((i, "\n".join(some), "\n".join(more), "\n".join(both)))
    df = spark.createDataFrame(rows, "doc_id long, some string, more string, both string")
    found = with_fingerprints(df, {c: c for c in ("some", "more", "both")})
    checks = found.select((added("some", "more") == F.col("both")).alias("insert"), (without("both", "more") == F.col("some")).alias("delete"), (F.col("some") == F.col("more")).alias("same")).collect()
    assert all(r.insert and r["delete"] and not r.same for r in checks) and len(checks) == 60


def test_likeness_follows_the_share_in_common(spark):
    rng = random.Random(6)
    rows = []
    for k in range(5):
        for _ in range(40):
            text, other = lines(rng, 40), lines(rng, 40)
            rows.append((k / 4, "\n".join(text), "\n".join([*text[: 10 * k], *other[10 * k:]])))
    df = with_fingerprints(spark.createDataFrame(rows, "share double, a string, b string"), {"a": "a", "b": "b"})
    means = {r.share: (r.mean, r.off) for r in df.withColumn("like", likeness("a", "b")).groupBy("share").agg(F.avg("like").alias("mean"), F.max(F.abs(F.col("like") - F.col("share"))).alias("off")).collect()}
    assert means[1.0] == (1.0, 0.0)
    assert all(abs(mean - share) < 0.06 and off < 0.35 for share, (mean, off) in means.items())


def test_odd_texts(spark):
    huge = "one more line\n" * 700_000  # above the size of a piece
    texts = [None, "", "a", "a", "\n", " ", "a\nb", "b\na", "b a", huge, huge + "x"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int").drop("fingerprint")
    got = [r.fingerprint for r in with_fingerprints(df, {"text": "fingerprint"}).orderBy("doc_id").collect()]
    assert got[0] == got[1] and got[2] == got[3] and got[6] == got[7]
    assert len({got[k] for k in (0, 2, 4, 5, 6, 8, 9, 10)}) == 8
    assert with_fingerprints(df.limit(0), {"text": "fingerprint"}).count() == 0
