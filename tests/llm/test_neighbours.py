import numpy as np

from casebook.llm.neighbours import Codes, SubstringIndex, hamming, nearest, nearest_vectors


def brute(ids, vectors, k=10, step=100):
    out = {}
    for q in np.flatnonzero(ids % step == 0):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, d)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), d[i]) for i in order]
    return out


def test_index_finds_every_code_in_radius():
    codes = np.random.default_rng(1).integers(0, 256, (500, 8), np.uint8)
    for radius in (0, 5, 17, 40):
        want = np.flatnonzero(hamming(codes, codes[3]) <= radius)
        assert (SubstringIndex(codes).within(codes[3], radius) == want).all()


def test_recall_over_given_tables(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("embedding is not null").orderBy("vec_id").toPandas()
    want = brute(rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float))
    got = {}
    for r in nearest_vectors(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    scores = {q: dict(v) for q, v in want.items()}
    hits = [v in scores[q] for q, found in got.items() for v, _ in found]
    assert np.mean(hits) >= 0.95
    assert all(abs(scores[q].get(v, s) - s) < 1e-12 for q, found in got.items() for v, s in found)


def test_odd_vectors(spark):
    good = [(i, [float(i % 3 + 1), 1.0]) for i in range(8)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (104, [1.0]), (105, []), (None, [1.0, 1.0])]
    rows = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").repartition(3)
    got = [(r.rank, r.vec_id) for r in nearest(rows, rows.where("vec_id in (0, 100, 101)")).orderBy("query_id", "rank").collect()]
    assert got == [(1, 3), (2, 6), (3, 1), (4, 4), (5, 7), (6, 2), (7, 5)]
    assert nearest(rows.where("false"), rows).count() == 0
