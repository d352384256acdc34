from collections import defaultdict

from casebook.llm.mixing import mix_sources, source_mix


def brute_targets(sizes, weights=(5, 2, 1)):
    """Share by weight and give the excess back until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def check(got, slack):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = brute_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
    assert all(abs(taken[s] - want[s]) <= slack for s in want), {s: (taken[s], want[s]) for s in want}


def test_targets_are_met(spark):
    words = lambda n: "w " * n
    rows = [(i, words(i % 90), f"s{i % 7}") for i in range(2000)] + [(5000 + i, words(100), None) for i in range(30)]
    rows += [(6000 + i, words(50), "hot") for i in range(3000)] + [(9000, None, "void"), (9001, "", "s1"), (7, words(7), "s0"), (9002, "a b\x1cc\nd", "tiny")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)).collect()
    assert len(got) == len(rows)
    check(got, 400)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_job_agrees_when_run_again(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    check(mix_sources(docs).collect(), 400)
    assert sorted(source_mix(spark, small).collect()) == sorted(source_mix(spark, small).collect())
