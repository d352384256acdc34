import zlib
from collections import Counter, defaultdict

from casebook.llm.sharding import assign_shards, shards


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def check(rows, got, n):
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((i is None, i or 0) for i, _ in rows)
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r.slot)
    sizes = [len(by[s]) for s in range(n)]
    assert set(by) <= set(range(n)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in by.values())


def test_even_counts_and_groups_together(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(10_000 + i, f"copy {i % 150}") for i in range(900)]
    got = assign_shards(frame(spark, rows), 24).collect()
    check(rows, got, 24)
    home = defaultdict(set)
    texts = dict(rows)
    for r in got:
        home[texts[r.doc_id]].add(r.shard)
    assert all(len(v) == 1 for v in home.values())


def test_group_larger_than_shards_fills_few(spark):
    rows = [(i, "same" if i % 3 == 0 else "other" if i % 3 == 1 else f"text {i}") for i in range(3000)]
    got = assign_shards(frame(spark, rows), 24).collect()
    check(rows, got, 24)
    texts = dict(rows)
    used = Counter({t: len({r.shard for r in got if texts[r.doc_id] == t}) for t in ("same", "other")})
    assert all(v <= 12 for v in used.values())


def homes(rows, got):
    texts, out = dict(rows), defaultdict(set)
    for r in got:
        out[texts[r.doc_id]].add(r.shard)
    return out


def test_small_groups_beside_a_hot_one_stay_together(spark):
    """The hot text fills shards in which some pairs of copies start."""
    rows = [(i, "same") for i in range(1000)] + [(1000 + i, f"copy {i % 600}") for i in range(1200)] + [(3000 + i, f"text {i}") for i in range(800)]
    got = assign_shards(frame(spark, rows), 24).collect()
    check(rows, got, 24)
    used = homes(rows, got)
    assert len(used.pop("same")) == 8 and all(len(v) == 1 for v in used.values())


def test_groups_smaller_than_a_shard_are_not_cut(spark):
    rows = [(i, f"copy {i % 3}") for i in range(1200)] + [(2000 + i, f"text {i}") for i in range(2800)]
    got = assign_shards(frame(spark, rows), 4).collect()
    check(rows, got, 4)
    assert all(len(v) == 1 for v in homes(rows, got).values())


def test_odd_rows(spark):
    assert assign_shards(frame(spark, []), 24).count() == 0
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x")]
    got = assign_shards(frame(spark, rows), 4).collect()
    check(rows, got, 4)
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {1: (8, 0), 2: (8, 0), 3: (10, zlib.crc32("é".encode())), None: (9, zlib.crc32(b"x"))}


def test_job_over_given_tables(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    first = shards(spark, small).collect()
    check(rows, first, 24)
    assert {r.law for r in first} == {"rows"} and sorted(first) == sorted(shards(spark, small).collect())
