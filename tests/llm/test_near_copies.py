import random
from collections import Counter

import numpy as np

from casebook.llm.near_copies import COMMON, SIZE, Sampler, common_weights, components, near_copies, near_copy_groups


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**63, 400, dtype=np.uint64)
    a, b = rng.choice([1.0, 2.0, 0.4], 400), rng.choice([1.0, 2.0, 0.4], 400)
    a[:60], b[-60:] = 0, 0
    got = []
    for turn in range(60):
        shifted = keys * np.uint64(2 * turn + 1)
        sides = [Sampler().samples(shifted[w > 0], w[w > 0], np.array([0])) for w in (a, b)] if turn == 0 else [sampler.samples(shifted[w > 0], w[w > 0], np.array([0])) for w in (a, b)]
        sampler = Sampler() if turn == 0 else sampler
        got.append((sides[0] == sides[1]).mean())
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(got) - want) < 4 * (want * (1 - want) / (60 * SIZE)) ** 0.5 + 0.01


def test_common_shingles_are_found_wherever_they_stand(spark):
    """Made-up texts; one phrase stands in few of them, all side by side in one partition."""
    rare, usual = "p q r s t", "a b c d e"
    rows = [(i, f"x{i} " + (rare if i < 25 else usual if i % 3 == 0 else f"y{i} z{i}")) for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).repartitionByRange(6, "doc_id")
    counts = Counter(x for _, t in rows for x in shingles(t))
    want = sorted(min(1.0, max(0.8, np.log(3000 / n) / np.log(1 / COMMON))) for n in counts.values() if n >= COMMON * 3000)
    assert len(want) == 2
    assert np.allclose(np.sort(common_weights(texts).idf), want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}


def test_groups_of_made_copies(spark):
    """Made-up prose, copies with a few changed words, and texts that only share a passage."""
    rnd = random.Random(5)
    prose = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    rows, family = [], {}
    passage = prose(40)
    for g in range(60):
        base = prose(200) + passage
        for c in range(rnd.choice([1, 2, 3, 25])):
            words = list(base)
            for _ in range(2 if c else 0):
                words[rnd.randrange(200)] = f"new{rnd.random()}"
            family[len(rows)] = g
            rows.append((len(rows), " ".join(words)))
    copies = [(1000 + i, rows[3][1]) for i in range(50)]
    odd = [(2000, None), (2001, None), (2002, ""), (2003, ""), (2004, "a b"), (2005, "a  b"), (2006, "c"), (0, rows[0][1])]
    got = near_copies(spark.createDataFrame(rows + copies + odd, "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(rows + copies + odd)
    group = {r.doc_id: r.group_id for r in got}
    least = {}
    for i, g in family.items():
        least.setdefault(g, i)
    assert {i: group[i] for i in family} == {i: least[g] for i, g in family.items()}
    assert all(group[i] == group[3] for i, _ in copies)
    assert [group[i] for i in range(2000, 2007)] == [2000, 2001, 2002, 2002, 2004, 2004, 2006]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_within_a_family_that_shares_a_template(spark):
    """Made-up pages: 0.65 alike through their template, but each is 0.83 alike to one other."""
    rnd = random.Random(8)
    prose = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    template, rows = prose(165), []
    for _ in range(80):
        own = prose(20)
        rows += [(len(rows) + i, " ".join(template + own + prose(15))) for i in (0, 1)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_job_links_all_similar_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect() if r.text}
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {r.doc_id: r.group_id for r in near_copy_groups(spark, tables).collect()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for own in holders.values() for a in own for b in own if a < b}
    near = {p: similarity(sets[p[0]], sets[p[1]]) for p in pairs}
    missed = [p for p, s in near.items() if s >= 0.83 and group[p[0]] != group[p[1]]]
    assert not missed
    # A document stands in a group only for a similar one in it.
    close = {i for p, s in near.items() if s >= 0.75 for i in p}
    assert all(i in close or group[i] == i for i in texts)
