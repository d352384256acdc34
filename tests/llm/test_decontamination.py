import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from casebook.llm import decontamination
from casebook.llm.decontamination import Phrases, contamination, cut_passages, find_passages, finder
from casebook.llm.fmindex import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(documents, benchmark, length=10):
    split = lambda t: WORD.findall((t or "").translate(A_TO_Z))
    windows = {}
    for item, text in benchmark:
        words = split(text)
        for s in range(max(1, len(words) - length + 1) if words else 0):
            windows.setdefault(tuple(words[s: s + length]), set()).add(str(item))
    out = {}
    for i, text in documents:
        words, items = split(text), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if own := windows.get(tuple(words[s: s + n])):
                    items |= own
                    hit[s: s + n] = [True] * n
        out[i] = (len(words), sum(hit), sorted(items))
    return out


def test_index_counts_and_locates():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 4, 400)
    index = FMIndex(text)
    phrases = np.array([[1, 2, 3], [3, 3, 3], [2, 1, 2], [9, 1, 1]])
    low, high = index.count(phrases)
    for p, a, b in zip(phrases, low, high):
        want = [i for i in range(398) if (text[i: i + 3] == p).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


def made_rows():
    """Made-up texts with passages of made-up items."""
    rnd = random.Random(8)
    prose = lambda n: " ".join(rnd.choice(["a", "be", "sea", "Été", "x9", "go"]) for _ in range(n))
    items = [(i, prose(rnd.choice([4, 12, 30]))) for i in range(12)] + [(50, None), (51, ""), (52, "!?"), (53, "solo"), (54, "a Solo, act"), (3, prose(11))]
    docs = [(i, f"{prose(30)} {(rnd.choice(items)[1] or '').upper()}, {prose(9)}.") for i in range(80)]
    return [*docs, (100, None), (101, ""), (102, "solo"), (103, "SOLO-solo"), (102, "solo")], items


def test_passages_match_brute_force(spark, monkeypatch):
    docs, items = made_rows()
    rows = spark.createDataFrame([(i, t, "mine") for i, t in docs], "doc_id long, text string, items string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items)
    for size in (8 << 20, 300):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        got = find_passages(rows, bench).collect()
        assert len(got) == len(docs)
        assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.hit), r["items"]) for r in got} == want
    assert all(r.n_words >= 0 and not r.hit for r in find_passages(rows, bench.where("false")).collect())
    assert find_passages(rows.where("false"), bench).count() == 0


def test_large_batches_are_searched_in_small_parts():
    docs, items = made_rows()
    texts = [t for _, t in docs[:80]] * 700
    want, schema = brute(docs, items), pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), (
        "hit", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
    n = len(texts)
    batch = pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((list(range(80)) * 700, texts, [0] * n, [[]] * n, [[]] * n), schema)], schema=schema)
    phrases = Phrases.of([(str(i), t) for i, t in items if t is not None], 10)
    parts = list(finder(SimpleNamespace(value=phrases), 1)(iter([batch])))
    assert len(parts) > 1 and sum(p.num_rows for p in parts) == n
    assert all(sum(len(t.encode()) for t in p.column(1).to_pylist()) <= 4 << 20 for p in parts)
    for r in (r for p in parts for r in p.to_pylist()):
        assert (r["n_words"], sum(s["end"] - s["start"] for s in r["hit"]), r["items"]) == want[r["doc_id"]]


def test_cut_texts_hold_only_the_rest(spark):
    docs = spark.createDataFrame([(1, "Keep. One two three four five six seven eight nine ten! End", 9), (2, None, 0)], "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    assert [tuple(r) for r in cut_passages(docs, bench).orderBy("doc_id").collect()] == [(1, "Keep. ! End", 9), (2, None, 0)]


def test_job_over_given_tables(spark, small):
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{small}/{t}.parquet").collect()]
    want = brute(read("documents"), read("benchmark"))
    got = {r.doc_id: tuple(r)[1:] for r in contamination(spark, small).collect()}
    assert got == {i: (n, h, len(s), hashlib.sha256(",".join(s).encode()).hexdigest(), h > 0) for i, (n, h, s) in want.items()}
    assert any(r[-1] for r in got.values())
