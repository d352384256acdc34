import hashlib
import random
import re

import pytest

from casebook.llm.byte_repeats import byte_repeats, remove_repeated_strings
from casebook.llm.passage_repeats import passage_repeats, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(seed=3):
    """Made-up prose with copies, shared passages, periodic stretches and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["ab", "the", "of", "né", "x", "stone", "river", "日本", "to", "q!"]
    prose = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    shared = [prose(n) for n in (13, 14, 20, 60)]
    texts = [prose(rnd.randint(0, 40)) for _ in range(20)]
    for _ in range(30):
        texts.append(f"{prose(rnd.randint(0, 9))} {rnd.choice(shared)} {prose(rnd.randint(0, 9))}\n{rnd.choice(shared)}")
    texts += ["a" * 350, "ab " * 90, "ab " * 91, "be be " * 60, None, "", " ", texts[25], texts[25], shared[3] * 2]
    ids = rnd.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def brute_bytes(rows, n):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for s in range(len(data[i]) - n + 1):
            first.setdefault(data[i][s: s + n], (i, s))
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - n + 1):
            if first[b[s: s + n]] < (i, s):
                gone[s: s + n] = b"\1" * n
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g))
    return out


def brute_words(rows, n):
    first, out = {}, {}
    data = {i: WORD.findall(t or "") for i, t in rows}
    for i in sorted(data):
        for s in range(len(data[i]) - n + 1):
            first.setdefault(tuple(data[i][s: s + n]), i)
    for i, w in data.items():
        gone = [False] * len(w)
        for s in range(len(w) - n + 1):
            if first[tuple(w[s: s + n])] < i:
                gone[s: s + n] = [True] * n
        out[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g).encode())
    return out


def frame(spark, rows, parts=5):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("length", [100, 20])
def test_repeated_strings_match_brute_force(spark, seed, length):
    rows = made_texts(seed)
    got = {r.doc_id: (r.length, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(frame(spark, rows), length).collect()}
    assert got == brute_bytes(rows, length)


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("words", [13, 4])
def test_repeated_passages_match_brute_force(spark, seed, words):
    rows = made_texts(seed)
    got = {r.doc_id: (r.length, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in remove_repeated_passages(frame(spark, rows), words).collect()}
    assert got == brute_words(rows, words)


def test_empty_table_and_repeated_rows(spark):
    none = frame(spark, [])
    assert remove_repeated_strings(none).count() == remove_repeated_passages(none).count() == 0
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen " * 2
    rows = [(1, text), (1, text), (2, text), (None, text)]
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated_passages(frame(spark, rows)).collect())
    assert got == [(0, len(text) - 1), (1, len(text) - 1), (1, len(text) - 1), (2, 0)]


def test_jobs_over_given_tables(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = {i: (*v[:3], digest(v[3])) for i, v in brute_bytes(rows, 100).items()}
    assert {r.doc_id: tuple(r)[1:] for r in byte_repeats(spark, small).collect()} == want
    want = {i: (*v[:2], digest(v[2])) for i, v in brute_words(rows, 13).items()}
    assert {r.doc_id: tuple(r)[1:] for r in passage_repeats(spark, small).collect()} == want
