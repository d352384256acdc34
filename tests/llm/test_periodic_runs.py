import hashlib
import random

from casebook.llm.periodic_runs import collapse_runs, run_report


def runs(words):
    """Every run by trying each period at each word."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "a b c d e f " * 2, "a b c d e f " * 2 + "a", "é ü " * 9]
    for _ in range(150):
        n, kinds = rng.randrange(90), rng.randrange(1, 5)
        words = [rng.choice("abcde"[:kinds]) for _ in range(n)]
        if n and rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randrange(1, n + 1)
            words = [w if i < a else words[a + (i - a) % p] if a + (i - a) % p < n else w for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts.append(" ".join(f"w{i % 5000}" for i in range(900_000)))  # above the size of a piece
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, "a " * 40, "a " * 40])], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    reports = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(texts) + 2
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = [(0, 900_000, 5000)] if len(words) > 10_000 else runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text[:200]
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).encode()
        assert bytes(got[i].collapsed) == kept and got[i].n_words == len(words)
        top = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert tuple(reports[i])[1:6] == (len(want), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None)
        lines = "".join("%d,%d,%d\n" % r for r in want)
        assert tuple(reports[i])[6:] == (hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_an_empty_table_gives_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
