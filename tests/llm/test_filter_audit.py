from collections import Counter
from itertools import permutations

from casebook.llm.filter_audit import filter_interactions

WORDS = " ".join(f"w{i}" for i in range(200))
#: Made-up rows: doc_id, text, source.
ROWS = [
    (1, WORDS, "a"), (2, WORDS, "a"), (3, WORDS, "b"), (3, WORDS, "b"), (4, None, None), (5, "", ""), (6, "x", "a"), (7, "x " * 300, "a"),
    (8, WORDS + " A$", "a"), (9, " \t" + WORDS.upper() + "\n", "b"), (10, "été | ÉTÉ", "b"), (11, WORDS + " x", "a"), (None, WORDS, "a"), (12, "x", "c"), (0, "x", "b"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (7, 1, None), (99, 1, 1)]


def fails(row):
    doc_id, text, _ = row
    text = text or ""
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    out = ""
    out += "A" * (len(words) < 200)
    out += "B" * (100 * len(set(words)) < 50 * len(words))
    out += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text))
    out += "D" * any(c in "#$%&*|" for c in text)
    out += "E" * (doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in ROWS))
    return out


def test_every_order_agrees_with_applying_the_filters_one_by_one(spark):
    docs = spark.createDataFrame([(*r, "x", 7) for r in ROWS], "doc_id long, text string, source string, part string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(docs, labels).collect()}
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    want, shapley = {}, Counter()
    for part in {s or "" for _, _, s in ROWS}:
        rows = [(r[0], fails(r)) for r in ROWS if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                late = sum(name in r[1] for r in rows) - len(gone)
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(gone)
                want[part, order, step] = (len(left), len(gone), late, sum(r[1] == name for r in rows), sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone))
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
