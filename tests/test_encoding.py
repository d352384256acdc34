import datetime as dt

import pytest

from casebook.contract import CATEGORICAL_FEATURES, domain_text
from casebook.operators import encoding as E
from casebook.operators.ordering import chronological_split
from casebook.plans import feature_jobs as FJ
from casebook.plans.common import Tables

KEY = ["ticket_id", "updated_at"]


def dictionaries(rows: list, columns: list[str]) -> dict[str, dict[str, int]]:
    """Distinct values of rows in creation order, numbered as they appear."""
    out = {c: {} for c in columns}
    for r in rows:
        for c in columns:
            if r[c] is not None:
                out[c].setdefault(r[c], len(out[c]))
    return out


def in_order(df, columns: list[str]) -> list:
    late = dt.datetime.max
    rows = df.select(*KEY, "created_at", *[domain_text(c).alias(c) for c in columns]).collect()
    return sorted(rows, key=lambda r: (r.created_at or late, r.ticket_id, r.updated_at or late))


def counted(rows) -> list:
    return sorted(map(repr, map(tuple, rows)))


@pytest.mark.parametrize("frequent", [E.FREQUENT, 20])
def test_encoders_equal_brute_force(spark, small, monkeypatch, frequent):
    monkeypatch.setattr(E, "FREQUENT", frequent)
    columns = [*CATEGORICAL_FEATURES, "category"]
    rows = in_order(Tables(spark, small).requests, columns)
    index = dictionaries(rows, columns)
    want = [(r.ticket_id, r.updated_at, c, index[c].get(r[c])) for r in rows for c in columns]
    assert counted(FJ.encode_ordinal(spark, small).collect()) == counted(want)
    first, offsets = 0, {}
    for c in sorted(CATEGORICAL_FEATURES):
        offsets[c] = first
        first += len(index[c])
    want = [(r.ticket_id, r.updated_at, c, offsets[c] + index[c][r[c]]) for r in rows for c in CATEGORICAL_FEATURES if r[c] is not None]
    assert counted(FJ.encode_one_hot(spark, small).collect()) == counted(want)


def test_values_unseen_in_training_become_unknown(spark, small):
    columns = CATEGORICAL_FEATURES
    rows = chronological_split(Tables(spark, small).requests).select("position", "split", *[domain_text(c).alias(c) for c in columns]).collect()
    seen = {c: {r[c] for r in rows if r.split == "train"} - {None} for c in columns}
    want = [(r.position, c, r[c], r[c] if r[c] in seen[c] else "unknown") for r in rows if r.split != "train" for c in columns]
    assert counted(FJ.sanitize_categories(spark, small).collect()) == counted(want)


def test_unknown_is_the_last_entry_once(spark):
    rows = [(str(i), dt.datetime(2024, 1, 1 + i), None, a, b) for i, (a, b) in enumerate([("x", "unknown"), (None, "y"), ("x", None), ("w", "y")])]
    df = spark.createDataFrame(rows, "ticket_id string, created_at timestamp, updated_at timestamp, a string, b string")
    got = {(r.column, r.value): (r["index"], r.num_classes, r.rows) for r in E.category_dictionary(df, ["a", "b"], needs_unknown=True).collect()}
    assert got == {("a", "x"): (0, 3, 2), ("a", "w"): (1, 3, 1), ("a", "unknown"): (2, 3, 0), ("b", "unknown"): (0, 2, 1), ("b", "y"): (1, 2, 2)}
    assert E.category_dictionary(df.limit(0), ["a", "b"], needs_unknown=True).count() == 0
