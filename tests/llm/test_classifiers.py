import itertools
import zlib

import numpy as np
import pytest

from casebook.llm.chain import Chain
from casebook.llm.quality import quality_scores, score_quality
from casebook.llm.toxicity import score_toxicity, toxicity_scores


def brute_marginals(chain, toxic):
    """Sum over all state sequences."""
    moves = {(0, 1): chain.moves[0], (1, 0): chain.moves[1], (1, 1): chain.moves[2], (0, 0): 0.0}
    total, on = 0.0, np.zeros(len(toxic))
    for states in itertools.product((0, 1), repeat=len(toxic)):
        weight = np.exp(sum(moves[p] for p in zip((0, *states), states))) * np.prod([t if s else 1 for t, s in zip(toxic, states)])
        total += weight
        on += weight * np.array(states)
    return on / total


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    chain = Chain(np.array([1.0]), 0.0, np.array([-1.0, 0.3, 0.8]))
    lengths = [5, 0, 8, 1, 5]
    off = np.r_[0, np.cumsum(lengths)]
    toxic = np.exp(rng.normal(size=off[-1]))
    got = chain.marginals(toxic, off)
    for a, b in zip(off, off[1:]):
        assert np.allclose(got[a:b], brute_marginals(chain, toxic[a:b]) if b > a else [])
    evidence = rng.normal(size=(3, 6, 1))
    single, pairs = chain.expected(evidence.reshape(-1, 1), np.arange(0, 19, 6), 6)
    assert np.allclose(single, chain.marginals(chain.potentials(evidence.reshape(-1, 1)), np.arange(0, 19, 6)))


@pytest.mark.parametrize(("job", "column", "folds", "held"), [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)])
def test_held_out_accuracy(spark, data_root, job, column, folds, held):
    tables = f"{data_root}/sf0.1"
    got = job(spark, tables).toPandas().set_index("doc_id")
    assert len(got) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    assert all(h == (zlib.crc32(str(i).encode()) % folds == held) for i, h in got.held_out.items())
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas().dropna().set_index("doc_id")
    both = labels.join(got[got.held_out], how="inner")
    for value in (0, 1):
        own = both[both[column] == value]
        assert (own.predicted == value).mean() >= 0.9, (value, (own.predicted == value).mean())


def test_toxicity_is_learnt_from_short_texts(spark):
    """Made-up comments of six words; "vile" stands for an offending word."""
    rows = [(i, f"a{i % 7} b{i % 11} c{i % 13} {'vile' if i % 2 else 'kind'} d{i % 5} e{i % 3}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, label int")
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in got)
    texts = dict(rows)
    assert {texts[r.doc_id][w.start: w.end] for r in got for w in r.toxic} == {"vile"}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    some = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, label int")
    for score in (score_quality, score_toxicity):
        for labels in (none, some):
            got = score(rows, labels).toPandas()
            assert len(got) == 4 and got.score.between(0, 1).all()
        assert score(rows.where("false"), some).count() == 0
