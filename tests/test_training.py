import json
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from casebook.ml import boosting as B
from casebook.ml import models as ML
from casebook.ml import network as N
from casebook.ml.tuning import grid_search
from casebook.plans.common import Tables
from casebook.plans.training_jobs import prepare
from casebook.plans.triage_jobs import ON_ARRIVAL, Classifier, train_triage, triage


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of three classes that depend on two of five features, in part by chance."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 5)) * (rng.random((900, 5)) < 0.7)
    y = np.where(rng.random(900) < 0.1, rng.integers(0, 3, 900), (x[:, 0] > 0).astype(int) + (x[:, 1] > 0.5))
    data = [(int(i % 3), float(label), Vectors.dense(v)) for i, (label, v) in enumerate(zip(y, x))]
    return spark.createDataFrame(data, ["fold", "label", "features"]).persist()


def test_training_stops_after_rounds_without_improvement(spark, rows, tmp_path):
    train, held = rows.where("fold > 0"), rows.where("fold = 0")
    model = B.fit_boosted(train, held, 3, B.BoostedParams(rounds=200, learning_rate=0.5, max_depth=3, patience=4))
    best = int(np.argmin(model.losses))
    assert len(model.trees) == best + 1 and len(model.losses) == best + 5 < 200
    scored = ML.boosted_probabilities(model, held, ["a", "b", "c"]).collect()
    assert all(math.isclose(sum(r.probabilities), 1, abs_tol=1e-9) for r in scored)
    loss = -np.mean([math.log(r.probabilities[int(r.label)]) for r in scored])
    assert math.isclose(loss, min(model.losses), rel_tol=1e-9)
    right = np.mean([r.predicted_label == "abc"[int(r.label)] for r in scored])
    assert right > 0.8 > np.bincount([int(r.label) for r in scored]).max() / len(scored)
    model.save(spark, str(tmp_path / "model"))
    again = ML.boosted_probabilities(B.BoostedModel.load(spark, str(tmp_path / "model")), held, ["a", "b", "c"]).collect()
    assert [r.probabilities for r in again] == [r.probabilities for r in scored]


def test_one_split_equals_brute_force(spark, rows):
    params = B.BoostedParams(rounds=1, max_depth=1, subsample=1.0, feature_subsample=1.0, learning_rate=1.0, l2_penalty=2.0, bins=250)
    trees = B.fit_boosted(rows, None, 3, params).trees
    data = rows.collect()
    x, y = np.stack([r.features.toArray() for r in data]), np.array([r.label for r in data])
    for k in range(3):
        g = 1 / 3 - (y == k)
        worth = lambda some: g[some].sum() ** 2 / (some.sum() * 2 / 9 + 2)
        gain = lambda f, bound: worth(x[:, f] <= bound) + worth(x[:, f] > bound)
        bounds = B.Bins.fit(x, 250).bounds
        best = max(gain(f, b) for f in range(5) for b in bounds[f])
        f, bound = trees.feature[0, k, 0], trees.bound[0, k, 0]
        assert math.isclose(gain(f, bound), best, rel_tol=1e-5)
        left = x[:, f] <= bound
        assert math.isclose(trees.value[0, k, 1], -g[left].sum() / (left.sum() * 2 / 9 + 2), rel_tol=1e-5)


def test_many_tasks_grow_the_same_trees_as_one(rows, monkeypatch):
    params = B.BoostedParams(rounds=3, max_depth=3, subsample=1.0)
    one = B.fit_boosted(rows, None, 3, params).trees
    monkeypatch.setattr(B, "TASK_ROWS", 200)
    many = B.fit_boosted(rows, None, 3, params).trees
    assert (one.feature == many.feature).all() and np.allclose(one.value, many.value, atol=1e-5)


def test_wrong_input_is_an_error(rows):
    with pytest.raises(ValueError, match="empty training"):
        B.fit_boosted(rows.limit(0), None, 3)
    with pytest.raises(ValueError, match="empty validation"):
        B.fit_boosted(rows, rows.limit(0), 3)
    with pytest.raises(ValueError, match="labels"):
        B.fit_boosted(rows, None, 2)


def test_shared_fits_score_like_separate_ones(spark, rows):
    grid = {"rounds": [2, 5], "max_depth": [2], "learning_rate": [0.3], "subsample": [0.9], "feature_subsample": [0.9], "l2_penalty": [0.5, 1.0]}
    table, best = grid_search(spark, rows, grid)
    got = {(r.rounds, r.l2_penalty): r.mean_macro_f1 for r in table.collect()}
    assert sum(r.best for r in table.collect()) == 1 and got[best.rounds, best.l2_penalty] == max(got.values())
    alone, _ = grid_search(spark, rows, {**grid, "rounds": [2], "l2_penalty": [1.0]})
    assert alone.first().mean_macro_f1 == got[2, 1.0]


def test_triage_uses_only_what_is_known_on_arrival(spark, small, tmp_path):
    t = Tables(spark, small)
    folder = train_triage(t, str(tmp_path / "triage"), B.BoostedParams(rounds=5, max_depth=3))
    classifier = Classifier.load(spark, folder)
    bodies = [b.body for b in t("ticket_json").select("body").limit(40).collect()]
    lines = []
    for body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        changed = {k: v if k in ON_ARRIVAL.names else None for k, v in doc.items()} | {"category": "x", "surprise": [1]}
        lines += [body, json.dumps(changed)]
    odd = ["{}", '{"ticket_id": 7, "subject": 3, "region": ["NA"]}', '{"region": "nowhere", "description": null}']
    broken = ["[1]", "{", "3", ""]
    raw = spark.createDataFrame(list(enumerate([*lines, *odd, *broken])), "line_id long, body string")
    got = {r.line_id: r for r in triage(raw, classifier).collect()}
    assert sorted(got) == list(range(len(lines) + 3))
    answer = lambda i: (got[i].predicted_category, got[i].confidence)
    assert all(answer(i) == answer(i + 1) for i in range(0, len(lines), 2))
    assert len({answer(len(lines) + i) for i in range(3)}) == 1 and got[len(lines) + 1].ticket_id is None
    assert {r.predicted_category for r in got.values()} <= set(classifier.features.labels)
    assert all(0 < r.confidence <= 1 for r in got.values())


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(20, 4)), rng.integers(0, 3, 20)
    net = N.Network.start(x.mean(0), x.std(0), 3, N.NetworkParams(hidden=6))
    kept = (rng.random((20, 6)) >= 0.3) / 0.7

    def loss() -> float:
        hidden = np.maximum(net.scaled(x) @ net.into + net.into_bias, 0) * kept
        return -np.log(B.softmax(hidden @ net.out + net.out_bias)[np.arange(20), y]).sum()

    for weight, gradient in zip(net.weights, net.gradient(x, y, kept)):
        for at in np.ndindex(weight.shape):
            before = weight[at]
            weight[at] = before + 1e-6
            more = loss()
            weight[at] = before - 1e-6
            less = loss()
            weight[at] = before
            assert math.isclose((more - less) / 2e-6, gradient[at], rel_tol=1e-4, abs_tol=1e-5)


def test_steps_add_up_gradients_of_all_tasks(rows, monkeypatch):
    params = N.NetworkParams(hidden=8, batch_size=900 * N.BATCH_BLOCKS, learning_rate=0.01, dropout=0.0)
    one = N.Training(rows, 3, params).epoch()
    monkeypatch.setattr(N, "TASK_ROWS", 200)
    many = N.Training(rows, 3, params)
    assert len(many.sizes) > 1 and sum(many.sizes.values()) == 900
    assert all(np.allclose(a, b, atol=1e-9) for a, b in zip(one.weights, many.epoch().weights))


def test_network_learns_and_reloads(spark, rows, tmp_path):
    train, held = rows.where("fold > 0"), rows.where("fold = 0")
    params = N.NetworkParams(hidden=16, epochs=12, batch_size=128, learning_rate=0.02)
    net, history = ML.early_stopping(train, held, ["a", "b", "c"], params)
    scored = ML.network_outputs(net, held, ["a", "b", "c"]).collect()
    loss = -np.mean([math.log(r.probabilities[int(r.label)]) for r in scored])
    assert math.isclose(loss, next(h["val_loss"] for h in history if h["kept"]), rel_tol=1e-9)
    right = np.mean([r.predicted_label == "abc"[int(r.label)] for r in scored])
    assert right > 0.75 > np.bincount([int(r.label) for r in scored]).max() / len(scored)
    net.save(spark, str(tmp_path / "net"))
    again = ML.network_outputs(N.Network.load(spark, str(tmp_path / "net")), held, ["a", "b", "c"]).collect()
    assert [r.logits for r in again] == [r.logits for r in scored]


def test_network_refuses_wrong_input(rows):
    with pytest.raises(ValueError, match="empty training"):
        ML.early_stopping(rows.limit(0), rows, ["a", "b", "c"])
    with pytest.raises(ValueError, match="empty validation"):
        ML.early_stopping(rows, rows.limit(0), ["a", "b", "c"])
    with pytest.raises(ValueError, match="labels"):
        ML.early_stopping(rows, rows, ["a", "b"])
    with pytest.raises(ValueError, match="not trained"):
        ML.network_outputs(None, rows, ["a", "b", "c"])


def test_network_keeps_its_best_epoch(spark, small):
    prep = prepare(Tables(spark, small))
    parts = {r["split"]: r["count"] for r in prep.vectors.groupBy("split").count().collect()}
    assert parts["train"] > parts["validation"] > 0 and parts["test"] > 0
    assert prep.vectors.first()["features"].size == prep.features.width
    net, history = ML.early_stopping(prep.part("train"), prep.part("validation"), prep.classes,
                                     N.NetworkParams(epochs=3, patience=5))
    assert history[0]["improved"] and [h["epoch"] for h in history] == list(range(1, len(history) + 1))
    assert sum(h["kept"] for h in history) == 1
    assert all(math.isfinite(h["val_loss"]) for h in history)
    out = ML.network_outputs(net, prep.part("validation"), prep.classes).select("logits", "predicted_label").collect()
    for r in out:
        best = max(range(len(r["logits"])), key=lambda i: (r["logits"][i], -i))
        assert r["predicted_label"] == prep.classes[best]
