import json
import math

from pyspark.ml.functions import vector_to_array

from casebook.operators import features as FT
from casebook.plans.common import Tables
from casebook.plans.drift_jobs import batch_drift_report, drift


def test_vectors_hold_the_entries_of_the_long_form(spark, small):
    t = Tables(spark, small)
    frame = FT.training_frame(t.requests, t.domains)
    model = FT.fit_features(frame.where("split = 'train'"))
    want = {}
    for r in FT.assemble_long(frame, model).collect():
        want.setdefault(r["position"], {})[r["index"]] = r["value"]
    rows = FT.assemble_vectors(frame, model, ["position"]).select("position", vector_to_array("features").alias("x")).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert len(r["x"]) == model.width
        assert {i: x for i, x in enumerate(r["x"]) if x} == want[r["position"]]


def test_drift_of_made_up_rows(spark, small, tmp_path):
    # Made-up requests: only the region, the satisfaction score and the response count matter.
    base = Tables(spark, small).requests.limit(1).drop("region", "satisfaction_score", "response_count")
    old = spark.createDataFrame([("NA", 3, 1), ("NA", 4, 2), ("EU", None, 3), (None, 3, 4)],
                                "region string, satisfaction_score long, response_count long")
    bodies = [{"region": "NA", "satisfaction_score": "3", "response_count": 3},
              {"region": 7, "satisfaction_score": 3.0, "response_count": 4},
              {"region": "XX", "satisfaction_score": 5}, [1]]
    raw = spark.createDataFrame([(json.dumps(b),) for b in bodies] + [("{broken",)], "body string")
    out = {r["feature"]: r for r in drift(base.crossJoin(old), raw, ["region", "satisfaction_score"], str(tmp_path)).collect()}
    region, score, count = out["region"], out["satisfaction_score"], out["response_count"]
    assert math.isclose(region["distance"], (abs(2 / 3 - 1 / 2) + 1 / 3 + 1 / 2) / 2) and region["new_values"] == 1
    assert region["missing_history"] == 0.25 and math.isclose(region["missing_batch"], 1 / 3)
    assert math.isclose(score["distance"], 1 / 3) and score["new_values"] == 1
    assert count["kind"] == "numeric" and count["distance"] == 0.5 and count["new_values"] is None
    assert out["affected_users"]["distance"] is None and out["affected_users"]["missing_batch"] == 1


def test_drift_covers_every_feature_once(spark, small):
    rows = batch_drift_report(spark, small).collect()
    assert len({r["feature"] for r in rows}) == len(rows) > 20
    assert all(r["distance"] is None or -1e-9 <= r["distance"] <= 1 + 1e-9 for r in rows)
