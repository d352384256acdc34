import math
import random

from pyspark.sql import functions as F

from casebook.functions.documents import row_to_json
from casebook.functions.timestamps import format_iso, parse_utc_text


def python_metric(x: float) -> str:
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    s = f"{x:.6f}".rstrip("0").rstrip(".")
    return s or "0"


def test_parse_utc_text(spark):
    # Made-up raw timestamp texts.
    cases = {
        "2025-09-29T09:01:28.950831Z": "2025-09-29 09:01:28.950831",
        "2025-09-29T09:01:28+02:00": "2025-09-29 07:01:28",
        "2025-09-29 09:01:28": "2025-09-29 09:01:28",
        "2025-09-29T09:01:28.1234567+0000": "2025-09-29 09:01:28.123456",
        "2025-02-30T09:01:28Z": None,
        "29/09/2025 09:01": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select("s", F.date_format(parse_utc_text(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("p")).collect()
    for r in rows:
        want = cases[r["s"]]
        if want is None:
            assert r["p"] is None
        else:
            got = r["p"].rstrip("0").rstrip(".")
            assert got == want.rstrip("0").rstrip("."), (r["s"], r["p"])


def test_format_iso_truncates(spark):
    df = spark.sql("select timestamp'2024-01-01 01:02:03.999' as t, cast(null as timestamp) as n")
    r = df.select(format_iso(F.col("t")), format_iso(F.col("n"))).first()
    assert r[0] == "2024-01-01T01:02:03+0000" and r[1] is None


def test_row_to_json_keeps_nulls_and_maps_nan(spark, small):
    import json

    df = spark.read.parquet(f"{small}/ticket_records.parquet").limit(20)
    docs = [json.loads(r[0]) for r in df.select(row_to_json()).collect()]
    assert all(len(d) == 60 for d in docs)
    one = spark.read.parquet(f"{small}/ticket_records.parquet").withColumn(
        "resolution_time_hours", F.lit(float("nan"))).limit(1)
    assert json.loads(one.select(row_to_json()).first()[0])["resolution_time_hours"] is None
