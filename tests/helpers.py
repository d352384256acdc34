import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import functions as F

TABLES = ["ticket_records", "ticket_json", "online_docs", "ticket_scores", "category_tree", "field_domains"]


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif len(df) and type(df[c].iloc[0]) is dt.date:
            df[c] = pd.to_datetime(df[c])
    return df


def _missing(v) -> bool:
    if isinstance(v, (list, tuple, dict)) or hasattr(v, "__len__") and not isinstance(v, str):
        return False
    return bool(pd.isna(v))


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str], rel=1e-9):
    s, d = _norm(spark_pdf), _norm(duck_pdf)
    assert list(s.columns) == list(d.columns)
    assert len(s) == len(d)
    s = s.sort_values(keys, na_position="first").reset_index(drop=True)
    d = d.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in d.columns:
        for i, (a, b) in enumerate(zip(s[c], d[c])):
            an, bn = _missing(a), _missing(b)
            if an or bn:
                assert an and bn, (c, i, a, b)
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, i, a, b)
            else:
                assert str(a) == str(b), (c, i, a, b)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def rows_by_task(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
