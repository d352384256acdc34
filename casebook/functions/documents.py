"""Whole-row JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.contract import DOUBLE_FIELDS, FIELD_NAMES, TIMESTAMP_FIELDS
from casebook.functions.timestamps import format_iso


def row_to_json(fields=None) -> Column:
    """The row as one JSON object with every field, nulls kept.

    Timestamps become ISO text with a ``+0000`` offset; a NaN double becomes
    JSON null (NaN is not valid JSON); list items that are null are kept.
    """
    fields = FIELD_NAMES if fields is None else fields
    cols = []
    for f in fields:
        c = F.col(f)
        if f in TIMESTAMP_FIELDS:
            c = format_iso(c)
        elif f in DOUBLE_FIELDS:
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def row_hash(schema: T.StructType, seed: int = 0) -> Column:
    """A 64-bit hash of all columns in which a null counts by its place.

    Spark's own row hash skips nulls, so a value would hash alike in either of two neighbouring columns.
    """
    values = [F.to_json(F.col(f.name)) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name) for f in schema]
    return F.xxhash64(*values, F.array(*[F.col(f.name).isNull() for f in schema]), F.lit(seed))
