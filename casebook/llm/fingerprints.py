"""Fingerprints of documents that can be added, subtracted and compared without the texts."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta

U64 = np.uint64
#: A fingerprint has so many lanes, each a sum modulo 2**32.
LANES = 192
SALTS = np.random.default_rng(13).integers(1, 2**63, LANES // 64, dtype=U64)
#: One word in so many ends a paragraph, so that texts of few lines can be compared too.
WORDS = 8
LINE_END = 10


def paragraphs(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every paragraph: a line without its line end, or a part of one.

    Lines are cut after words that their own hash chooses, so equal passages are cut alike.
    """
    edge = np.zeros(len(buf) + 1, bool)
    edge[off] = True
    edge[np.flatnonzero(buf == LINE_END) + 1] = True
    hashes = ta.PrefixHashes(ta.BYTE_VALUES[buf])
    starts, ends, _ = ta.words(buf, off, ta.SPACES)
    cuts = ends[hashes.ranges(starts, ends) % U64(WORDS) == 0]
    cuts = cuts[cuts < len(buf)]
    edge[cuts[buf[cuts] != LINE_END]] = True
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    return np.searchsorted(off, start, "right") - 1, hashes.ranges(start, end - (buf[end - 1] == LINE_END))


def sums(buf: np.ndarray, off: np.ndarray) -> np.ndarray:
    """One row of lanes for each text: the sum of a vector of 1 and -1 for each of its paragraphs.

    The vector of a paragraph comes from its hash. Sums don't depend on the order, and two texts
    differ by the vectors of the paragraphs that only one of them has.
    """
    out = np.zeros((len(off) - 1, LANES), np.int32)
    text, key = paragraphs(buf, off)
    if len(text):
        bits = np.unpackbits(ta.mix(ta.mix(key)[:, None] ^ SALTS).view(np.uint8).reshape(len(key), -1), axis=1)
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        count = np.diff(np.append(first, len(text)))
        out[text[first]] = 2 * np.add.reduceat(bits, first, axis=0, dtype=np.int32) - count[:, None]
    return out


def encoded(vectors: np.ndarray) -> list[str]:
    return [base64.b64encode(v.tobytes()).decode() for v in vectors.astype("<i4")]


def decoded(fingerprints: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), "<i4").reshape(-1, LANES)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to its new name.

    Other columns stay. Equal texts have equal fingerprints; so have texts with the same lines in
    another order. A null text is an empty one, which has no paragraphs and the sum 0.
    """
    kept = [c for c in df.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(kept), batch.num_columns):
                buf, off = ta.flat(batch.column(k))
                found.append(pa.array([x for _, _, some, at in ta.pieces(buf, off) for x in encoded(sums(some, at))], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *found], names=[*kept, *columns.values()])

    schema = df.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return df.select(*kept, *columns).mapInArrow(run, schema)


def added(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of the lines of both: what inserting lines into a text makes of it."""
    return F.pandas_udf(lambda x, y: pd.Series(encoded(decoded(x) + decoded(y))), "string")(a, b)


def without(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of ``a`` after the lines of ``b`` are deleted from it."""
    return F.pandas_udf(lambda x, y: pd.Series(encoded(decoded(x) - decoded(y))), "string")(a, b)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of two texts is the same, from 0 to 1, judged by their fingerprints alone.

    This estimates twice the paragraphs in common over those of both, where one that occurs n
    times counts n**2 times. Equal fingerprints give 1; texts with nothing in common give 0 to
    about 0.15 by chance.
    """

    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        u, v = decoded(x).astype(float), decoded(y).astype(float)
        both = (u * u).sum(1) + (v * v).sum(1)
        return pd.Series(np.where(both > 0, np.clip(2 * (u * v).sum(1) / np.maximum(both, 1), 0, 1), 1.0))

    return F.pandas_udf(run, "double")(a, b)
