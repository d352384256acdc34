"""Nearest vectors by multi-index hashing: learned binary codes, substring tables, exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.shared import saved
from casebook.sources.tables import read_table

#: Vectors that the codes are fitted on, and that the search radius is measured on.
SAMPLE, TRIALS = 10_000, 200
#: Queries sent to the executors at a time, and vectors indexed together in a task.
QUERY_BLOCK, INDEX_BLOCK = 4096, 16_384
ROTATIONS = 2
FOUND = "query_id long, vec_id long, score double"


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the most common length as rows, and their positions; unusable ones are left out."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    usable = lengths[lengths > 0]
    width = int(np.bincount(usable).argmax()) if len(usable) else 0
    rows = np.flatnonzero(lengths == width) if width else np.zeros(0, int)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), width)
    good = np.isfinite(values).all(1) & values.any(1)
    return values[good], rows[good]


@dataclass
class Codes:
    """Signs of rotated vectors. Each rotation is fitted to lie close to its signs."""

    turns: list[np.ndarray]
    radius: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, recall: float) -> Codes:
        rng = np.random.default_rng(11)
        norm = sample / np.linalg.norm(sample, axis=1)[:, None]
        turns = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
            for _ in range(30):
                u, _, v = np.linalg.svd(norm.T @ np.sign(norm @ turn))
                turn = u @ v
            turns.append(turn)
        out = cls(turns)
        codes = out.encode(sample)
        away = []
        for i in range(min(TRIALS, len(sample))):
            d = ((sample - sample[i]) ** 2).sum(1)
            d[i] = np.inf
            near = np.argsort(d)[: min(k, len(sample) - 1)]
            away.extend(hamming(codes[near], codes[i]))
        out.radius = int(np.ceil(np.quantile(away, recall))) if away else 8 * codes.shape[1]
        return out

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, the substrings of the index."""
        return np.concatenate([np.packbits(vectors @ t > 0, axis=1) for t in self.turns], axis=1)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


class SubstringIndex:
    """For each substring of the codes, the rows by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[r], np.arange(257)) for c, r in zip(codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits.

        Some substring of such a row differs in at most radius / substrings bits, so only those
        values are looked up, and the rows found are checked in full.
        """
        found = np.zeros(len(self.codes), bool)
        values = np.arange(256, dtype=np.uint8)
        for rows, starts, part in zip(self.rows, self.starts, code):
            near = np.flatnonzero(np.bitwise_count(values ^ part) <= radius // len(code))
            sizes = starts[near + 1] - starts[near]
            at = np.repeat(starts[near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found[rows[at]] = True
        rows = np.flatnonzero(found)
        return rows[hamming(self.codes[rows], code) <= radius]


def searcher(block, k: int):
    """Each query's k nearest of every block of vectors in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, radius, query_ids, queries = block.value
        query_codes = codes.encode(queries)

        def search(ids, vectors):
            index, out = SubstringIndex(codes.encode(vectors)), []
            for q, v, c in zip(query_ids, queries, query_codes):
                rows = index.within(c, radius)
                rows = rows[ids[rows] != q]
                d = np.sqrt(((vectors[rows] - v) ** 2).sum(1))
                if len(d) > k:
                    close = np.flatnonzero(d <= np.partition(d, k - 1)[k - 1])
                    rows, d = rows[close], d[close]
                best = np.lexsort((ids[rows], d))[:k]
                out.append((np.full(len(best), q), ids[rows][best], d[best]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "vec_id", "score"])

        held, n = [], 0
        for batch in batches:
            vectors, rows = matrix(batch.column(1))
            same = vectors.shape[1] == queries.shape[1]
            if len(rows) and same:
                held.append((batch.column(0).to_numpy(zero_copy_only=False)[rows], vectors))
                n += len(rows)
            if n >= INDEX_BLOCK:
                yield search(*(np.concatenate(x) for x in zip(*held)))
                held, n = [], 0
        if held:
            yield search(*(np.concatenate(x) for x in zip(*held)))

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance, the query's own row left out.

    Both tables have vec_id and embedding. Codes are fitted on ``SAMPLE`` vectors; the Hamming
    radius is the one that holds ``recall`` of their true neighbours. Every vector is indexed, and
    queries go to the executors in blocks. A query with fewer than k vectors in its radius is
    searched again without one. Vectors that are null, zero, of another length than most, or hold
    null or non-finite values take no part. Ties go to the smaller vec_id.

    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null and embedding is not null")
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null and embedding is not null")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    sample, _ = matrix(sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks))
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = Codes.fit(sample, k, recall)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(some: DataFrame, radius: int) -> DataFrame | None:
        got = some.toArrow()
        if not got.num_rows:
            return None
        found, rows = matrix(got["embedding"].combine_chunks())
        if not len(rows) or found.shape[1] != sample.shape[1]:
            return None
        ids = got["vec_id"].to_numpy()[rows]
        block = spark.sparkContext.broadcast((codes, radius, ids, found))
        hits = vectors.mapInArrow(searcher(block, k), FOUND).distinct()
        return saved(hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    blocks = -(-queries.count() // QUERY_BLOCK)
    out = []
    for b in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b)
        hits = search(some, codes.radius)
        if hits is None:
            continue
        full = hits.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
        out.append(hits.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi"))
        again = search(some.join(full, "vec_id", "left_anti"), 8 * len(codes.turns) * sample.shape[1])
        if again is not None:
            out.append(again)
    if not out:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, out).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest of all vectors for every hundredth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
