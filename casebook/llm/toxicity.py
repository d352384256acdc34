"""Toxic spans and document scores by a conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.chain import Chain
from casebook.llm.quality import KEEP_FROM, fold
from casebook.llm.shared import read_corpus
from casebook.sources.tables import read_table

#: Labelled documents to learn from at most, drawn by a hash of their id.
MOST_LABELLED = 20_000
#: Words and word beginnings that count as evidence at most.
MOST_TERMS = 100_000
#: Stretches of words that the field is fitted on: how many at most, and their length.
STRETCHES, STRETCH = 6_000, 48
BEGINNING = 5  #: bytes
SURE = np.log(30.0)  #: log odds from which a term marks a word of a toxic document as toxic

_code = np.arange(256)
_upper = (_code >= 65) & (_code <= 90)
OUTSIDE = (_code < 128) & ~((_code >= 48) & (_code <= 57)) & ~_upper & ~((_code >= 97) & (_code <= 122))
LOWERED = (_code + 32 * _upper).astype(np.uint8)


def terms(buf: np.ndarray, off: np.ndarray):
    """(start, end, offsets by text, hashes of the words, hashes of their beginnings), lower-cased."""
    starts, ends, by_text = ta.words(buf, off, OUTSIDE)
    hashes = ta.PrefixHashes(ta.BYTE_VALUES[LOWERED[buf]])
    begins = hashes.ranges(starts, np.minimum(ends, starts + BEGINNING))
    return starts, ends, by_text, hashes.ranges(starts, ends), begins ^ np.uint64(0x5DEECE66D)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) to the number of clean and toxic documents with each term; term 0 counts all."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False) == 1
        buf, off = ta.flat(batch.column(1))
        for i, j, some, at in ta.pieces(buf, off):
            _, _, by_text, whole, begins = terms(some, at)
            text = np.repeat(np.arange(j - i), np.diff(by_text))
            key, text = np.r_[whole, begins, np.zeros(j - i, np.uint64)], np.r_[text, text, np.arange(j - i)]
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])]
            key, bad = key[new], toxic[i:j][text[new]]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(np.add.reduceat(bad.astype(np.int64), first)), pa.array(np.add.reduceat((~bad).astype(np.int64), first))], names=["term", "toxic", "clean"])


@dataclass
class Lexicon:
    """Log odds of the terms that toxic documents hold far more often, sorted by hash."""

    keys: np.ndarray
    odds: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64(0xFFFFF)] = True

    def evidence(self, *hashes: np.ndarray) -> np.ndarray:
        """Words x kinds of term; a term that isn't listed has none."""
        out = np.zeros((len(hashes[0]), len(hashes)))
        for k, h in enumerate(hashes):
            at = np.flatnonzero(self.maybe[h & np.uint64(0xFFFFF)])
            if len(at):
                found = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
                out[at, k] = np.where(self.keys[found] == h[at], self.odds[found], 0)
        return out


def stretched(lexicon: Lexicon):
    """(label, text) to stretches of evidence, those with some first: a few of each document.

    The last stretch of a text is filled up with words without evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            buf, off = ta.flat(batch.column(1))
            for i, j, some, at in ta.pieces(buf, off):
                _, _, by_text, whole, begins = terms(some, at)
                found = lexicon.evidence(whole, begins)
                labels, rows = [], []
                for t in range(j - i):
                    own = found[by_text[t]: by_text[t + 1]]
                    own = np.concatenate([own, np.zeros((-len(own) % STRETCH, 2))]).reshape(-1, STRETCH * 2)
                    pick = np.argsort(-own.max(1), kind="stable")[:2] if len(own) else []
                    rows.extend(own[pick].tolist())
                    labels.extend([int(toxic[i + t])] * len(pick))
                yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(rows, pa.list_(pa.float64()))], names=["label", "evidence"])

    return run


@dataclass
class Tagger:
    lexicon: Lexicon
    chain: Chain
    slope: float = 1.0
    level: float = 0.0

    def tag(self, buf: np.ndarray, off: np.ndarray):
        """Word starts and ends, offsets by text, and each word's probability of being toxic."""
        parts, shift, words = [], 0, 0
        for i, j, some, at in ta.pieces(buf, off):
            starts, ends, by_text, *hashes = terms(some, at)
            parts.append((starts + off[i], ends + off[i], by_text[:-1] + words, self.chain.potentials(self.lexicon.evidence(*hashes))))
            words += len(starts)
        if not parts:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(1, int), np.zeros(0)
        starts, ends, by_text, toxic = (np.concatenate(x) for x in zip(*parts))
        by_text = np.append(by_text, words)
        return starts, ends, by_text, self.chain.marginals(toxic, by_text)

    def score(self, p: np.ndarray, by_text: np.ndarray) -> np.ndarray:
        """The expected number of toxic words, as a probability that the document is toxic."""
        total = np.r_[0, np.cumsum(np.where(p > 1e-3, p, 0))]
        x = np.log(np.maximum(total[by_text[1:]] - total[by_text[:-1]], 1e-3))
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.level, -700, 700)))


def tagged(tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            buf, off = ta.flat(batch.column(1))
            starts, ends, by_text, p = tagger.value.tag(buf, off)
            hit = np.flatnonzero(p >= 0.5)
            cuts = np.searchsorted(hit, by_text)
            base = np.repeat(off[:-1], np.diff(cuts))
            spans = pa.StructArray.from_arrays([pa.array(starts[hit] - base), pa.array(ends[hit] - base)], ["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans).cast(kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tagger.value.score(p, by_text)), lists], names=["doc_id", "score", "toxic"])

    return run


TAGGED = "doc_id long, score double, toxic array<struct<start: long, end: long>>"


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve through 0/1 outcomes, by Newton steps with a small penalty."""
    a, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w + np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit_tagger(documents: DataFrame, labels: DataFrame) -> Tagger | None:
    """Learn which words are toxic, how they follow each other and what makes a document toxic.

    Words of toxic documents are labelled toxic when a term of theirs hardly occurs in clean ones.
    The field learns from these labels. None is returned without toxic and clean documents.
    """
    spark = documents.sparkSession
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = documents.join(F.broadcast(known), "doc_id").select("label", "text")
    counts = rows.mapInArrow(counted, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 5 or term = 0")
    total = counts.where("term = 0").first()
    if not total or not total.toxic or not total.clean:
        return None
    odds = F.log((F.col("toxic") + 0.5) / F.lit(total.toxic + 1.0)) - F.log((F.col("clean") + 0.5) / F.lit(total.clean + 1.0))
    best = counts.where("term != 0").withColumn("odds", odds).where(F.col("odds") > 2.0).orderBy(F.desc(F.col("odds") * F.col("toxic")), "term").limit(MOST_TERMS).toPandas()
    keys = best.term.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    if not len(keys):
        return None
    lexicon = Lexicon(keys[order], best.odds.to_numpy(float)[order])
    parts = rows.mapInArrow(stretched(lexicon), "label int, evidence array<double>")
    parts = parts.orderBy(F.desc(F.col("label")), F.xxhash64("evidence")).limit(STRETCHES // 2).union(parts.where("label = 0").orderBy(F.xxhash64("evidence")).limit(STRETCHES // 2)).toPandas()
    if not len(parts):
        return None
    evidence = np.stack(parts.evidence).reshape(-1, STRETCH, 2)
    chain = Chain.fit(evidence, (evidence.max(2) >= SURE) & (parts.label.to_numpy() == 1)[:, None])
    tagger = Tagger(lexicon, chain)
    scored = rows.select(F.col("label").cast("long").alias("label"), "text").mapInArrow(tagged(spark.sparkContext.broadcast(tagger)), TAGGED).select("doc_id", "score").toPandas()
    p = np.clip(scored.score.to_numpy(), 1e-12, 1 - 1e-12)
    tagger.slope, tagger.level = calibrate(np.log(p / (1 - p)), scored.doc_id.to_numpy(float))
    return tagger


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each whole text is toxic, and the byte offsets of its toxic words.

    ``labels`` has doc_id and label (1 toxic, 0 clean); at most ``MOST_LABELLED`` rows are used.
    Returns doc_id, score and toxic, one row for each row. A null text is empty and scores as
    the mildest text does. Without labels of both kinds every score is 0.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tagger = fit_tagger(texts, labels)
    if tagger is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<struct<start: long, end: long>>").alias("toxic"))
    return texts.mapInArrow(tagged(documents.sparkSession.sparkContext.broadcast(tagger)), TAGGED)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest tests the scores."""
    labels = read_table(spark, tables, "labels").where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(read_corpus(spark, tables), labels)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
