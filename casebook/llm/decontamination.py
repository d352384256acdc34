"""Find and cut benchmark passages in training texts, by an FM-index over each batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.fmindex import FMIndex
from casebook.llm.shared import read_corpus
from casebook.llm.toxicity import LOWERED, OUTSIDE
from casebook.sources.tables import read_table

#: Benchmark text that is sent to the executors at a time; more takes more passes over the corpus.
BLOCK_BYTES = 8 << 20
SPANS = "array<struct<start: long, end: long>>"


def lowered_words(buf: np.ndarray, off: np.ndarray):
    """Start and end byte of each word, offsets by text, and hashes without regard to A-Z or a-z."""
    starts, ends, by_text = ta.words(buf, off, OUTSIDE)
    return starts, ends, by_text, ta.PrefixHashes(ta.BYTE_VALUES[LOWERED[buf]]).ranges(starts, ends)


@dataclass
class Phrases:
    """Windows of a block of benchmark items, over the numbers of their own words."""

    words: np.ndarray  #: sorted hashes; word k has number k + 1
    pairs: np.ndarray  #: neighbours in some window, as one sorted number
    windows: dict[int, np.ndarray]  #: by length
    items: dict[int, list[list[str]]]  #: of each window
    maybe: np.ndarray = field(init=False)

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words & np.uint64(0xFFFFF)] = True

    @classmethod
    def of(cls, items: list[tuple[str, str]], length: int) -> Phrases | None:
        texts = [(t or "").encode() for _, t in items]
        off = np.cumsum([0, *map(len, texts)])
        _, _, by_text, hashes = lowered_words(np.frombuffer(b"".join(texts), np.uint8), off)
        if not len(hashes):
            return None
        words, number = np.unique(hashes, return_inverse=True)
        found: dict[int, dict[tuple, set]] = {}
        for (item, _), a, b in zip(items, by_text, by_text[1:]):
            own = (number[a:b] + 1).tolist()
            size = min(length, len(own))
            for s in range(len(own) - size + 1 if own else 0):
                found.setdefault(size, {}).setdefault(tuple(own[s: s + size]), set()).add(item)
        windows = {n: np.array(list(w), np.int64).reshape(-1, n) for n, w in found.items()}
        pairs = [w[:, :-1].ravel() * (len(words) + 1) + w[:, 1:].ravel() for w in windows.values()]
        return cls(words, np.unique(np.concatenate(pairs)), windows, {n: [sorted(s) for s in w.values()] for n, w in found.items()})

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        k = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        out[at] = np.where(self.words[k] == hashes[at], k + 1, 0)
        return out

    def search(self, hashes: np.ndarray, by_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first word, length, window length, window) of every occurrence.

        Only runs of words that follow each other in some item can hold a window; the index is
        built over these.
        """
        number = self.numbers(hashes)
        linked = np.zeros(len(number) + 1, bool)  # to the word before
        key = number[:-1] * (len(self.words) + 1) + number[1:]
        both = np.flatnonzero((number[:-1] > 0) & (number[1:] > 0))
        if len(self.pairs):
            k = np.minimum(np.searchsorted(self.pairs, key[both]), len(self.pairs) - 1)
            linked[both[self.pairs[k] == key[both]] + 1] = True
        linked[by_text] = False
        starts = np.flatnonzero((number > 0) & ~linked[:-1])
        lengths = np.diff(np.append(np.flatnonzero(~linked), len(number)))[np.searchsorted(np.flatnonzero(~linked), starts)] if len(starts) else starts
        long = lengths >= min(self.windows)
        starts, lengths = starts[long], lengths[long]
        none = np.zeros(0, np.int64)
        if not len(starts):
            return none, none, none, none
        sizes = lengths + 1  # a 0 closes each run
        ends = np.cumsum(sizes)
        at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
        text = np.where(np.isin(np.arange(ends[-1]), ends - 1, assume_unique=True), 0, number[np.minimum(at, len(number) - 1)])
        index, out = FMIndex(text), []
        for n, windows in self.windows.items():
            low, high = index.count(windows)
            times = high - low
            which = np.repeat(np.arange(len(windows)), times)
            rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            out.append((at[index.locate(rows)], np.full(len(rows), n), np.full(len(rows), n), which))
        return tuple(np.concatenate(x) for x in zip(*out))


def finder(phrases, carry: int):
    """Add what a block of items hits to rows of (..., text, n_words, hit, items)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in ta.small_batches(batches, carry):
            buf, off = ta.flat(batch.column(carry))
            parts, words = [], 0
            for i, j, some, at in ta.pieces(buf, off):
                _, _, by_text, hashes = lowered_words(some, at)
                parts.append((by_text[:-1] + words, hashes))
                words += len(hashes)
            by_text = np.append(np.concatenate([p[0] for p in parts]), words)
            first, length, size, which = phrases.value.search(np.concatenate([p[1] for p in parts]), by_text)
            old = batch.column(carry + 2)
            owner = np.repeat(np.arange(batch.num_rows), old.value_lengths().to_numpy(zero_copy_only=False))
            a, b = (old.flatten().field(k).to_numpy(zero_copy_only=False) + by_text[owner] for k in (0, 1))
            hit = ta.spans_to_mask(np.r_[first, a].astype(np.int64), np.r_[first + length, b].astype(np.int64), words)
            before, here, edge = np.r_[False, hit], np.r_[hit, False], np.zeros(words + 1, bool)
            edge[by_text] = True
            a, b = np.flatnonzero(here & (~before | edge)), np.flatnonzero(before & (~here | edge))
            base = by_text[np.searchsorted(by_text, a, "right") - 1]
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(a, by_text).astype(np.int32)), pa.StructArray.from_arrays([pa.array(a - base), pa.array(b - base)], ["start", "end"])).cast(kind)
            items = [set(x) for x in batch.column(carry + 3).to_pylist()]
            text = np.searchsorted(by_text, first, "right") - 1
            for t, n, w in set(zip(text.tolist(), size.tolist(), which.tolist())):
                items[t].update(phrases.value.items[n][w])
            yield pa.RecordBatch.from_arrays([*batch.columns[: carry + 1], pa.array(np.diff(by_text)), spans, pa.array([sorted(x) for x in items], pa.list_(pa.string()))], names=batch.schema.names)

    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Add n_words, hit (merged spans in words) and items (ids) to each document.

    A word is hit when it lies in any occurrence of ``length`` consecutive words of an item, or of
    a whole item that has fewer. Words are runs of letters and digits; A-Z equals a-z. ``documents``
    keeps its columns, of which text must be one; columns called n_words, hit or items are replaced.
    Null texts and items have no words. Items go to the executors in blocks of ``BLOCK_BYTES``.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("text", "n_words", "hit", "items")]
    rows = documents.select(*kept, "text", F.size(F.array()).cast("long").alias("n_words"), F.array().cast(SPANS).alias("hit"), F.array().cast("array<string>").alias("items"))
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for b in range(blocks):
        phrases = Phrases.of([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()], length)
        if phrases is None:
            phrases = Phrases(np.array([1], np.uint64), np.zeros(0, np.int64), {1: np.array([[1]])}, {1: [[]]})
        rows = rows.mapInArrow(finder(spark.sparkContext.broadcast(phrases), len(kept)), rows.schema)
    return rows


def cutter(carry: int):
    """Take the hit words out of texts, from the first to the last byte of each span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(carry).to_pylist(), batch.column(carry + 2).to_pylist()
            for k, own in enumerate(spans):
                if own:
                    raw = texts[k].encode()
                    starts, ends, *_ = lowered_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                    cuts = [0, *(int(x) for s in own for x in (starts[s["start"]], ends[s["end"] - 1])), len(raw)]
                    texts[k] = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
            yield pa.RecordBatch.from_arrays([*batch.columns[:carry], pa.array(texts, pa.string())], names=batch.schema.names[: carry + 1])

    return run


def cut_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The same documents with every benchmark passage cut out of their texts; order of columns kept."""
    names = {c: f"{c} of the document" for c in ("n_words", "hit", "items") if c in documents.columns}
    found = find_passages(documents.withColumnsRenamed(names), benchmark, length)
    carry = found.columns.index("text")
    schema = found.select(*found.columns[: carry + 1]).schema
    return found.mapInArrow(cutter(carry), schema).withColumnsRenamed({new: old for old, new in names.items()}).select(*documents.columns)


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and from which items."""
    found = find_passages(read_corpus(spark, tables).select("doc_id", "text"), read_table(spark, tables, "benchmark"))
    n_hit = F.aggregate("hit", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
