"""Find stretches of text that repeat themselves, such as loops of generated text, and cut them to one round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.grammar import Grammar

U64 = np.uint64
#: The least number of words of a run.
LEAST = 12
#: Candidates that are extended at once.
AT_ONCE = 1 << 19
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def candidates(x: np.ndarray, text: np.ndarray, longest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) on harmonic grids where a run may lie, in portions.

    A run of period q has 2q words at least, so it holds two neighbouring places of the grid 0, q,
    2q, ... and the same word at both. As LEAST - q and q words in a row agree with those q further
    on, six do, and so do three from the place on or up to it. Of the places within one run only the
    first is given: at the others, the q words before equal the q words from there on. ``longest``
    are the lengths of the texts, which are sorted with the longest first.
    """
    hashes = ta.PrefixHashes(x)
    three = ta.mix(ta.mix(x[:-2] + U64(3) * x[1:-1]) + U64(5) * x[2:])
    last = len(three) - 1
    held: list[tuple[np.ndarray, int]] = []

    def chosen() -> tuple[np.ndarray, np.ndarray]:
        at, q = np.concatenate([at for at, _ in held]), np.repeat([q for _, q in held], [len(at) for at, _ in held])
        ahead = (three[np.minimum(at, last)] == three[np.minimum(at + q, last)]) & (at + q <= last)
        back = np.maximum(at - 2, 0)
        keep = (text[at] == text[at + q]) & (ahead | (three[back] == three[np.minimum(back + q, last)]))
        at, q = at[keep], q[keep]
        new = hashes.ranges(np.maximum(at - q, 0), at) != hashes.ranges(at, np.minimum(at + q, len(x)))
        return at[new | (at == 0)], q[new | (at == 0)]

    size = 0
    periods = np.arange(int(longest[0]) // 2 + 1)
    ends = np.cumsum(longest + 1)[np.searchsorted(-longest, -np.maximum(LEAST, 2 * periods), "right") - 1].tolist()
    for q in periods[1:].tolist():
        grid = x[: ends[q]: q]
        at = (grid[1:] == grid[:-1]).nonzero()[0]
        if len(at):
            held.append((at * q, q))
            size += len(at)
        if size >= AT_ONCE:
            yield chosen()
            held, size = [], 0
    if size:
        yield chosen()


def runs_of(words: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run in texts of word hashes, in this order.

    The texts are joined by symbols of which each occurs once, so no run goes on into the next
    text. Grammars of the joined texts and of their reverse give how far a candidate extends.
    """
    lengths = np.diff(off)
    order = np.argsort(-lengths, kind="stable")
    order = order[: np.searchsorted(-lengths[order], -LEAST, "right")]
    none = np.zeros(0, np.int64)
    if not len(order):
        return none, none, none, none
    size = lengths[order]
    begin = np.cumsum(size + 1) - size - 1
    text = np.repeat(np.arange(len(order)), size + 1)
    at = np.arange(len(text)) - begin[text]
    ends = at == size[text]
    x = np.empty(len(text), U64)
    x[~ends] = words[(off[order][text] + at)[~ends]]
    x[ends] = ta.mix(np.arange(len(order), dtype=U64) + U64(0xD1B54A32D192ED03))
    ahead, behind = Grammar(x), Grammar(x[::-1].copy())
    found = [np.zeros((3, 0), np.int64)]
    for i, q in candidates(x, text, size):
        start = i - behind.extensions(len(x) - i, len(x) - i - q)
        end = i + q + ahead.extensions(i, i + q)
        long = end - start >= np.maximum(LEAST, 2 * q)
        found.append(np.stack([start, end, q])[:, long])
    start, end, q = np.concatenate(found, axis=1)
    by = np.lexsort((q, end, start))
    start, end, q = start[by], end[by], q[by]
    # A run is also found with multiples of its period; the least one comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[new], end[new], q[new]
    doc = text[start]
    source, start, length = order[doc], start - begin[doc], end - start
    by = np.lexsort((q, start, source))
    return source[by], start[by], length[by], q[by]


def collapser(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to what FOUND describes."""
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        buf, off = ta.flat(batch.column(1))
        for i, j, some, at in ta.pieces(buf, off):
            lo, hi, by_text = ta.words(some, at, ta.SPACES)
            text, start, length, period = runs_of(ta.word_hashes(some, lo, hi), by_text)
            first = by_text[text] + start
            left = np.flatnonzero(~ta.spans_to_mask(first + period, first + length, len(lo)))
            raw = some.tobytes()
            words = [raw[p:q] for p, q in zip(lo[left].tolist(), hi[left].tolist())]
            cut = np.searchsorted(left, by_text).tolist()
            kept = pa.array([b" ".join(words[p:q]) for p, q in zip(cut, cut[1:])], pa.binary())
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(j - i + 1)).astype(np.int32)), runs).cast(kind)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(np.diff(by_text)), lists, kept], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with only the first round of each.

    A run is a stretch of 12 words or more, and of two periods or more, in which words one period
    apart are the same; it reaches as far as that holds, and its period is the least one.
    ``documents`` has doc_id and text. Returns doc_id, n_words, runs (start and length in words, and
    period; by start, then period) and collapsed (UTF-8, words joined by one space).

    Words are runs without white space. A null or empty text has none. Texts are judged alone, so
    repeated rows and rows without doc_id get their own results.
    """
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(collapser, FOUND)


def run_report(documents: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of the collapsed text.

    Equally long runs rank by start, then period; without a run these columns are null.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    top = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    found = collapse_runs(documents).withColumn("top", top).withColumn("period", -F.col("top.period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), "period",
        F.expr("1000 * top.length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
