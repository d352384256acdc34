"""Find every window of N symbols that already occurs earlier in a corpus, without moving all windows.

Window starts that share the least hash of a K-symbol part form a block. Equal windows have equal
parts, so they always lie in blocks with the same part hash, and only blocks are shuffled:

* a block whose whole stretch occurs earlier is repeated in full;
* a block that shares its part, but not its stretch, with another block is cut into finer blocks
  by a larger K, until K = N compares single windows;
* every other block holds no repeated window.

Copies within a task's batch are settled there, so a passage copied a million times crosses the
network once per batch. Parts that a sample shows to be very common are spread by stretch instead
of by part and always go on to the finer level, so no key gathers in one task; the sample never
changes results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.shared import saved

U64 = np.uint64
#: Bits of ``place``: start symbol, number of windows, kind.
COUNT_BITS, KIND_BITS = 20, 2
MOST_WINDOWS = (1 << COUNT_BITS) - 1
OPEN, KNOWN, CERTAIN = 0, 1, 2  #: not settled; a repeat found in its batch; surely shares its part
BLOCKS = "part long, stretch int, doc_id long, base long, place long"
SPANS = "doc_id long, base long, start long, count long, repeated boolean"


@dataclass(frozen=True)
class Windows:
    """What is compared: ``parts`` are the K of each level, the last being the window's size."""

    parts: tuple[int, ...]
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    same_document: bool

    @property
    def size(self) -> int:
        return self.parts[-1]


def byte_symbols(buf, off):
    """Bytes as symbols: (values, offsets by text, start byte and end byte of each symbol)."""
    at = np.arange(len(buf) + 1)
    return ta.BYTE_VALUES[buf], off, at[:-1], at[1:]


def word_symbols(buf, off):
    starts, ends, by_text = ta.words(buf, off, ta.SPACES)
    return ta.word_hashes(buf, starts, ends), by_text, starts, ends


def parts_held_twice(parts: np.ndarray, least: np.ndarray, a: np.ndarray, width: int) -> np.ndarray:
    """Which blocks, by their first window, hold their part at two places, as periodic texts do.

    Only such a block can hold the same window twice. The two places are at most ``width`` apart,
    and no part between them is the least of any window.
    """
    twice = np.zeros(len(a), bool)
    edge = np.zeros(width - 1, U64)
    chosen = np.flatnonzero(ta.sliding(np.concatenate([edge, least, edge]), width, np.maximum) == parts)
    near = (parts[chosen[1:]] == parts[chosen[:-1]]) & (np.diff(chosen) <= width)
    left, right = chosen[:-1][near], chosen[1:][near]
    at = np.maximum(np.searchsorted(a, left - width + 1, "right") - 1, 0)
    end = np.searchsorted(a, right, "right")
    while len(at):
        same = least[a[at]] == parts[left]
        twice[at[same]] = True
        at = at + 1
        more = at < end
        at, end, left = at[more], end[more], left[more]
    return twice


def blocks_of(x: np.ndarray, off: np.ndarray, part: int, size: int, within: bool):
    """(text, first window, windows, part hash, stretch hash, holds a part twice) of each block."""
    lengths = np.diff(off)
    long = np.flatnonzero(lengths >= size)
    if not len(long):
        return None
    hashes = ta.PrefixHashes(x)
    parts = hashes.windows(part)
    width = size - part + 1
    least = ta.sliding(parts, width)
    first = np.zeros(len(least), bool)
    first[1:] = least[1:] != least[:-1] if width > 1 else True
    first[off[long]] = True
    inside = ta.spans_to_mask(off[long], off[long + 1] - size + 1, len(least))
    stops = off[long + 1] - size + 1
    first[stops[stops < len(least)]] = True
    a = np.flatnonzero(first & inside)
    cuts = np.append(np.flatnonzero(first), len(least))
    b = cuts[np.searchsorted(cuts, a, "right")]
    if (b - a).max() > MOST_WINDOWS:  # very long periodic stretches
        pieces = -(-(b - a) // MOST_WINDOWS)
        order = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = np.repeat(b, pieces)
        a = np.repeat(a, pieces) + order * MOST_WINDOWS
        b = np.minimum(a + MOST_WINDOWS, end)
    twice = np.zeros(len(a), bool)
    if within and width > 1:
        twice = parts_held_twice(parts, least, a, width)
    whole = ta.PrefixHashes(x, ta.BASES[1]).ranges(a, b + size - 1) if width == 1 else hashes.ranges(a, b + size - 1)
    text = np.searchsorted(off, a, "right") - 1
    return text, a - off[text], b - a, least[a], whole, twice


def emitter(windows: Windows, part: int, common: np.ndarray):
    """Blocks of each text, with copies inside a batch already settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            base = batch.column(1).to_numpy(zero_copy_only=False)
            buf, off = ta.flat(batch.column(2))
            found = []
            for i, _, some, at in ta.pieces(buf, off):
                x, by_text, _, _ = windows.symbols(some, at)
                if len(x) >= windows.size and (got := blocks_of(x, by_text, part, windows.size, windows.same_document)):
                    found.append((got[0] + i, *got[1:]))
            if not found:
                continue
            text, start, count, key, stretch, twice = (np.concatenate(c) for c in zip(*found))
            doc, start = ids[text], start + base[text]
            kind = np.where(twice & windows.same_document, CERTAIN, OPEN)
            both = key ^ ta.mix(stretch)
            order = np.lexsort((start, doc, both))
            new = np.r_[True, both[order][1:] != both[order][:-1]]
            lead = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            later = doc[order] > doc[lead]
            if windows.same_document:
                later |= (doc[order] == doc[lead]) & (start[order] > start[lead])
            kind[order[later]] = KNOWN
            if len(common):
                hot = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
                kind[hot & (kind == OPEN)] = CERTAIN
                key = np.where(hot, both, key)
            key = np.where(kind == KNOWN, ta.mix(doc.astype(U64) + start.astype(U64)), key)
            place = (start << (COUNT_BITS + KIND_BITS)) | (count << KIND_BITS) | kind
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array((stretch >> U64(32)).astype(np.uint32).view(np.int32)), pa.array(doc), pa.array(base[text]), pa.array(place)], names=["part", "stretch", "doc_id", "base", "place"])

    return run


def resolver(windows: Windows, last: bool):
    """Judge blocks sorted by part, stretch, document and place; the last stretch waits for what follows it."""

    def spans(cols, rows, repeated) -> pa.RecordBatch:
        _, _, doc, base, place = (c[rows] for c in cols)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, base, place >> (COUNT_BITS + KIND_BITS), place >> KIND_BITS & MOST_WINDOWS, repeated)], names=["doc_id", "base", "start", "count", "repeated"])

    def judge(cols, before):
        """Which blocks are repeats, which stay open, and where the last stretch begins."""
        part, stretch, doc, _, place = cols
        start = place >> (COUNT_BITS + KIND_BITS)
        new = np.r_[True, (part[1:] != part[:-1]) | (stretch[1:] != stretch[:-1])]
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        lead = heads[group]
        repeat = doc > doc[lead]
        if windows.same_document:
            repeat |= (doc == doc[lead]) & (start > start[lead])
        same = part[heads][1:] == part[heads][:-1]
        shared = np.r_[before == part[0], same] | np.r_[same, False]
        return repeat, ~repeat & (shared[group] | (place & 3 == CERTAIN)) & (not last), heads[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            known = cols[4] & 3 == KNOWN
            yield spans(cols, known, np.ones(known.sum(), bool))
            cols = [c[~known] for c in cols]
            if held:
                cols = [np.concatenate(c) for c in zip(held, cols)]
            if not len(cols[0]):
                continue
            repeat, open_, done = judge(cols, before)
            ended = np.arange(len(repeat)) < done
            out = repeat | open_ & ended
            yield spans(cols, out, repeat[out])
            before = cols[0][done - 1] if done else before
            held = [c[~repeat & ~ended] for c in cols]
        if held:
            _, open_, _ = judge(held, before)
            yield spans(held, open_, np.zeros(open_.sum(), bool))

    return run


def common_parts(texts: DataFrame, windows: Windows, part: int, share: float = 0.02, most: int = 10_000) -> np.ndarray:
    """Part hashes that hold a visible share of a sample's blocks; at most ``most`` of them."""
    none = np.zeros(0, U64)
    sample = texts.sample(share, seed=7).mapInArrow(emitter(windows, part, none), BLOCKS)
    top = sample.groupBy("part").count().where("count >= 20").orderBy(F.desc("count"), "part").limit(most)
    return np.sort(np.array([r[0] for r in top.collect()], np.int64).view(U64))


def stretches(windows: Windows):
    """Cut out the symbols of unsettled blocks, for the next level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, base = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            buf, off = ta.flat(batch.column(2))
            lists, starts, counts = batch.column(3), batch.column(3).flatten(), batch.column(4).flatten()
            starts, counts = starts.to_numpy(zero_copy_only=False), counts.to_numpy(zero_copy_only=False)
            per = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
            for i, j, some, at in ta.pieces(buf, off):
                _, by_text, begin, end = windows.symbols(some, at)
                text = np.repeat(np.arange(i, j), np.diff(per[i: j + 1]))
                s, c = starts[per[i]: per[j]], counts[per[i]: per[j]]
                first = by_text[text - i] + s - base[text]
                lo, hi = begin[first], end[first + c + windows.size - 2]
                raw = some.tobytes()
                body = [raw[p:q] for p, q in zip(lo.tolist(), hi.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(s), pa.array(body, pa.binary())], names=["doc_id", "base", "body"])

    return run


def repeated_windows(documents: DataFrame, windows: Windows) -> DataFrame:
    """Spans (doc_id, start, count) of window starts whose window occurs earlier.

    ``documents`` has doc_id (long, not null) and body (text or bytes). Texts shorter than a
    window and nulls have no windows. Fully repeated rows get the same spans and do not count as
    earlier than each other.
    """
    texts = documents.select("doc_id", F.lit(0).cast("long").alias("base"), "body")
    found = []
    for part in windows.parts:
        last = part == windows.size
        common = np.zeros(0, U64) if last else common_parts(texts, windows, part)
        blocks = texts.mapInArrow(emitter(windows, part, common), BLOCKS)
        ordered = blocks.repartition("part").sortWithinPartitions("part", "stretch", "doc_id", "place")
        spans = saved(ordered.mapInArrow(resolver(windows, last), SPANS))
        found.append(spans.where("repeated").select("doc_id", "start", "count"))
        if not last:
            unsettled = spans.where("not repeated").groupBy("doc_id", "base").agg(F.collect_set(F.struct("start", "count")).alias("open"))
            cut = texts.join(unsettled, ["doc_id", "base"]).select("doc_id", "base", F.col("body").cast("binary").alias("body"), F.col("open.start").alias("starts"), F.col("open.count").alias("counts"))
            texts = saved(cut.mapInArrow(stretches(windows), "doc_id long, base long, body binary"))
    return reduce(DataFrame.unionByName, found)


KEPT = "doc_id long, kept binary, length long, removed array<struct<start: long, end: long>>"


def remover(windows: Windows, glue: bytes | None):
    """Take the symbols under repeated windows out of whole texts; the rest is joined by ``glue``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            buf, off = ta.flat(batch.column(1))
            lists = batch.column(2)
            per = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
            begin, count = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
            for i, j, some, at in ta.pieces(buf, off):
                _, by_text, lo, hi = windows.symbols(some, at)
                start = np.repeat(by_text[:-1], np.diff(per[i: j + 1])) + begin[per[i]: per[j]]
                gone = ta.spans_to_mask(start, start + count[per[i]: per[j]] + windows.size - 1, int(by_text[-1]))
                before, here = np.r_[False, gone], np.r_[gone, False]
                edge = np.zeros(len(here), bool)
                edge[by_text] = True
                a, b = np.flatnonzero(here & (~before | edge)), np.flatnonzero(before & (~here | edge))
                base = by_text[np.searchsorted(by_text, a, "right") - 1]
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(a, by_text).astype(np.int32)), pa.StructArray.from_arrays([pa.array(a - base), pa.array(b - base)], ["start", "end"])).cast(kind)
                if glue is None:
                    left = some[~gone]
                    cut = np.r_[0, np.cumsum(~gone)][by_text]
                    kept = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(cut.astype(np.int32)), pa.py_buffer(left)])
                else:
                    raw = some.tobytes()
                    left = np.flatnonzero(~gone)
                    words = [raw[p:q] for p, q in zip(lo[left].tolist(), hi[left].tolist())]
                    cut = np.searchsorted(left, by_text).tolist()
                    kept = pa.array([glue.join(words[p:q]) for p, q in zip(cut, cut[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), kept, pa.array(np.diff(by_text)), removed], names=["doc_id", "kept", "length", "removed"])

    return run


def without_repeats(documents: DataFrame, windows: Windows, glue: bytes | None = None) -> DataFrame:
    """Each document's text without the symbols that a repeated window covers, and what was removed.

    ``documents`` has doc_id and text. Returns doc_id, kept (bytes), length (symbols of the whole
    text) and removed (maximal half-open spans in symbols). Rows without a doc_id take no part in
    the comparison and keep their text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("body"))
    spans = repeated_windows(texts.where("doc_id is not null and body is not null"), windows)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "count")).alias("open"))
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "body", F.col("open.start").alias("starts"), F.col("open.count").alias("counts"))
    return joined.mapInArrow(remover(windows, glue), KEPT)
