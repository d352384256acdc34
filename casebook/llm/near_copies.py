"""Near copies: consistent weighted samples of TF-IDF shingles, banded and verified."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.shared import few_texts_at_once, read_corpus, saved

U64 = np.uint64
#: A pair with similarity 0.8 shares a band with probability 1 - (1 - 0.8**3)**10 = 0.9992.
BANDS, ROWS = 10, 3
SIZE = BANDS * ROWS
SHINGLE, SIMILAR = 5, 0.8
#: Samples that two documents must share to be compared in full: 3.8 deviations below 0.8.
AGREE = round(SIZE * 0.8 - 3.8 * (SIZE * 0.16) ** 0.5)
#: Bytes of texts of a band that are compared with as many others in a task, and shingles at a time.
BLOCK, ITEMS = 2 << 20, 4_096
#: The share of documents from which on a shingle is common.
COMMON = 1 / 200
#: The least weight of a shingle. Lower ones would let a few changed words part the members of a
#: large group of copies, whose shingles are common for that very reason.
LEAST = 0.8


@dataclass
class Weights:
    """Inverse document frequency of common shingles; all others weigh 1.

    From 1 in 1 / COMMON documents on, the weight falls with the logarithm of the frequency.
    """

    keys: np.ndarray
    idf: np.ndarray

    def of(self, shingles: np.ndarray, times: np.ndarray) -> np.ndarray:
        out = times.astype(float)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
            out *= np.where(self.keys[at] == shingles, self.idf[at], 1.0)
        return out


def shingled(buf: np.ndarray, off: np.ndarray):
    """(text, shingle, times) of each text's distinct shingles, sorted by both.

    A text with fewer words than a shingle has one of all its words.
    """
    starts, ends, by_text = ta.words(buf, off, ta.SPACES)
    words = ta.word_hashes(buf, starts, ends)
    count = np.diff(by_text)
    hashes = ta.PrefixHashes(words)
    many = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), many)
    at = by_text[text] + np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    key = hashes.ranges(at, np.minimum(at + SHINGLE, by_text[text + 1]))
    order = np.argsort(key, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    key = key[order]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])]) if len(key) else np.zeros(0, int)
    return text[new], key[new], np.diff(np.append(new, len(key)))


def frequencies(keys: np.ndarray | None):
    """Document frequencies within a batch: of the given shingles, or of those in COMMON / 2 of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = ta.flat(batch.column(0))
            found = []
            for _, _, some, at in ta.pieces(buf, off):
                key = shingled(some, at)[1]
                if keys is not None:
                    k = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    key = key[keys[k] == key]
                found.append(key)
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                if keys is None:
                    often = n >= COMMON / 2 * batch.num_rows
                    key, n = key[often], n[often]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return run


def common_weights(texts: DataFrame) -> Weights:
    """Count the shingles that are common among all texts.

    The counts that batches leave out add up to less than COMMON / 2 of all texts, so what a common
    shingle has left reaches COMMON / 2. No more than 2 / COMMON times the mean number of shingles
    of a text can reach that; these are counted again, exactly.
    """
    total = texts.count()
    counts = "shingle long, n long"
    least = COMMON / 2 * total
    found = texts.select("text").mapInArrow(frequencies(None), counts).groupBy("shingle").agg(F.sum("n").alias("n")).where((F.col("n") >= least) & (F.col("n") > 1))
    keys = np.sort(found.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(U64))
    if not len(keys):
        return Weights(keys, np.zeros(0))
    exact = texts.select("text").mapInArrow(frequencies(keys), counts).groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    keys = exact["shingle"].to_numpy(np.int64).view(U64)
    order = np.argsort(keys)
    idf = np.log(total / exact["n"].to_numpy(float)) / np.log(1 / COMMON)
    return Weights(keys[order], np.clip(idf, LEAST, 1.0)[order])


class Sampler:
    """Improved consistent weighted sampling.

    A shingle of weight w gets, from its own random r, c and b, the level t = floor(ln w / r + b)
    and the value ln c - r (t - b + 1); the least value is the sample, known by shingle and level.
    Two sets agree in a sample with the probability of their weighted Jaccard similarity. The
    random numbers come from tables of 2**16 entries, so the usual weight 1 costs one lookup.
    """

    def __init__(self):
        rng = np.random.default_rng(5)
        shape = (SIZE, 1 << 16)
        self.r, self.c, self.b = rng.gamma(2, size=shape), np.log(rng.gamma(2, size=shape)), rng.random(shape)
        self.turns = rng.integers(1, 2**63, SIZE, dtype=U64) * U64(2) + U64(1)
        self.plain = [self.ordered(self.c[k] - self.r[k] * (np.floor(self.b[k]) - self.b[k] + 1)) for k in range(SIZE)]

    @staticmethod
    def ordered(values: np.ndarray) -> np.ndarray:
        """Floats as integers in the same order, in the upper half of 64 bits."""
        bits = values.astype(np.float32).view(np.int32).astype(np.int64)
        return (np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000)).astype(U64) << U64(32)

    def samples(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of SIZE 32-bit samples for each run of shingles that begins at ``starts``."""
        out = np.empty((len(starts), SIZE), np.int32)
        low = shingles & U64(0xFFFFFFFF)
        odd = np.flatnonzero(weights != 1.0)
        logs = np.log(weights[odd])
        for k in range(SIZE):
            at = (shingles * self.turns[k]) >> U64(48)
            key = self.plain[k][at] | low
            if len(odd):
                r, c, b = (x[k][at[odd]] for x in (self.r, self.c, self.b))
                level = np.floor(logs / r + b)
                moved = ta.mix(level.astype(np.int64).view(U64)) >> U64(32)
                key[odd] = self.ordered(c - r * (level - b + 1)) | (low[odd] ^ np.where(level == 0, U64(0), moved))
            out[:, k] = (np.minimum.reduceat(key, starts) & U64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
        return out


_sampler: list[Sampler] = []


def signed(weights):
    """(doc_id, text) to (doc_id, bytes of the text, samples); texts without words have no samples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _sampler:
            _sampler.append(Sampler())
        for batch in batches:
            buf, off = ta.flat(batch.column(1))
            for i, j, some, at in ta.pieces(buf, off):
                text, key, times = shingled(some, at)
                starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, int)
                samples = _sampler[0].samples(key, weights.value.of(key, times), starts) if len(starts) else np.zeros((0, SIZE), np.int32)
                has = np.bincount(text[starts], minlength=j - i) if len(starts) else np.zeros(j - i, int)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(has * SIZE)].astype(np.int32)), pa.array(samples.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(np.diff(at)), lists], names=["doc_id", "size", "samples"])

    return run


def middle(samples: np.ndarray) -> int:
    """The row that agrees most with the most frequent sample of each column, such as the original of many copies."""
    some = samples[:: 1 + len(samples) // 1000]
    if len(some) < 3:
        return 0
    ranked = np.sort(some, axis=0)
    new = np.ones(ranked.shape, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    since = np.arange(len(some))[:, None] - np.maximum.accumulate(np.where(new, np.arange(len(some))[:, None], 0), axis=0)
    usual = ranked[since.argmax(0), np.arange(SIZE)]
    return int((samples == usual).sum(1).argmax())


def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (band, doc_id, samples) sorted by band, to pairs (a, b, agree) that agree in enough samples.

    The middle document of a band leads it. Documents that are not near any leader choose another
    one among themselves. Leaders are kept while a band goes on in the next batch.
    """
    band, leaders = None, []
    for batch in batches:
        keys, docs = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        samples = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        two = cuts[1:-2][np.diff(cuts)[1:-1] == 2]  # whole bands of two, at once
        same = (samples[two] == samples[two + 1]).sum(1)
        near = same >= AGREE
        out = [(docs[two[near]], docs[two[near] + 1], same[near])]
        for s, e in zip(cuts.tolist(), cuts[1:].tolist()):
            if e - s == 2 and 0 < s and e < len(keys):
                continue
            before = leaders if keys[s] == band else []
            band, leaders, todo = keys[s], list(before), np.arange(s, e)
            while len(todo):
                lead = todo[middle(samples[todo])]
                same = (samples[todo] == samples[lead]).sum(1)
                near = same >= AGREE
                out.append((np.full(near.sum(), docs[lead]), docs[todo[near]], same[near]))
                todo = todo[~near]
                old = [(d, int((x == samples[lead]).sum())) for d, x in before]
                old = [(d, n) for d, n in old if n >= AGREE]
                out.append(([docs[lead]] * len(old), [d for d, _ in old], [n for _, n in old]))
                if not old:
                    leaders.append((docs[lead], samples[lead]))
        a, b, same = (np.concatenate(x).astype(np.int64) for x in zip(*out))
        keep = a != b
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (a, b, same)], names=["a", "b", "agree"])


def alike(side: np.ndarray, docs: np.ndarray, roots: np.ndarray, doc: np.ndarray, key: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Links (2 x n) between documents of different groups, one for each two groups.

    ``doc``, ``key`` and ``weight`` list the shingles of all documents, a repeated one under a new key
    each time, so what two documents share is a product of matrices. Side -1 meets side 1, and side 0
    meets itself.
    """
    _, item, times = np.unique(key, return_inverse=True, return_counts=True)
    total = np.bincount(doc, weight, len(docs))
    common = np.cumsum(times > 1) - 1
    width = int(common[-1]) + 1 if len(common) else 0
    kept = np.flatnonzero(times[item] > 1)
    kept = kept[np.argsort(common[item[kept]], kind="stable")]
    column = common[item[kept]]
    left, right = (np.flatnonzero(side <= 0), np.flatnonzero(side >= 0))
    shared = np.zeros((len(left), len(right)))
    for first in range(0, width, ITEMS):
        some = slice(*np.searchsorted(column, [first, first + ITEMS]))
        has = np.zeros((len(docs), min(ITEMS, width - first)))
        has[doc[kept[some]], column[some] - first] = np.sqrt(weight[kept[some]])
        shared += has[left] @ has[right].T
    near = shared >= SIMILAR * (total[left][:, None] + total[right] - shared) - 1e-9
    i, j = np.nonzero(near & (roots[left][:, None] != roots[right]))
    i, j = left[i], right[j]
    groups = np.stack([np.minimum(roots[i], roots[j]), np.maximum(roots[i], roots[j])])
    one = np.unique(groups, axis=1, return_index=True)[1] if len(i) else i
    return docs[np.stack([i[one], j[one]])]


def crossed(weights):
    """Rows (cell, side, doc_id, root, text) sorted by cell to links (a, b) between different groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts = None, []

        def links() -> pa.RecordBatch:
            side, docs, roots = (np.concatenate([p[k] for p in parts]) for k in range(3))
            before = np.cumsum([0, *(len(p[1]) for p in parts)])
            doc = np.concatenate([p[3] + n for p, n in zip(parts, before)])
            a, b = alike(side, docs, roots, doc, *(np.concatenate([p[k] for p in parts]) for k in (4, 5)))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            cells, sides, docs, roots = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            buf, off = ta.flat(batch.column(4))
            for i, j, some, at in ta.pieces(buf, off):
                text, key, times = shingled(some, at)
                weight = weights.value.of(key, np.ones(len(key)))
                number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                text, weight = np.repeat(text, times), np.repeat(weight, times)
                key = ta.mix(np.repeat(key, times) + number.astype(U64))
                cuts = np.flatnonzero(np.r_[True, cells[i + 1: j] != cells[i: j - 1], True]) + i
                at = np.searchsorted(text, cuts - i)
                for s, e, p, q in zip(cuts.tolist(), cuts[1:].tolist(), at.tolist(), at[1:].tolist()):
                    if cells[s] != cell and parts:
                        yield links()
                        parts = []
                    cell = cells[s]
                    parts.append((sides[s:e], docs[s:e], roots[s:e], text[p:q] + i - s, key[p:q], weight[p:q]))
        if parts:
            yield links()

    return run


def across(bands: DataFrame, roots: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """Links (a, b) between documents that share a band but are in different groups.

    The largest group of a band isn't compared with itself: its documents meet only the others. Both
    are dealt into blocks of limited size, and each two blocks that meet are a cell, so a large band
    has many tasks. Each cell gets its texts once, however many pairs they make.
    """
    members = bands.drop("samples").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    sizes = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("n", "root", "size")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = lambda size: F.ceil(size / F.lit(BLOCK))
    # A band of two has been compared.
    mixed = sizes.where("n > 2 and n > most.n").select("band", F.col("most.root").alias("host"), blocks(F.col("size") - F.col("most.size")).alias("others"), blocks(F.col("most.size")).alias("hosts"))
    spread, guest = F.xxhash64("doc_id", "band"), F.col("root") != F.col("host")
    dealt = members.join(mixed, "band").withColumn("block", F.when(guest, F.pmod(spread, "others")).otherwise(F.col("others") + F.pmod(spread, "hosts")))
    meets = F.sequence(F.lit(0).cast("long"), F.when(guest, F.col("others") + F.col("hosts")).otherwise(F.col("others")) - 1)
    dealt = dealt.withColumn("other", F.explode(meets))
    cells = dealt.select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "doc_id", "root")
    rows = cells.join(texts, "doc_id").select("cell", "side", "doc_id", "root", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(crossed(weights), "a long, b long")


def compared(weights):
    """(a, b, text of a, text of b) to the pairs whose weighted Jaccard similarity is high enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            both = [ta.flat(whole.column(k)) for k in (2, 3)]
            for i, j, _, _ in ta.pieces(both[0][0][:0], both[0][1] + both[1][1]):
                sides = []
                for buf, off in both:
                    pair, key, times = shingled(buf[off[i]: off[j]], off[i: j + 1] - off[i])
                    sides.append((pair, key, weights.value.of(key, times)))
                pair, key, weight = (np.concatenate(x) for x in zip(*sides))
                order = np.lexsort((key, pair))
                pair, key, weight = pair[order], key[order], weight[order]
                same = np.flatnonzero((key[1:] == key[:-1]) & (pair[1:] == pair[:-1]))
                shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), j - i)
                total = np.bincount(pair, weight, j - i) - shared
                keep = pa.array(shared >= SIMILAR * total - 1e-9)
                yield pa.RecordBatch.from_arrays([whole.column(k).slice(i, j - i).filter(keep) for k in (0, 1)], names=["a", "b"])

    return run


def components(links: DataFrame) -> DataFrame:
    """(node, root) with the least node of each connected component, by alternating stars.

    Each round hangs every node's larger neighbours, then its smaller ones, on its least neighbour.
    """
    links = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(least.select("u", "m")).distinct()
        small = saved(small)
        if not links.exceptAll(small).take(1) and not small.exceptAll(links).take(1):
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        links = small


def near_copies(documents: DataFrame) -> DataFrame:
    """The group of near copies of each document: doc_id, copy_of and group_id.

    ``copy_of`` is the least id with the same text. Different texts are linked when the weighted
    Jaccard similarity of their five-word shingles is 0.8 or more; ``group_id`` is the least id
    that links lead to. A null text is in no group but its own; texts without words are grouped
    only if equal. Repeated rows get the same result each.
    """
    spark = documents.sparkSession
    texts = few_texts_at_once(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    digest = [F.xxhash64("text").alias("h"), F.crc32("text").alias("c"), F.octet_length("text").alias("n")]
    whole = saved(texts.select("doc_id", *digest))
    first = saved(whole.groupBy("h", "c", "n").agg(F.min("doc_id").alias("copy_of")))
    weights = spark.sparkContext.broadcast(common_weights(texts))
    samples = texts.mapInArrow(signed(weights), "doc_id long, size long, samples array<int>").where(F.size("samples") > 0)
    samples = saved(samples.join(first.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    keys = F.array(*[F.xxhash64(F.lit(b), F.slice("samples", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    bands = samples.select(F.posexplode(keys).alias("number", "band"), "doc_id", "size", "samples").drop("number")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = bands.join(shared, "band")
    ordered = bands.select("band", "doc_id", "samples").repartition("band").sortWithinPartitions("band", F.xxhash64("band", "doc_id"))
    pairs = saved(ordered.mapInArrow(paired, "a long, b long, agree long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "agree").distinct())

    # Only documents that share a band can be linked; their texts are looked up once.
    some = saved(texts.join(bands.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    def verified(chosen: DataFrame) -> DataFrame:
        left, right = (some.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
        return saved(chosen.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compared(weights), "a long, b long"))

    # Leaders join most groups with few pairs, first the best pair of each document. Then whatever still
    # stands apart is compared with all it shares a band with.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("agree", -F.col("a"))).alias("a")).select("a", "b")
    links = verified(best)
    roots = components(links)
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    rest = pairs.join(best, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
    links = links.union(verified(saved(rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))))
    roots = components(links)
    further = saved(across(bands, roots, some, weights))
    if further.take(1):
        roots = components(links.union(further))

    found = whole.join(first, ["h", "c", "n"]).select("doc_id", "copy_of").join(roots.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    found = found.select("doc_id", "copy_of", F.coalesce("root", "copy_of").alias("group_id"))
    alone = documents.where("doc_id is null or text is null").select(F.col("doc_id").cast("long").alias("doc_id"))
    return found.unionByName(alone.select("doc_id", F.col("doc_id").alias("copy_of"), F.col("doc_id").alias("group_id")))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document of the corpus with the group of its near copies."""
    return near_copies(read_corpus(spark, tables))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id. Null texts all stay."""
    first = near_copies(documents).where("doc_id = group_id").select("doc_id").distinct()
    usual = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    kept = documents.where(usual).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where(~usual)).select(*documents.columns)
