"""Token ids of a corpus as Parquet lists that can be read by document, by page or by column."""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm import textarrays as ta
from casebook.llm.shared import few_texts_at_once
from casebook.session import checkpoint_root
from casebook.sources.tables import read_table

#: Token ids fit one dictionary page, so they are stored as packed indexes into it; the other
#: columns are delta encoded. Small pages with a page index let a reader fetch a few documents.
FILE_FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}
TOKENS = "doc_id long, part int, before long, n_tokens long, tokens array<int>"
#: Words whose ids a Python worker remembers.
MOST_WORDS = 1_000_000
#: Words with other signs than letters that are encoded in one call; longer calls take more time for each word.
LEARN_TOGETHER = 100
#: Bytes of text that are encoded together; a word is looked up once in them.
ENCODE_BYTES = 2 << 20

_models: dict[int, tuple] = {}


class WordEncoder:
    """Encode texts with a tokenizer that never joins text across white space, each word once.

    Words are split at ASCII white space, which such a tokenizer drops itself, and before a mark that
    follows an ASCII letter or digit, if the tokenizer always splits there. So a word is learnt once,
    whatever mark comes after it. Words and their ids are kept in Arrow arrays, which take a fraction
    of the memory of Python objects, and are found by a hash and then compared.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        marks = {m for m in string.punctuation if self.splits_before(m)}
        self.kinds = bytes(1 if b < 128 and chr(b).isalnum() else 2 if chr(b) in marks else 0 for b in range(256))
        self.spell = self.spelling()
        # The first entry is no word, so that there is always one to compare with.
        self.words, self.ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())
        self.hashes, self.places = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.used, self.turn = np.zeros(1, np.int32), 0

    @property
    def known(self) -> set[bytes]:
        """The words whose ids are remembered."""
        return {w.encode() for w in self.words[1:].to_pylist()}

    def spelling(self) -> Callable[[pa.Array], pa.Array] | None:
        """How words of ASCII letters reach the model, if they do so whole: in lower case or unchanged."""
        normal, split, letters = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, 2 * string.ascii_letters
        if split is None or any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        pieces = [p for p, _ in split.pre_tokenize_str(normal.normalize_str(letters) if normal else letters)]
        return pc.ascii_lower if pieces == [letters.lower()] else (lambda words: words) if pieces == [letters] else None

    def splits_before(self, mark: str) -> bool:
        """Whether a mark after a letter or digit begins a new piece. No mark of an added token does."""
        split = self.tokenizer.pre_tokenizer
        if split is None or any(mark in t.content for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        return all([span for _, span in split.pre_tokenize_str(before + mark)] == [(0, 1), (1, 2)] for before in "a1")

    def learn(self, letters: pa.Array, others: pa.Array) -> pa.Array:
        """Little-endian 32-bit ids of each word: words of ASCII letters from the model, others from the whole tokenizer."""
        tokenize, ids, sizes = self.tokenizer.model.tokenize, [], []
        for word in self.spell(letters).to_pylist() if len(letters) else []:
            found = [t.id for t in tokenize(word)]
            ids += found
            sizes.append(len(found))
        for i in range(0, len(others), LEARN_TOGETHER):
            some = others[i: i + LEARN_TOGETHER].to_pylist()
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            ids += found.ids
            sizes += np.diff(np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts)).tolist()
        ends = 4 * np.cumsum([0, *sizes], dtype=np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.array(ids, "<u4"))])

    def forget(self) -> None:
        """Keep the half of the words that occurred last."""
        keep = np.zeros(len(self.words), bool)
        keep[np.argsort(-self.used, kind="stable")[: MOST_WORDS // 2]] = keep[0] = True
        self.words, self.ids, self.used = self.words.filter(pa.array(keep)), self.ids.filter(pa.array(keep)), self.used[keep]
        left = keep[self.places]
        self.hashes, self.places = self.hashes[left], (np.cumsum(keep) - 1)[self.places[left]]

    def look_up(self, words: pa.Array) -> pa.Array:
        """Little-endian 32-bit ids of each of some distinct words."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        buf, off = ta.flat(words)
        hashes = ta.word_hashes(buf, off[:-1], off[1:])
        places = self.places[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
        new = np.flatnonzero(~pc.equal(self.words.take(pa.array(places)), words).to_numpy(zero_copy_only=False))
        if len(new):
            direct = pc.ascii_is_alpha(words.take(pa.array(new))).to_numpy(zero_copy_only=False) & (self.spell is not None)
            letters, others = words.take(pa.array(new[direct])), words.take(pa.array(new[~direct]))
            new = np.r_[new[direct], new[~direct]]
            places[new] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, letters, others])
            self.ids = pa.concat_arrays([self.ids, self.learn(letters, others)])
            self.used = np.r_[self.used, np.zeros(len(new), np.int32)]
            new = new[np.argsort(hashes[new])]
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.places = np.insert(self.hashes, at, hashes[new]), np.insert(self.places, at, places[new])
        self.turn += 1
        self.used[places] = self.turn
        return self.ids.take(pa.array(places))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the n + 1 offsets of the texts among them."""
        buf, off = ta.flat(texts)
        kinds = np.frombuffer(buf.tobytes().translate(self.kinds), np.uint8)
        cuts = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
        apart, off = np.insert(buf, cuts, ord(" ")), off + np.searchsorted(cuts, off)
        lists = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(off), pa.py_buffer(apart)]).view(pa.large_string()))
        found = lists.flatten().dictionary_encode()
        ids, ends = ta.flat(self.look_up(found.dictionary).take(found.indices))
        by_text = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        return ids.view("<i4"), ends[by_text] // 4


def encoder(model, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(model.value.encode())
        if key not in _models:
            _models.clear()
            _models[key] = WordEncoder(model.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i, j, _, _ in ta.pieces(*ta.flat(batch.column(1)), ENCODE_BYTES):
                n = j - i
                ids, at = _models[key].encode(batch.column(1).slice(i, n))
                ids = np.insert(ids, at[1:], end)
                at += np.arange(n + 1)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, n), pa.array(np.full(n, part, np.int32)), pa.array(before + at[:-1]), pa.array(np.diff(at)), lists], names=["doc_id", "part", "before", "n_tokens", "tokens"])
                before += int(at[-1])

    return run


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | Path, end: int) -> str:
    """Encode every whole text, close it with the id ``end`` and write it in ascending doc_id order.

    ``tokenizer`` is a tokenizers file whose pre-tokenizer drops white space. A null text has the
    end id alone; rows without a doc_id come first; equal ids keep any order among themselves.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    ordered = few_texts_at_once(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoder(model, end), TOKENS).write.options(**FILE_FORMAT).parquet(folder)
    return folder


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before each one.

    Only the counts are read to place documents; ``tokens`` is read when it is asked for. The offsets
    are broadcast, as they have one row for each written part, and so the tokens are not shuffled.
    """
    rows = spark.read.schema(TOKENS).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written part
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "tokens")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        crc = [zlib.crc32(values[4 * a: 4 * b]) for a, b in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and report where each document's ids lie and their checksum."""
    folder = f"{checkpoint_root(spark)}/llm/{uuid.uuid4().hex}"
    write_tokens(read_table(spark, tables, "documents"), folder, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    return read_tokens(spark, folder).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
