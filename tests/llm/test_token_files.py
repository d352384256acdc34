import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer, models, pre_tokenizers

from casebook.llm import token_files as files
from casebook.llm.token_files import WordEncoder, read_tokens, token_files, write_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up odd texts.
ODD = ["", " ", None, "Don't  STOP\tnow\n", "é ́x", "ΑΣ ΟΔΟΣ", "a b c\x1cd\x85e", "x" * 5000, "<|endoftext|> a<|endoftext|>b", "日本 語!?", "1234 5,6", "İstanbul ǅ ﬁ"]


def test_words_encode_as_whole_texts(data_root):
    whole = Tokenizer.from_file(MODEL)
    texts = [t or "" for t in ODD]
    texts += [t or "" for t in pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist()]
    ids, at = WordEncoder(open(MODEL).read()).encode(pa.array(texts))
    for text, a, b in zip(texts, at, at[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_a_word_is_learnt_once_whatever_mark_follows():
    encoder, whole = WordEncoder(open(MODEL).read()), Tokenizer.from_file(MODEL)
    texts = ["zebra zebra. (zebra) zebra?! zebra's zebra'so 'sy", "zebra, zebra... e\u0301. x<|endoftext|>. 3.5%", "zebra;"]
    ids, at = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert {w for w in encoder.known if b"zebra" in w} == {b"zebra", b"(zebra"}


def test_remembered_words_take_little_memory():
    encoder = WordEncoder(open(MODEL).read())
    encoder.encode(pa.array(["first"]))
    texts = pa.array([" ".join(f"{'abcdefghij'[n % 10]}{n:x}" for n in range(i, i + 1000)) for i in range(0, 60_000, 1000)])
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    encoder.encode(texts)
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert len(encoder.known) > 60_000 and taken < 100 * 60_000


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr(files, "MOST_WORDS", 6)
    encoder, whole = WordEncoder(open(MODEL).read()), Tokenizer.from_file(MODEL)
    for text in ["one two three Four", "one five six été", "one seven 8 nine's", None, "two Three été one", "ONE TWO ten", " "]:
        ids, at = encoder.encode(pa.array([text, "one"]))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in (text, "one")]
    assert b"one" in encoder.known and b"seven" not in encoder.known
    assert encoder.encode(pa.array([None, " "]))[1].tolist() == [0, 0, 0]


def test_words_that_share_a_hash_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(files.ta, "word_hashes", lambda buf, starts, ends: (ends - starts).astype(np.uint64))
    encoder, whole = WordEncoder(open(MODEL).read()), Tokenizer.from_file(MODEL)
    for text in ["cat dog", "dog cow cat", "cow"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_capitals_stay_where_the_tokenizer_keeps_them():
    cased = Tokenizer(models.WordLevel({"End": 0, "end": 1}, unk_token="end"))
    cased.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert WordEncoder(cased.to_str()).encode(pa.array(["End end End"]))[0].tolist() == [0, 1, 0]


def test_texts_reach_python_in_small_batches(spark, tmp_path):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "10000")
        write_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), str(tmp_path / "tokens"), MODEL, 2)
        assert int(spark.conf.get(name)) <= 2000
    finally:
        spark.conf.set(name, before)


def test_marks_stay_where_the_tokenizer_keeps_them():
    joined = Tokenizer(models.WordLevel({"end.": 0, "end": 1, ".": 2}, unk_token="end"))
    joined.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert WordEncoder(joined.to_str()).encode(pa.array(["end. end", None]))[0].tolist() == [0, 1]


def test_files_round_trip(spark, tmp_path):
    rows = [(90 - i, t) for i, t in enumerate(ODD)] + [(7, "same"), (7, "same"), (None, "no id")]
    folder = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), folder, MODEL, 2)
    got = read_tokens(spark, folder).orderBy("start").collect()
    whole = Tokenizer.from_file(MODEL)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    texts = dict(rows)
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.tokens)
        assert r.tokens == [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        at += r.n_tokens
    part = next(p for p in (tmp_path / "tokens").glob("*.parquet") if pq.read_metadata(p).num_rows)
    columns = {c.path_in_schema: c for c in map(pq.read_metadata(part).row_group(0).column, range(5))}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_offset_index


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), MODEL, 2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_job_over_given_tables(spark, small):
    whole, at = Tokenizer.from_file(MODEL), 0
    got = {r.doc_id: r for r in token_files(spark, small).collect()}
    for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[r.doc_id]) == (r.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
