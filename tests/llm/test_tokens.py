"""Encoding, decoding and storing token ids, held against the tokenizers library."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, token_store

PARTS = ["'", "s", " ", "\n", "a", "é", "1", "-", "re", "ll", "  ", "\t", "😀", "<|endoftext|>", "aaaa", "　", "the"]


@pytest.fixture
def texts(chance):
    made = ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 30))) for _ in range(1500)]
    return [None, "", "don't 'sabc x's ''s", "a" * 3000, "<|endof", *made]


def test_ids_and_text_equal_the_library(spark, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_cut_characters_decode_like_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    ids = library.encode("😀漢", add_special_tokens=False).ids
    rows = spark.createDataFrame([(ids[:1],), (ids[1:],), (None,)], "token_ids array<int>")
    found = [r.decoded for r in bpe.decode(rows, vocabulary).collect()]
    assert found == [library.decode(ids[:1]), library.decode(ids[1:]), ""]


def test_planes_give_back_every_id(chance):
    for count in (0, 1, 7, 8, 100, 1000):
        for top in (1, 300, 70_000, 2**32 - 1):
            ids = np.array([chance.randint(0, top) for _ in range(count)], np.uint32)
            for bits in (1, 8):
                assert (token_store.unpack(count, 64, bits, *token_store.pack(ids, 64, bits)) == ids).all()


def test_store_keeps_order_and_ids(spark, texts, vocabulary, tmp_dir):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(5)
    token_store.write_tokens(docs, vocabulary, f"{tmp_dir}/store", end_id=9)
    rows = token_store.read_tokens(spark, f"{tmp_dir}/store").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(i // 2 for i in range(len(texts)))
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        start += r.n_tokens
    want = sorted([*library.encode(t or "", add_special_tokens=False).ids, 9] for t in texts)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == want


def test_odd_rows_and_empty_tables(spark, odd_docs, vocabulary, tmp_dir):
    coded = bpe.encode(odd_docs, vocabulary)
    assert coded.count() == odd_docs.count() and coded.where(F.col("token_ids").isNull()).isEmpty()
    assert bpe.decode(coded.limit(0), vocabulary).isEmpty()
    token_store.write_tokens(odd_docs.limit(0), vocabulary, f"{tmp_dir}/empty")
    assert token_store.read_tokens(spark, f"{tmp_dir}/empty").isEmpty()


def test_encoding_takes_little_memory(vocabulary, chance):
    words = bpe.Vocabulary(bpe.read_vocabulary(vocabulary))
    raw = np.array(chance.choices(range(97, 123), k=1 << 19), np.uint8)
    start = np.arange(0, len(raw), 8)
    tracemalloc.start()
    try:
        bpe.character_classes.__wrapped__()
        words.encode_words(raw, start, start + 8)
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_rare_words_are_encoded_once(vocabulary):
    encoder, met = token_store.library_encoder.__wrapped__(bpe.read_vocabulary(vocabulary)), []

    def encode_words(raw, start, end):
        met.append(len(start))
        return np.zeros(len(start), np.int64), np.ones(len(start), np.int64)

    encoder.encode_words = encode_words
    for first in [*range(0, 400_000, 100_000)] * 2:
        raw = np.frombuffer("".join(f" {i}" for i in range(first, first + 100_000)).encode(), np.uint8)
        encoder.encode(raw, np.array([0, len(raw)]))
    assert sum(met) == 400_000
