"""Benchmark passages and repeated byte strings, held against brute force."""

from collections import Counter
import re

import pytest

from quarry.llm import contamination, repeated_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def hits(docs, items, window):
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        size = min(window, len(words))
        for a in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[a:a + size]), set()).add(item)
    for doc, text in docs:
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if tuple(words[a:a + size]) in windows:
                    hit.update(range(a, a + size))
                    found |= windows[tuple(words[a:a + size])]
        yield doc, len(words), len(hit), len(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hit_words_and_items(spark, chance, ordered, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    text = lambda n: " ".join(chance.choice("ab C d é".split()) for _ in range(chance.randint(0, n)))
    docs, items = [(i, text(30)) for i in range(400)] + [(400, None)], [(i, text(9)) for i in range(20)]
    found = contamination.find_passages(spark.createDataFrame(docs, "doc_id int, text string"),
                                        spark.createDataFrame(items, "item_id int, text string"), window=5)
    got = found.selectExpr("doc_id", "n_words", "aggregate(hit_spans, 0, (n, x) -> n + x.last - x.first)", "size(hit_items)")
    assert ordered(got.collect()) == ordered(hits(docs, items, 5))


def test_passages_are_cut_and_copies_dropped(spark, odd_docs):
    item = " ".join(f"w{i}" for i in range(20))
    own = " ".join(f"Ä{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{own}, {item}! {own}"), (2, item), (3, own), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, None)], "item_id int, text string")
    kept = {r.doc_id: r.text for r in contamination.decontaminate(docs, items).collect()}
    assert kept == {1: f"{own}, ! {own}", 3: own, 4: None}
    assert contamination.decontaminate(odd_docs, items).count() == odd_docs.count()
    assert contamination.decontaminate(docs, items.limit(0)).count() == 4


def test_passages_of_window_length_are_cut(spark):
    own, item = " ".join(f"own{i}" for i in range(40)), " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"{own}, {item}! {own}")], "doc_id int, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert contamination.decontaminate(docs, items).first().text == f"{own}, ! {own}"


def repeats(docs, length):
    texts = [(doc, (text or "").encode()) for doc, text in docs]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield doc, len(t), bytes(b for b, g in zip(t, gone, strict=True) if not g)


@pytest.mark.parametrize("group", [20_000, 3])
def test_repeated_bytes_go(spark, chance, ordered, monkeypatch, odd_docs, group):
    monkeypatch.setattr(repeated_passages, "GROUP_SEGMENTS", group)
    base = ["".join(chance.choice("abcdé ") for _ in range(400)) for _ in range(5)]
    part = lambda: chance.choice([b[chance.randint(0, 300):][:chance.randint(1, 300)] for b in base] + ["a" * 120, "xy"])
    docs = [(i, "".join(part() for _ in range(chance.randint(0, 6)))) for i in range(200)] + [(900, None)]
    for length in (40, 200):
        got = repeated_passages.remove_repeats(spark.createDataFrame(docs, "doc_id int, text string"), length=length)
        assert ordered((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got.collect()) == ordered(repeats(docs, length))
    assert repeated_passages.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_passages.remove_repeats(odd_docs.limit(0)).isEmpty()
