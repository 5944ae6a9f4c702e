"""Spelling variants, chat event logs and whitened vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat_format, spelling_variants, whitening


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def families(counts):
    """Near words, forms and roots by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))


def test_variants_equal_a_comparison_of_all_pairs(spark, chance, ordered):
    counts = {}
    for _ in range(60):
        word, n = "".join(chance.choice("abñ😀") for _ in range(chance.randint(5, 9))), 400
        while n > 2:  # ever rarer spellings of spellings
            counts[word] = n
            k, n = chance.randrange(len(word)), n // chance.choice([1, 2, 3, 9])
            word = word[:k] + chance.choice(["", "a", "b" + word[k], "c"]) + word[k + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 5} | {"aaaaaaa": 7, "aaaaaa": 3, "ababab": 5, "bababa": 5}
    rows = spark.createDataFrame([(w, n, 1) for w, n in [*counts.items(), (None, 9), ("", 9), ("rare", 900), ("seldom", 2)]],
                                 "word string, n int, root int")
    found = spelling_variants.spelling_variants(rows.withColumn("again", F.explode(F.sequence(F.lit(1), "n"))))
    assert ordered(found.collect()) == ordered(families(counts))
    assert spelling_variants.spelling_variants(rows.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(rows, min_length=3)


def test_words_are_not_broadcast(spark):
    """Word tables are small as files, but not in the memory of the driver."""
    words = spark.createDataFrame([(w,) for w in ("letter", "leter", "letters", "better") for _ in range(3)], "word string")
    for found in (spelling_variants.near_words(words.distinct()), spelling_variants.spelling_variants(words)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_letters_and_case(spark):
    row = spark.createDataFrame([("Étude, ÀB-cd9Ef_g\nIJ",), (None,)], "text string").select(
        F.transform(spelling_variants.letter_runs("text"), lambda w: w).alias("runs")).collect()
    assert row[0].runs == ["Étude", "ÀB", "cd", "Ef", "g", "IJ"] and row[1].runs is None
    low = spark.createDataFrame([("ÉTude",), ("ABc",)], "w string").select(spelling_variants.lower_ascii("w")).collect()
    assert [r[0] for r in low] == ["Étude", "abc"]


EVENTS = "conv_id int, message_id string, seq int, event string, role string, text string, conversation int"


def chats(spark, rows):
    texts = chat_format.chat_texts(chat_format.final_messages(spark.createDataFrame(rows, EVENTS)))
    return {r.conversation: r for r in texts.select("*", chat_format.read_turns("formatted").alias("turns"),
                                                    chat_format.read_learnt("formatted", "loss").alias("learnt")).collect()}


def test_events_fold_into_final_messages(spark):
    # Made up: a conversation in which the user edits, and the assistant starts its first answer again.
    log = [("q", 1, "delta", "user", "Hwo?"), ("q", 2, "edit", "user", "How?"), ("a", 3, "delta", "assistant", "Bad"),
           ("a", 4, "delta", "assistant", "ly"), ("q2", 5, "delta", "user", "Why badly?"), ("a2", 6, "delta", "assistant", "So."),
           ("a", 7, "regenerate", "assistant", None), ("a", 8, "delta", None, "We"), ("a", 9, "delta", None, "ll."),
           ("q3", 10, "delta", "user", "Good"), ("q3", 11, None, "user", "!"), ("a", 12, "edit", "assistant", "Well!")]
    rows = [(1, m, s, e, r, t, 0) for m, s, e, r, t in log]
    found = chats(spark, [*rows[::-1], rows[3], (None, None, None, None, None, None, None), (2, "x", 1, "regenerate", "assistant", "", 0)])
    assert [tuple(t) for t in found[1].turns] == [("user", "How?"), ("assistant", "Well!"), ("user", "Good!")]
    assert found[1].learnt == ["Well!"]
    assert [tuple(t) for t in found[None].turns] == [("", "")] and found[None].learnt == []
    assert [tuple(t) for t in found[2].turns] == [("assistant", "")] and found[2].learnt == [""]
    assert chats(spark, []) == {}


def test_texts_with_marks_come_back(spark, chance):
    # Made up: texts of marks, parts of marks, and marks that are escaped already.
    parts = [*chat_format.CONTROL, "<", "[", "\\", "<\\", "/s>", "|im_end|>", "INST]", "é😀", "\n", " ", "<\\\\/s>", "$1"]
    said = [[("assistant" if k % 2 else chance.choice(["user", "<|im_sep|>"]), "".join(chance.choices(parts, k=chance.randint(0, 9))))
             for k in range(chance.randint(1, 9))] for _ in range(300)]
    found = chats(spark, [(i, str(k), k, "delta", role, text, 0) for i, turns in enumerate(said) for k, (role, text) in enumerate(turns)])
    for i, turns in enumerate(said):
        assert [tuple(t) for t in found[i].turns] == turns
        assert found[i].learnt == [text for role, text in turns if role == "assistant"]
        assert found[i].formatted.count("<|im_end|>") == found[i].formatted.count("<|im_start|>") == len(turns)
        assert not any(mark in found[i].formatted for mark in ("</s>", "[INST]", "<<SYS>>"))


def test_whitened_vectors_match_a_direct_solution(spark):
    chance = np.random.default_rng(4)
    data = chance.normal(size=(300, 6)) @ np.diag([1e4, 100, 1, 1, 1e-2, 1e-5]) @ chance.normal(size=(6, 6)) + 1e3
    data = np.hstack([data, data[:, :1]])  # a column that repeats another adds no variance of its own
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [1.0], [None] * 7, [nan] + [0.0] * 6, [inf] + [0.0] * 6]
    rows = [(i, v, "x") for i, v in enumerate([*data.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string")
    model = whitening.fit(vectors)
    centred = data - data.mean(0)
    _, spread, directions = np.linalg.svd(centred, full_matrices=False)
    assert model.n == 300 and len(model.variances) == 6
    assert np.allclose(model.variances, spread[:6] ** 2 / 300, rtol=1e-6)
    out = whitening.whiten(vectors, model)
    found = {r.vec_id: r.whitened for r in out.collect()}
    expected = centred @ directions[:5].T / spread[:5] * np.sqrt(300)
    assert np.allclose(np.abs([found[i][:5] for i in range(300)]), np.abs(expected), atol=1e-5)
    assert all(found[300 + i] is None for i in range(len(odd)))
    assert whitening.identity_error(out, model.n) < 1e-4


def test_whole_numbers_far_from_zero_keep_their_digits(spark):
    data = np.random.default_rng(5).integers(-20, 20, (200, 4)) + 10**12
    vectors = spark.createDataFrame([(v,) for v in data.tolist()], "x array<bigint>")
    model = whitening.fit(vectors, column="x", components=2)
    exact = data - 10**12
    assert model.sums == data.sum(0).tolist()
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(exact.T, bias=True))[:1:-1], rtol=1e-12)
    assert whitening.identity_error(whitening.whiten(vectors, model, column="x"), model.n) < 1e-12


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<float>")
    model = whitening.fit(same)
    assert len(model.variances) == 0
    assert {tuple(r.whitened) for r in whitening.whiten(same, model).collect()} == {()}
    assert whitening.fit(same.limit(0)) is None
