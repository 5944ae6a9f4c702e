"""Near copies, recurring lines and toxic documents."""

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import line_templates, near_duplicates, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")


def groups(docs):
    sets = []
    for _, text in docs:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(doc, len(s), docs[g][0]) for (doc, _), s, g in zip(docs, sets, group, strict=True)]


def test_groups_of_near_copies(spark, chance, ordered, odd_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    texts = []
    for _ in range(12):
        words = [f"w{chance.randint(0, 10**6)}" for _ in range(chance.choice([3, 40, 150]))]
        for _ in range(chance.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(chance.randint(0, 1 + len(words) // 40)):
                copy[chance.randrange(len(copy))] = f"edit{chance.randint(0, 99)}"
            texts.append(" ".join(copy).upper() if chance.random() < 0.2 else "\t".join(copy))
    docs = list(enumerate([*texts, None, "", " "]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert ordered(found.collect()) == ordered(groups(docs))
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).isEmpty()


def test_unlike_documents_are_sketched_once(spark, chance, monkeypatch, tmp_path):
    monkeypatch.setattr(near_duplicates, "scratch_path", lambda *_: str(tmp_path / "tables"))
    docs = [(i, " ".join(f"w{chance.randint(0, 10**9)}" for _ in range(20))) for i in range(2000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1))
    assert found.where("doc_id = component_id").count() == len(docs)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 1000 * len(docs)


def test_one_row_of_each_group_stays(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    docs = [(1, text(1)), (1, text(1)), (2, text(1) + " more"), (None, text(1)), (None, text(2)), (None, text(2)),
            (None, text(2) + " more"), (2, text(3)), (4, None), (5, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, "doc_id bigint, text string"), "").collect()
    assert len(kept) == 5 and {(1, text(1)), (2, text(3)), (4, None), (5, "")} < {tuple(r) for r in kept}
    assert [r.text.startswith(text(2)) for r in kept if r.doc_id is None] == [True]


def test_boilerplate_goes_and_copies_stay(spark, odd_docs):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(6))
    docs = [(i, f"{own(i)}\nPage {i} of the great site, all rights reserved\nSign in\nOk.\n{own(-i - 1)}") for i in range(30)]
    docs += [(100 + i, "one text\nthat was copied very many times over\nas it was before") for i in range(30)]
    found = line_templates.drop_recurring_lines(
        spark.createDataFrame(docs + [(200, None), (201, "")], "doc_id int, text string"), counts=True)
    kept = {r.doc_id: r for r in found.collect()}
    assert all(kept[i].text == f"{own(i)}\nOk.\n{own(-i - 1)}" and kept[i].n_dropped == 2 for i in range(30))
    assert all(kept[i].text == text for i, text in docs[30:])
    assert kept[200].text is None and kept[201].text == ""
    assert line_templates.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert line_templates.drop_recurring_lines(odd_docs.limit(0)).isEmpty()


def test_boilerplate_is_counted_in_unlike_documents(spark, chance):
    words = lambda n: " ".join(f"w{chance.randint(0, 10**9)}" for _ in range(n))
    licence, menu = "You may copy this text under the licence below", [f"Menu entry {c} of our shop" for c in "abcdef"]
    often = [f"Read more about {c} in our archive" for c in "abcdefgh"]
    copied = [words(12) for _ in range(10)]
    docs = [f"{words(20)}\n{licence}" for _ in range(40)]
    docs += ["\n".join([*menu, words(6)]) for _ in range(60)]
    docs += ["\n".join([words(20), *often]) for _ in range(40)]
    for i in range(300):
        docs.append("\n".join([*copied[:i % 10], f"{copied[i % 10]} edit{i}", *copied[i % 10 + 1:], licence]))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"))
    kept = {r.doc_id: r.text.split("\n") for r in found.collect()}
    shared = {licence, *menu, *often}
    assert all(kept[i] == [x for x in text.split("\n") if x not in shared] for i, text in enumerate(docs))


def test_common_field_values_stay_variable(spark, chance):
    names = [f"name{chr(97 + i // 10)}{chr(97 + i % 10)}" for i in range(100)]
    filed = lambda: f"Article filed under {chance.choice(names)} by {chance.choice(names)} with all comments closed"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    docs = spark.createDataFrame([(i, f"{own(i)}\n{filed()}") for i in range(3000)], "doc_id int, text string")
    assert all(r.text == own(r.doc_id) for r in line_templates.drop_recurring_lines(docs).collect())


def test_short_lines_recur_as_a_whole(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    shared = ["All rights reserved.", "版权所有未经许可不得转载", "12 / 34 / 56 / 78"]
    docs = [(i, "\n".join([own(i), "", *shared, f"Part {i}", f"Chapter {'abcdef'[i % 6]}", own(-i - 1)])) for i in range(30)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id int, text string"))
    assert all(r.text == "\n".join([own(r.doc_id), "", f"Part {r.doc_id}", f"Chapter {'abcdef'[r.doc_id % 6]}",
                                    own(-r.doc_id - 1)]) for r in found.collect())


def test_lines_that_meet_by_chance_stay(spark, chance):
    often = "the and of to in it with that is was".split()
    words = lambda n: " ".join(chance.choice([*often, f"w{chance.randint(0, 10**6)}"]) for _ in range(n))
    short = lambda: f"{chance.choice(often).title()} {chance.choice(often)}."
    docs = [(i, "\n".join([words(30), short(), short(), "And.", "}", "else:", "Cookie settings", words(30)])) for i in range(600)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.replace("Cookie settings\n", "") for i, text in docs}


def test_source_code_stays(spark):
    """Functions that differ in their names only, made up for the test."""
    python = "import math\n\ndef {0}_total(rows):\n    total = 0\n    for row in rows:\n        total += row\n    return total"
    java = "int {0}(int n) {{\n  int sum = 0;\n  for (int i = 0; i < n; i++) {{\n    sum += i;\n  }}\n  return sum;\n}}"
    docs = [(i, t.format(f"{a}{b}") + f"\n# {a * 9} {b * 7} {i}") for i, (t, a, b) in enumerate(
        (t, a, b) for t in (python, java) for a in "abcdef" for b in "uvwxyz")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id int, text string"))
    assert {(r.doc_id, r.text) for r in found.collect()} == set(docs)


def test_texts_are_cut_into_lines_once(spark):
    cut = spark.sparkContext.accumulator(0)

    def counted(i):
        cut.add(1)
        return f"line {i} of a text"

    docs = spark.range(20).select("id", F.udf(counted, "string")("id").alias("text"))
    assert line_templates.shared_leaves(docs, "id", "text", 10).count() == 20
    assert cut.value == 20


def test_columns_may_have_any_name(spark):
    names = ["doc_id", "text", "recurring", "kept_lines", "line_template_key", "key", "doc", "a.b"]
    rows = [(i, f"w{i} x{i} y{i} z{i}\nAll rights reserved.", *"abcdef") for i in range(20)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, names))
    assert found.columns == names
    assert {tuple(r) for r in found.collect()} == {(i, text.split("\n")[0], *rest) for i, text, *rest in rows}


def test_one_edit_finds_an_entry():
    trie = toxicity.Trie(["idiot", "pathetic"])
    near = {w: trie.near(w) for w in ("idi0t", "idot", "idioot", "xidiot", "idio", "iidot", "ptahetic", "idiotic")}
    assert near == {"idi0t": ["idiot"], "idot": ["idiot"], "idioot": ["idiot"], "xidiot": ["idiot"], "idio": ["idiot"],
                    "iidot": [], "ptahetic": [], "idiotic": []}


def test_near_entries_are_those_within_one_edit():
    words = ["".join(x) for n in range(1, 6) for x in itertools.product("ab", repeat=n)]
    entries = words[::3]

    def edits(word):
        cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {word, *(a + b[1:] for a, b in cut), *(a + x + b[k:] for a, b in cut for x in "ab" for k in (0, 1))}

    trie = toxicity.Trie(entries)
    assert {w: sorted(trie.near(w)) for w in words} == {w: sorted(edits(w).intersection(entries)) for w in words}


def test_a_word_without_evidence_is_sought_once(monkeypatch):
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 0)
    scorer = toxicity.Scorer(toxicity.Model({"idiot$": (900, 0)}, 1000, 1000, (), 0.0))
    sought, find = [], scorer.of_word
    monkeypatch.setattr(scorer, "of_word", lambda word: sought.append(word) or find(word))
    for text in (b"a table and an idiot", b"an idi0t and a chair", b"a chair and a table"):
        scorer.features(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.zeros(1, np.int64))
    assert sorted(w for w in sought if "id" not in w) == ["a", "an", "and", "chair", "table"]


def test_evidence_is_summed_for_each_text():
    entries = {"idiot$": (900, 0), "fool$": (300, 2), "moron$": (500, 1), "sca": (400, 9)}
    scorer = toxicity.Scorer(toxicity.Model(entries, 1000, 1000, (), 0.0))
    # Made up for the test.
    texts = ["Idiot, fool and moron!", "", 'a "fool" and an idi0t', "a plain text", "scam, scary fool, fool", "fo0l m0ron"]
    raw, at = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    idiot, fool, moron, sca = (scorer.values[x][0] for x in entries)
    want = np.array([(idiot, moron, idiot + fool + moron, 0, 0, 4), (0,) * 6, (0, 0, 0, idiot, fool, 5), (0, 0, 0, 0, 0, 3),
            (fool, fool, 2 * sca + 2 * fool, 0, 0, 4), (0, 0, 0, moron, 0, 2)], float)
    want[:, [2, 5]] = np.log1p(want[:, [2, 5]])
    assert np.allclose(scorer.features(raw, at, np.zeros(len(texts), np.int64)), want)


def test_misspellings_of_all_entries_are_sought():
    entries = {"sot$": (3, 0), "oafs$": (3, 0), "nitwit$": (4, 0), "idiot$": (900, 0)}
    scorer = toxicity.Scorer(toxicity.Model(entries, 1000, 1000, (), 0.0))
    found = {w: scorer.of_word(w) for w in ("s0t", "0afs", "nitw1t", "idi0t", "table")}
    assert [w for w, x in found.items() if x and x[0]] == ["s0t", "0afs", "nitw1t", "idi0t"]


def test_quotation_marks_close_by():
    text = 'he said "you fool" and left, fool\n«sot» “fool'
    places = [(text.encode().find(w.encode(), k), len(w)) for w, k in (("fool", 0), ("fool", 20), ("sot", 0), ("fool", 40))]
    start = np.array([a for a, _ in places])
    assert toxicity.inside_quotes(text.encode(), start, start + [n for _, n in places]).tolist() == [True, False, True, False]


def test_held_out_labels_are_predicted(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    rows = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.fold(F.col("doc_id")) == 0).select(
        "toxicity", "toxic").collect()
    found = [r for r in rows if r.toxicity >= 0.5]
    assert sum(r.toxic for r in found) >= 0.95 * len(found)
    assert sum(r.toxic for r in found) >= 0.85 * sum(r.toxic for r in rows)
    assert toxicity.score(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score(odd_docs, toxicity.fit(odd_docs, labels.limit(0))).where("toxicity < 0.5").count() == odd_docs.count()
