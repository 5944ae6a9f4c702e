"""Toxicity scores from a learned lexicon, misspellings and quotation included.

A bounded sample of labelled documents teaches which words and word beginnings
mark toxic text (``learn_lexicon``). In a document, each word has the evidence
of its best entry. Words without an entry go through a Levenshtein automaton
that is run along the lexicon's trie: it finds entries that are one edit away,
as in ``idi0t``. Hits inside quotation marks that open and close within
``CONTEXT_BYTES`` count apart from the others, since a text that quotes an
insult isn't the same as one that utters it. A logistic regression on these
few counts gives the score, so the labels decide how much each kind weighs.

While it learns, a document's own label is taken out of the counts that score
it; otherwise rare words that it alone has would look like proof.

Null and empty texts have no hits and get the score of a text without any.
Labels that are null are ignored, and of repeated ones the highest counts. If
the labels hold one class only, every score is that class's share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from quarry.llm.contamination import words_in
from quarry.llm.flat_text import add_columns, pieces
from quarry.session import scratch_path

MAX_LABELLED = 20_000  # labelled documents that the model learns from, at most about this many
FOLDS = 5  # fold 0 is held out
BEGINNINGS = range(3, 9)  # letters
LEAST_TOXIC = 3  # toxic documents that have an entry, at least
LEAST_EVIDENCE = 1.5
CONTEXT_BYTES = 160
WHOLE = "$"  # ends an entry that is a whole word
FEATURES = 6
KNOWN_WORDS = 100_000  # words whose evidence a task remembers
PLAIN_WORDS = 500_000  # words without evidence that it remembers; they take little room
WORD = re.compile(r"[^\W_]{3,}")


class Model(NamedTuple):
    """Documents with each entry, toxic and other; such documents in all; the regression."""

    entries: dict[str, tuple[int, int]]
    toxic: int
    other: int
    weights: tuple[float, ...]
    intercept: float


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def evidence(toxic: float, other: float, model: Model) -> float:
    """Log of how much more often toxic documents have an entry than others do."""
    return math.log((toxic + 0.5) / (model.toxic + 1)) - math.log((other + 1) / (model.other + 1))


def below(node: dict | None, letters: str) -> dict | None:
    """What ``letters`` lead to from ``node``, if anything."""
    for letter in letters:
        if node is None:
            return None
        node = node.get(letter)
    return node


def one_edit(node: dict, rest: str) -> set[str]:
    """Entries below ``node`` whose letters from there are at most one edit away from ``rest``.

    This is a Levenshtein automaton: once the edit is spent, what is left has to be in the trie as it is.
    """
    ends = []
    for place, letter in enumerate(rest):
        after = rest[place + 1:]
        following = after[:1] or WHOLE
        if following in node:  # one letter too many in the word
            ends.append(below(node, after))
        for other, child in node.items():
            if other != WHOLE:
                if letter in child:  # one letter too few
                    ends.append(below(child, rest[place:]))
                if following in child:  # another letter
                    ends.append(below(child, after))
        node = node.get(letter)
        if node is None:
            break
    else:
        ends += [node, *(child for letter, child in node.items() if letter != WHOLE)]
    return {end[WHOLE] for end in ends if end and WHOLE in end}


class Trie:
    """Whole words of the lexicon, searched with a Levenshtein automaton of one edit.

    An edit leaves one half of a word as it is. So the search begins below that half, where few
    entries are left: in a trie of the words for the first half, in one of the reversed words for
    the second. Most words have neither half there and need no search.
    """

    def __init__(self, words: list[str]):
        self.forward: dict = {}
        self.backward: dict = {}
        for word in words:
            for node, letters in ((self.forward, word), (self.backward, word[::-1])):
                for letter in letters:
                    node = node.setdefault(letter, {})
                node[WHOLE] = word

    def near(self, word: str) -> list[str]:
        """Entries at most one edit away from ``word``."""
        first, second = word[:len(word) // 2], word[len(word) // 2:]
        found: set[str] = set()
        if node := below(self.forward, first):
            found |= one_edit(node, second)
        if node := below(self.backward, second[::-1]):
            found |= one_edit(node, first[::-1])
        return list(found)


class Scorer:
    """The regression's inputs for pieces of text."""

    def __init__(self, model: Model):
        self.seen: dict[bytes, tuple[bool, tuple[float, ...]]] = {}
        #: Sorted names of words without evidence, as most words are. The first stands for no word.
        self.plain = np.zeros(1, np.uint64)
        #: Each entry's evidence, as it is, without one toxic document, and without one other document.
        self.values = {k: (evidence(t, c, model), evidence(t - 1, c, model), evidence(t, max(0, c - 1), model))
                       for k, (t, c) in model.entries.items()}
        self.trie = Trie([k[:-1] for k in model.entries if k[-1] == WHOLE])

    def of_word(self, word: str) -> tuple[bool, tuple[float, ...]] | None:
        """Whether ``word`` is misspelt, and its evidence."""
        values = self.values
        if found := [values[x] for x in (word + WHOLE, *[word[:n] for n in BEGINNINGS]) if x in values]:
            return False, max(found)
        near = [values[x + WHOLE] for x in self.trie.near(word)]
        return (True, max(near)) if near else None

    def with_evidence(self, names: np.ndarray, data: bytes, start: np.ndarray, end: np.ndarray
                      ) -> tuple[list[int], list[tuple[bool, tuple[float, ...]]]]:
        """Places of the words that ``of_word`` finds something for, and what it finds. ``names`` ascend."""
        if len(self.seen) > KNOWN_WORDS:
            self.seen.clear()
        if len(self.plain) > PLAIN_WORDS:
            self.plain = self.plain[:1]
        place = np.searchsorted(self.plain, names)
        rest = np.flatnonzero(self.plain.take(place, mode="clip") != names)
        known, found, plain = [], [], []
        for k, a, b in zip(rest.tolist(), start[rest].tolist(), end[rest].tolist(), strict=True):
            word = data[a:b]
            value = self.seen.get(word) or self.of_word(word.decode("utf-8", "replace").lower())
            if value:
                self.seen[word] = value
                known.append(k)
                found.append(value)
            else:
                plain.append(k)
        self.plain = np.insert(self.plain, place[plain], names[plain])
        return known, found

    def features(self, raw: np.ndarray, at: np.ndarray, without: np.ndarray) -> np.ndarray:
        """For each row: highest, second and summed evidence, the highest of misspelt and
        of quoted words, and the text's length. ``without`` says whose label to leave out:
        0 none, 1 a toxic document's, 2 another's."""
        names, start, end, row = words_in(raw, at)
        out = np.zeros((len(at) - 1, FEATURES))
        out[:, 5] = np.log1p(np.diff(row))
        words, sample, which = np.unique(names, return_index=True, return_inverse=True)
        data = raw.tobytes()
        known, found = self.with_evidence(words, data, start[sample], end[sample])
        if not known:
            return out
        hit = np.full(len(words), -1)
        hit[known] = np.arange(len(known))
        places = np.flatnonzero(hit[which] >= 0)
        word, of = hit[which[places]], np.searchsorted(row, places, "right") - 1
        value = np.maximum(0.0, np.array([values for _, values in found])[word, without[of]])
        quoted = inside_quotes(data, start[places], end[places])
        misspelt = np.array([x for x, _ in found])[word] & ~quoted
        np.maximum.at(out[:, 4], of[quoted], value[quoted])
        np.maximum.at(out[:, 3], of[misspelt], value[misspelt])
        plain = ~quoted & ~misspelt
        of, value = of[plain], value[plain]
        out[:, 2] = np.log1p(np.bincount(of, value, len(out)))
        order = np.lexsort((value, of))  # values ascend in each row, so the highest is assigned last
        of, value = of[order], value[order]
        out[of, 0] = value
        lower = np.flatnonzero(of[:-1] == of[1:])
        out[of[lower], 1] = value[lower]
        return out


def inside_quotes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each word stands between quotation marks of its own line and close by."""
    out = np.zeros(len(start), bool)
    marks = np.flatnonzero(np.isin(np.frombuffer(data, np.uint8), OPENING))
    some = np.flatnonzero(np.searchsorted(marks, start - CONTEXT_BYTES) < np.searchsorted(marks, start))
    for i, a, b in zip(some.tolist(), start[some].tolist(), end[some].tolist(), strict=True):
        before = data[max(0, a - CONTEXT_BYTES):a].rpartition(b"\n")[2]
        after = data[b:b + CONTEXT_BYTES].partition(b"\n")[0]
        out[i] = before.count(b'"') % 2 == 1 and b'"' in after or any(
            before.rfind(x) > before.rfind(y) and y in after for x, y in QUOTES)
    return out


QUOTES = [tuple(x.encode() for x in pair) for pair in ("“”", "„“", "«»", "»«")]
OPENING = np.array(sorted({ord('"'), *(x[0] for x, _ in QUOTES)}), np.uint8)  # first bytes of opening marks


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``text`` and ``toxic`` of at most about ``MAX_LABELLED`` labelled documents outside the held-out fold."""
    rows = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id")) != 0)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, MAX_LABELLED / max(1, rows.count()))
    some = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # At most about MAX_LABELLED pairs of numbers.
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(some), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def learn_lexicon(sample: DataFrame, toxic: int, other: int) -> dict[str, tuple[int, int]]:
    """Words and word beginnings that toxic documents have more often, with their document counts.

    The sample is bounded, and so are the entries that ``LEAST_TOXIC`` of its toxic documents have.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]{3,})"), 1))
    entries = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        F.concat(w, F.lit(WHOLE)), *(F.when(F.char_length(w) >= n, F.left(w, F.lit(n))) for n in BEGINNINGS)))))
    found = sample.where("toxic = 1").select(F.explode(entries).alias("entry")).where("entry is not null").groupBy(
        "entry").count().where(F.col("count") >= LEAST_TOXIC)
    counts = {r.entry: r["count"] for r in found.toLocalIterator()}
    shared = sample.sparkSession.sparkContext.broadcast(frozenset(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                own = set()
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    own.update(known.intersection((word + WHOLE, *(word[:n] for n in BEGINNINGS if n <= len(word)))))
                seen.update(own)
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["entry", "n"])

    elsewhere = sample.where("toxic = 0").select("text").mapInArrow(run, "entry string, n bigint").groupBy("entry").agg(
        F.sum("n").alias("n"))
    others = {r.entry: r.n for r in elsewhere.toLocalIterator()}
    plain = Model({}, toxic, other, (), 0.0)
    return {k: (t, others.get(k, 0)) for k, t in counts.items() if evidence(t, others.get(k, 0), plain) >= LEAST_EVIDENCE}


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn the lexicon and the regression from ``labels`` (``doc_id``, ``toxic``)."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "labelled")
    labelled_sample(docs, labels, doc_id, text).write.parquet(path)
    sample = spark.read.parquet(path)
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not other:
        return Model({}, toxic, other, (0.0,) * FEATURES, 30.0 if toxic else -30.0)
    model = Model(learn_lexicon(sample, toxic, other), toxic, other, (), 0.0)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for first, last, raw, at in pieces(batch.column(0)):
                label = batch.column(1).slice(first, last - first)
                table = scorer.features(raw, at, 2 - label.to_numpy())
                yield pa.RecordBatch.from_arrays([label, pa.array(list(table))], ["label", "x"])

    rows = sample.mapInArrow(run, "label int, x array<double>").select("label", array_to_vector("x").alias("features"))
    learnt = LogisticRegression(regParam=1e-3).fit(rows.cache())
    rows.unpersist()
    return model._replace(weights=tuple(map(float, learnt.coefficients)), intercept=float(learnt.intercept))


def score(docs: DataFrame, model: Model, *, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer, weights = Scorer(shared.value), np.array(shared.value.weights)

        def compute(raw: np.ndarray, at: np.ndarray) -> list[pa.Array]:
            x = scorer.features(raw, at, np.zeros(len(at) - 1, np.int64)) @ weights + shared.value.intercept
            return [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))]

        return compute

    return add_columns(docs, text, [StructField(column, DoubleType())], make)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, and whether its label was held out from learning.

    The held-out rows with labels measure how well the scores do.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    return score(docs, model, column="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
