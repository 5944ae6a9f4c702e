"""Benchmark passages inside training documents, found with a suffix automaton.

All benchmark items go into one generalised suffix automaton over words: a
small graph whose paths from the root are exactly the word sequences that occur
in some item. Reading a document through it gives, at every word, the longest
run of words before it that some item has too. Where that run reaches a window
of ``window`` words (or a whole shorter item), the window's words are hit.

Words are runs of ASCII letters and digits and of any other non-ASCII
characters, with A-Z lowered. Only stretches in which every neighbouring pair
of words occurs in some item are read word by word; elsewhere the longest run
is a single word.

The items are few against the documents and reach the executors in blocks of
at most ``BLOCK_BYTES`` of text; a larger benchmark makes more blocks, and the
documents go through all of them. Null and empty texts have no words; an item
without words hits nothing; an item without id marks words but isn't listed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.flat_text import RangeHash, flat_column, lower_ascii, pieces, spans_of

WINDOW = 10
BLOCK_BYTES = 1 << 20
MAX_COVERAGE = 0.5
SPAN = "struct<first:int,last:int,start:int,end:int>"


@functools.lru_cache(maxsize=1)
def word_bytes() -> np.ndarray:
    """Which bytes belong to words: digits, letters and all of non-ASCII characters."""
    table = np.zeros(256, bool)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = True
    return table


def words_in(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, start and end of each word, and the number of words before each row."""
    start, end, row = spans_of(word_bytes()[raw], at)
    return RangeHash(raw, lower_ascii()).of_words(start, end), start, end, row


class SuffixAutomaton:
    """The word sequences of all items. State 0 is the root."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        raw, at = flat_column(pa.array([text for _, text in items], pa.string()))
        names, _, _, row = words_in(raw, at)
        self.words, codes = np.unique(names, return_inverse=True)
        self.step: dict[int, int] = {}  # state << 32 | word -> state
        self.length, self.link, self.out = [0], [-1], [[]]
        self.window = window
        sequences = [codes[a:b].tolist() for a, b in zip(row[:-1], row[1:], strict=True)]
        for sequence in sequences:
            self.add(sequence)
        lengths = [len(x) for x in sequences if x]
        self.shortest = min([window, *lengths])
        pairs = [(x[:-1].astype(np.int64) << 32) | x[1:] for x in np.split(codes, row[1:-1]) if len(x) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        #: For each state, the (length, items) of the windows that end there.
        self.ends: dict[int, dict[int, set[str | None]]] = {}
        for (item, _), sequence in zip(items, sequences, strict=True):
            state, size = 0, min(window, len(sequence))
            for i, word in enumerate(sequence):
                state = self.step[state << 32 | word]
                if size and i + 1 >= size:
                    self.ends.setdefault(self.suffix(state, size), {}).setdefault(size, set()).add(item)
        #: The nearest state along the suffix links, itself included, at which a window ends.
        self.marked = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.ends else self.marked[self.link[state]]

    def suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of what led to ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def state(self, length: int, link: int, out: list[int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.out.append(out)
        return len(self.length) - 1

    def split(self, before: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter sequences that reach it through ``before``."""
        copy = self.state(self.length[before] + 1, self.link[target], list(self.out[target]))
        for w in self.out[target]:
            self.step[copy << 32 | w] = self.step[target << 32 | w]
        self.link[target] = copy
        while before >= 0 and self.step.get(before << 32 | word) == target:
            self.step[before << 32 | word] = copy
            before = self.link[before]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            known = self.step.get(last << 32 | word)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self.split(last, word, known)
                continue
            new, p = self.state(self.length[last] + 1, 0, []), last
            while p >= 0 and p << 32 | word not in self.step:
                self.step[p << 32 | word] = new
                self.out[p].append(word)
                p = self.link[p]
            if p >= 0:
                target = self.step[p << 32 | word]
                self.link[new] = target if self.length[target] == self.length[p] + 1 else self.split(p, word, target)
            last = new

    def read(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Each window in ``sequence``: its first word, the word after its last, the items that have it."""
        step, length, link, marked, ends = self.step, self.length, self.link, self.marked, self.ends
        state = run = 0
        for i, word in enumerate(sequence):
            following = step.get(state << 32 | word)
            while following is None and state:
                state = link[state]
                run = length[state]
                following = step.get(state << 32 | word)
            if following is None:
                continue
            state, run = following, run + 1
            found = marked[state]
            while found > 0:
                for size, items in ends[found].items():
                    if size <= run:
                        yield i + 1 - size, i + 1, items
                found = marked[link[found]]

    def scan(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[list[dict], set[str]]]]:
        """Words in each row, and for rows with hits their spans and items."""
        names, start, end, row = words_in(raw, at)
        found: dict[int, tuple[list[dict], set[str]]] = {}
        if not len(names) or not len(self.words):
            return np.diff(row), found
        code = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        known = self.words[code] == names
        joined = np.zeros(len(names), bool)  # to the word before it
        if len(self.pairs):
            pair = code[:-1] << 32 | code[1:]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[1:] = known[:-1] & known[1:] & (self.pairs[place] == pair)
            joined[row[:-1][row[:-1] < len(names)]] = False
        begin = np.flatnonzero(known & ~joined)
        stop = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
        long = stop - begin >= self.shortest
        for a, b in zip(begin[long].tolist(), stop[long].tolist(), strict=True):
            k = int(np.searchsorted(row, a, "right")) - 1
            for first, last, items in self.read(code[a:b].tolist()):
                spans, listed = found.setdefault(k, ([], set()))
                listed.update(x for x in items if x is not None)
                spans.append((a + first, a + last))
        for k, (spans, listed) in found.items():
            merged = [{"first": a - int(row[k]), "last": b - int(row[k]), "start": int(start[a] - at[k]),
                       "end": int(end[b - 1] - at[k])} for a, b in union(spans)]
            found[k] = merged, listed
        return np.diff(row), found


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


@functools.lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> SuffixAutomaton:
    return SuffixAutomaton(list(items), window)


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items, a block of bounded size at a time."""
    rows = items.select(F.col(item_id).cast("string").alias("i"), F.col(text).cast("string").alias("t"))
    rows = rows.where("length(t) > 0").distinct()
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // (BLOCK_BYTES // 2)) if size > BLOCK_BYTES else 1
    for k in range(blocks):
        yield tuple(sorted(((r.i, r.t) for r in rows.where(F.expr(f"pmod(xxhash64(i, t), {blocks}) = {k}")).collect()),
                           key=str))


def find_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    A span has its first word and the word after its last, and the UTF-8
    offsets of its start and end. Columns of ``docs`` with these names are replaced.
    """
    new = ("n_words", "hit_spans", "hit_items")
    docs = docs.select([f"`{c}`" for c in docs.columns if c.lower() not in new]).withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(f"array<{SPAN}>"),
        "hit_items": F.array().cast("array<string>")})
    place, schema = docs.columns.index(text), StructType(docs.schema.fields)
    for block in item_blocks(items, item_id, item_text):
        docs = docs.mapInArrow(_marker(docs.sparkSession.sparkContext.broadcast(block), window, place), schema)
    return docs


def _marker(block, window: int, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(block.value, window)
        for batch in batches:
            for first, last, raw, at in pieces(batch.column(place)):
                part = batch.slice(first, last - first)
                *kept, _, spans, items = part.columns
                n_words, found = automaton.scan(raw, at)
                if found:
                    spans, items = add_hits(spans, items, found)
                yield pa.RecordBatch.from_arrays([*kept, pa.array(n_words, pa.int64()), spans, items], part.schema.names)

    return run


def add_hits(spans: pa.Array, items: pa.Array, found: dict[int, tuple[list[dict], set[str]]]) -> tuple[pa.Array, pa.Array]:
    """The hits of earlier blocks together with new ones."""
    all_spans, all_items = spans.to_pylist(), items.to_pylist()
    for k, (new, listed) in found.items():
        known = [*all_spans[k], *new]
        edges = {x["first"]: x["start"] for x in known}, {x["last"]: x["end"] for x in known}
        all_spans[k] = [{"first": a, "last": b, "start": edges[0][a], "end": edges[1][b]}
                        for a, b in union([(x["first"], x["last"]) for x in known])]
        all_items[k] = sorted({*all_items[k], *listed})
    return pa.array(all_spans, spans.type), pa.array(all_items, items.type)


def hit_words() -> Column:
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])


def decontaminate(docs: DataFrame, items: DataFrame, *, text: str = "text", window: int = WINDOW,
                  max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """``docs`` without benchmark passages.

    Spans of at least ``window`` words are cut out of the text.
    Documents of which more than ``max_coverage`` of the words are hit are dropped.
    Other columns may have any name.
    """
    names = docs.columns
    docs, text = docs.toDF(*(f"c{i}" for i in range(len(names)))), f"c{names.index(text)}"
    marked = find_passages(docs, items, text=text, window=window, **options).where(
        hit_words() <= max_coverage * F.col("n_words"))
    raw, cut = F.col(text).cast("binary"), F.filter("hit_spans", lambda x: x["last"] - x["first"] >= window)
    edges = F.concat(F.array(F.lit(0)), F.flatten(F.transform(cut, lambda x: F.array(x["start"], x["end"]))),
                     F.array(F.octet_length(text)))
    kept = F.transform(F.sequence(F.lit(0), F.size(cut)), lambda i: F.substring(
        raw, F.get(edges, 2 * i) + 1, F.get(edges, 2 * i + 1) - F.get(edges, 2 * i)).cast("string"))
    return marked.withColumn(text, F.when(F.size(cut) > 0, F.array_join(kept, "")).otherwise(F.col(text))).select(
        docs.columns).toDF(*names)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and in which items'.

    The items are given by number and as a digest of their sorted ids, so that
    two versions of a corpus can be compared without listing them.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
