"""Byte-pair encoding of whole documents, and decoding, for byte-level vocabularies.

Documents are cut into the vocabulary's pre-tokens with array operations. Each
distinct pre-token of a piece is encoded once, all of them together, over a
**pair occurrence index**: every adjacent pair of symbols maps to the positions
where it stands, a heap holds the ranks in use, and the lowest rank is applied
at all of its positions before the next. A merge only touches the lists of the
pairs beside it, so the work follows the number of merges, not the number of
ranks in the vocabulary.

Texts that are null or empty give no ids and decode to the empty text.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.flat_text import RangeHash, add_columns, gather, lists, texts

VOCABULARY_FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 150_000  # distinct pre-tokens that a Python worker remembers
# Encoding and decoding workers run side by side on each core, so both work in small steps.
PIECE_BYTES = 1 << 18  # text that is encoded at once
MERGED_BYTES = 1 << 16  # new pre-tokens that are merged at once
DECODED_IDS = 1 << 17  # ids that are turned into text at once
WordEncoder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
CONTRACTED = ("s", "t", "m", "d", "re", "ve", "ll")
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Ids, merge ranks and bytes of each id, read from a tokenizer file.

    Decoding needs no ``merges``.
    """

    def __init__(self, text: str, merges: bool = True):
        parts = json.loads(text)
        to_byte, ids = byte_symbols(), parts["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        size = max(*ids.values(), *self.special.values(), 0) + 1
        content = [b""] * size
        for token, i in ids.items():
            content[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            content[i] = token.encode()
        self.byte_id = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.byte_id[b] = ids[c]
        self.length = np.array([len(x) for x in content], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(parts["model"]["merges"] if merges else ()):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 32 | ids[right]] = (rank, ids[left + right])

    def encode_words(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words together, and how many each word has."""
        group = np.cumsum(end - start) // MERGED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(start)]
        ids, counts = zip(*(self.merge_words(raw, start[a:b], end[a:b]) for a, b in pairwise(cuts)), strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def merge_words(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = end - start
        # A separator of -1 after each word keeps pairs from crossing words.
        stride = np.cumsum(length + 1)
        token = np.full(int(stride[-1]) if len(stride) else 0, -1, np.int64)
        inside = np.ones(len(token), bool)
        inside[stride - 1] = False
        token[inside] = self.byte_id[gather(raw, start, length)]
        token = self.merge_pairs(token)
        kept = np.concatenate([[0], np.cumsum(token >= 0)])
        return token[token >= 0], kept[stride] - kept[stride - length - 1]

    def merge_pairs(self, token: np.ndarray) -> np.ndarray:
        """Apply the merges to symbols in which -1 parts the words; -2 marks a used-up place."""
        merges, size = self.merges, len(token)
        pairs = np.where((token[:-1] >= 0) & (token[1:] >= 0), token[:-1] << 32 | token[1:], -1)
        order = np.argsort(pairs, kind="stable")
        found, begin = np.unique(pairs[order], return_index=True)
        places = {p: x.tolist() for p, x in zip(found.tolist(), np.split(order, begin[1:]), strict=True)
                  if p in merges} if size > 1 else {}
        ranks = [(merges[p][0], p) for p in places]
        heapq.heapify(ranks)
        token, after, before = [*token.tolist(), -1], list(range(1, size + 2)), list(range(-1, size))

        def note(pair: int, place: int) -> None:
            if pair in places:
                places[pair].append(place)
            elif pair in merges:
                places[pair] = [place]
                heapq.heappush(ranks, (merges[pair][0], pair))

        while ranks:
            _, pair = heapq.heappop(ranks)
            left, right, made = pair >> 32, pair & 0xFFFFFFFF, merges[pair][1]
            for i in sorted(places.pop(pair)):
                j = after[i]
                if token[i] != left or token[j] != right:
                    continue
                token[i], token[j] = made, -2
                k, h = after[j], before[i]
                after[i], before[k] = k, i
                if token[k] >= 0:
                    note(made << 32 | token[k], i)
                if token[h] >= 0:
                    note(token[h] << 32 | made, h)
        return np.array(token[:size], np.int64)

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and the row offsets into them for the id offsets ``at``."""
        lengths = self.length[ids]
        return gather(self.content, self.start[ids], lengths), np.concatenate([[0], np.cumsum(lengths)])[at]


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    patterns = [(kind, regex.compile(p)) for kind, p in (
        (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+"))]
    # Block by block, as a string of all characters would take more memory than the rest of a worker's tables.
    for first in range(0, 0x110000, 0x800):
        if not 0xD800 <= first < 0xE000:
            text = "".join(map(chr, range(first, first + 0x800)))
            for kind, pattern in patterns:
                for m in pattern.finditer(text):
                    classes[first + m.start():first + m.end()] = kind
    return classes


def code_points(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character starts, and its code point."""
    first = np.flatnonzero((raw & 0xC0) != 0x80)
    lead = raw[first].astype(np.uint32)
    value = lead.copy()
    for low, high, bits, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0x100, 0x07, 3)):
        here = np.flatnonzero((lead >= low) & (lead < high))
        x = lead[here] & bits
        for k in range(1, more + 1):
            x = x << 6 | (raw[first[here] + k] & 0x3F)
        value[here] = x
    return first, value


def pre_tokens(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each pre-token starts: contractions, and runs of letters, numbers,
    white space or other characters, each with one space before it if there is one."""
    if not len(raw):
        return np.zeros(0, np.int64)
    first, point = code_points(raw)
    kind = character_classes()[point]
    size = len(first)
    row = np.zeros(size + 1, bool)
    row[np.searchsorted(first, at)] = True
    run = row.copy()
    run[1:-1] |= kind[1:] != kind[:-1]
    cut = run[:-1].copy()
    # White space before a word: its last character parts from the others; a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~row[1:-1])
    cut[last] = True
    joined = last[point[last] == 32]
    cut[joined + 1] = False
    # Contractions: an apostrophe that starts a pre-token, with the letters after it.
    for i in np.flatnonzero((point == 39) & cut).tolist():
        stop = i + 1
        while stop < min(size, i + 3) and not row[stop]:
            stop += 1
        tail = "".join(map(chr, point[i + 1:stop].tolist()))
        n = 1 if tail[:1] in CONTRACTED else 2 if tail in CONTRACTED else 0
        if n:
            cut[i + 1] = False
            if i + 1 + n < size:
                cut[i + 1 + n] |= kind[i + 1 + n] == LETTER
    return first[cut]


class Encoder:
    """Encodes pieces of text and remembers the ids of the pre-tokens it has met.

    ``encode_words`` takes bytes with the start and end of each word, and
    returns the ids of all words and how many each has. ``special`` holds the
    strings that are one id wherever they stand in a text. Each of the
    ``known_words`` that it remembers takes about 40 bytes.
    """

    def __init__(self, encode_words: WordEncoder, special: dict[str, int], known_words: int = KNOWN_WORDS):
        self.encode_words, self.known_words = encode_words, known_words
        self.special = {k.encode(): v for k, v in special.items()}
        self.forget()

    def forget(self) -> None:
        words = [np.frombuffer(x, np.uint8) for x in self.special]
        names = np.array([RangeHash(x).of_words(np.array([0]), np.array([len(x)]))[0] for x in words], np.uint64)
        order = np.argsort(names)
        self.known, self.start, self.length = names[order], order, np.ones(len(order), np.int64)
        self.ids = np.array([*self.special.values()], np.int32)

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
        place = np.minimum(np.searchsorted(self.known, names), len(self.known) - 1)
        return place, self.known[place] == names

    def encode(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and the row offsets into them."""
        marks = self.special_places(raw, at)
        start = pre_tokens(raw, np.union1d(at, marks))
        for a, b in marks:
            start = np.delete(start, slice(*np.searchsorted(start, [a + 1, b])))
        end = np.append(start[1:], len(raw))
        names, sample, which = np.unique(RangeHash(raw).of_words(start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.known_words:
            self.forget()
        place, found = self.find(names)
        if not found.all():
            new = sample[~found]
            ids, length = self.encode_words(raw, start[new], end[new])
            begin = len(self.ids) + np.cumsum(length) - length
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            spot = np.searchsorted(self.known, names[~found])
            self.known = np.insert(self.known, spot, names[~found])
            self.start, self.length = np.insert(self.start, spot, begin), np.insert(self.length, spot, length)
            place, _ = self.find(names)
        length = self.length[place][which]
        ids = gather(self.ids, self.start[place][which], length)
        return ids, np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, at)]

    def special_places(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Start and end of each special string that lies within one row."""
        text, found = raw.tobytes(), []
        for word in self.special:
            p = text.find(word)
            while p >= 0:
                inside = np.searchsorted(at, p, "right") == np.searchsorted(at, p + len(word), "left")
                if inside:
                    found.append((p, p + len(word)))
                p = text.find(word, p + (len(word) if inside else 1))
        return np.array(sorted(found), np.int64).reshape(-1, 2)


@functools.lru_cache(maxsize=2)
def _indexed_encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    words = Vocabulary(vocabulary)
    return Encoder(words.encode_words, words.special)


@functools.lru_cache(maxsize=2)
def _decoder(vocabulary: str) -> Vocabulary:
    return Vocabulary(vocabulary, merges=False)


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as an array column.

    The ids are those that the vocabulary's own tokenizer gives without added
    special tokens; a special token's string inside a text is that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def make():
        encoder = _indexed_encoder(shared.value)
        return lambda raw, at: [lists(*encoder.encode(raw, at))]

    return add_columns(docs, text, [StructField(ids, ArrayType(IntegerType()))], make, PIECE_BYTES)


def decode(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ids stands for; null is the empty text.

    Ids may end inside a character; such bytes become the replacement character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    docs = docs.select([f"`{c}`" for c in docs.columns if c.lower() != text.lower()])
    place, schema = docs.columns.index(ids), StructType([*docs.schema.fields, StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _decoder(shared.value)
        for batch in batches:
            column = batch.column(place).fill_null([])
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_IDS, "right")) - 1)
                some = column.slice(first, last - first)
                raw, at = words.decode(some.flatten().to_numpy(), ends[first:last + 1] - ends[first])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, last - first).columns, valid_texts(raw, at)], schema.names)
                first = last

    return docs.mapInArrow(run, schema)


def valid_texts(raw: np.ndarray, at: np.ndarray) -> pa.Array:
    """Rows of text; only rows that aren't valid UTF-8 are rewritten."""
    made = texts(raw, at)
    try:
        made.validate(full=True)
    except pa.ArrowInvalid:
        made = pa.array([raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)])
    return made


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them.

    Comparing ``decoded_sha256`` with the digest of the stored text shows that
    encoding loses nothing; comparing ``ids_sha256`` between two runs or two
    encoders shows that they agree on every id.
    """
    path = vocabulary_path()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
