"""Secrets in documents: keywords first, patterns only beside them, checksums last.

One Aho-Corasick automaton finds all keywords in a single pass. Patterns are
then matched at those places alone, anchored there. Keys that carry their own
checksum (``github``, ``npm``) are reported only if it is right, which leaves
out placeholders. Long hexadecimal runs have no keyword; they are found by length.

Kinds, in their order: ``assign`` (a value of 8 characters or more given to a
name such as ``password`` or ``api_key``), ``access`` (cloud access keys that
start with AKIA), ``hex`` (32 hexadecimal digits or more), ``github``, ``npm``.
Matches of one kind don't overlap; the leftmost counts. Null and empty texts
have none.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.flat_text import add_columns, spans_of

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
#: What each kind looks like at its keyword.
PATTERNS = {
    "assign": re.compile(
        rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "github": re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "npm": re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
ASSIGNED, ACCESS, HEX = 8, 16, 32  # fewest characters
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(key: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 after the prefix."""
    body, digits = key[-36:-6], key[-6:]
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body)


def counts(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[2]) >= ASSIGNED
    if kind == "access":
        return len(match[0]) >= ACCESS
    return checksum_holds(match[0])


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def hexadecimal() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"0123456789abcdef")] = True
    return table


class Scanner:
    """Finds secrets in pieces of text."""

    def __init__(self):
        self.keywords, self.hex = keyword_automaton(), hexadecimal()

    def find(self, raw: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, str]]:
        """Row, start and end in the piece's bytes, and kind of each secret."""
        data, found = raw.tobytes(), []
        # Latin-1 gives one character a byte, so places in the lowered text are places in the data.
        hits = [(end + 1 - size, kind) for end, (kind, size) in self.keywords.iter(data.lower().decode("latin-1"))]
        done = dict.fromkeys(KINDS, 0)
        for start, kind in sorted(hits):
            if start < done[kind]:
                continue
            row = int(np.searchsorted(at, start, "right")) - 1
            match = PATTERNS[kind].match(data, start, int(at[row + 1]))
            if match:
                done[kind] = match.end()
                if counts(kind, match):
                    found.append((row, start, match.end(), kind))
        start, end, _ = spans_of(self.hex[raw], at)
        long = end - start >= HEX
        rows = np.searchsorted(at, start[long], "right") - 1
        found += [(r, a, b, "hex") for r, a, b in zip(rows.tolist(), start[long].tolist(), end[long].tolist(), strict=True)]
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[3])))

    def __call__(self, raw: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        rows: list[list[dict]] = [[] for _ in range(len(at) - 1)]
        current, place, before = -1, 0, 0
        for row, a, b, kind in self.find(raw, at):
            if row != current:
                current, place, before = row, int(at[row]), 0
            before += int(np.count_nonzero((raw[place:a] & 0xC0) != 0x80))  # characters, not bytes, since the last secret
            place = a
            rows[row].append({"kind": kind, "start": before, "end": before + b - a})
        return [pa.array(rows, SPANS)]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, *, text: str = "text", column: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``kind``, ``start`` and ``end`` (in characters, end exclusive), by start."""
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                       StructField("end", IntegerType())])
    return add_columns(docs, text, [StructField(column, ArrayType(span))], Scanner)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, all spans, and a digest of the basic kinds' spans."""
    docs = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
