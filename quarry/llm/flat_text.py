"""Text columns as flat byte arrays, so that NumPy handles many documents at once.

Arrow already keeps a text column as one UTF-8 buffer and a list of offsets.
The helpers here cut a batch into pieces of bounded size, hash any byte range
in constant time after one pass, and gather ranges of different lengths.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 1 << 20
LONG_WORD = 256  # bytes
HASH_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def flat_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets into them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]] if len(at) else raw[:0], at - at[0] if len(at) else at


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole rows ``first:last`` with their bytes and offsets, about ``size`` bytes at a time.

    A single longer text makes a piece of its own; texts are never cut.
    """
    raw, at = flat_column(column)
    first, rows = 0, len(column)
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(HASH_BASE), run(pow(HASH_BASE, -1, 1 << 64))


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """64-bit hashes of byte ranges: equal bytes give equal hashes wherever they stand."""

    def __init__(self, raw: np.ndarray, fold: np.ndarray | None = None):
        """``fold`` maps each byte to the byte it counts as, for instance to lower case."""
        values = _byte_values() if fold is None else _byte_values()[fold]
        self.raw, self.fold = raw, fold
        size = 1 << max(12, int(len(raw)).bit_length())
        self.power, self.inverse = _powers(size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values[raw] * self.power[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        lengths = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + lengths)

    def of_words(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ranges that don't overlap. Long ones get a digest, since there are
        long texts, such as the Thue-Morse sequence and its complement, that ``of`` can't tell apart."""
        names = self.of(start, end)
        for i in np.flatnonzero(end - start > LONG_WORD).tolist():
            word = self.raw[start[i]:end[i]]
            data = word if self.fold is None else self.fold[word]
            names[i] = int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little")
        return names


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(length)
    shift = np.repeat(start - (ends - length), length)
    return flat[shift + np.arange(len(shift))]


@functools.lru_cache(maxsize=1)
def lower_ascii() -> np.ndarray:
    """Each byte's value after A-Z turn to a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold


def spans_of(in_word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of word bytes that stays inside a row, and the
    number of words before each row offset."""
    edge = np.zeros(len(in_word) + 1, bool)
    edge[1:-1] = in_word[1:] & ~in_word[:-1]
    if len(in_word):
        edge[0] = in_word[0]
    inner = at[:-1][at[:-1] < len(in_word)]
    edge[inner] = in_word[inner]
    start = np.flatnonzero(edge)
    stop = np.ones(len(in_word) + 1, bool)
    stop[:-1] = ~in_word
    stop[at] = True
    stops = np.flatnonzero(stop)
    end = stops[np.searchsorted(stops, start, "right")]
    return start, end, np.searchsorted(start, at)


def add_columns(docs: DataFrame, source: str, fields: list[StructField],
                make: Callable[[], Callable[[np.ndarray, np.ndarray], list[pa.Array]]],
                size: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with columns computed from the text column ``source``, in pieces of about ``size`` bytes.

    ``make`` is called once per task and returns a function from a piece's
    bytes and row offsets to one array per field. Columns of ``docs`` that
    have the name of a new one are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in fields}]
    docs = docs.select([f"`{c}`" for c in dict.fromkeys([*kept, source])])
    place, extra = docs.columns.index(source), source not in kept
    schema = StructType([f for f in docs.schema.fields if not (extra and f.name == source)] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for first, last, raw, at in pieces(batch.column(place), size):
                part = batch.slice(first, last - first).columns
                if extra:
                    del part[place]
                yield pa.RecordBatch.from_arrays([*part, *compute(raw, at)], schema.names)

    return docs.mapInArrow(run, schema)


def lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Rows of values, cut at the offsets ``at``."""
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))


def texts(raw: np.ndarray, at: np.ndarray) -> pa.Array:
    """Rows of UTF-8 text, cut at the byte offsets ``at``."""
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw))
