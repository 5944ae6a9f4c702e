"""Long byte strings that occur more than once, found by sorting sampled positions.

A suffix array of the whole corpus would show them as neighbours with a long
common prefix, but no cluster wants to sort every byte position. As in the
difference-cover construction, only a sample is sorted, chosen so that equal
strings are sampled at equal places, and the other positions follow from it:

1. **Sample.** Of the ``ANCHOR_BYTES`` long strings inside a window of
   ``length`` bytes, the one with the smallest hash is the window's anchor.
   Equal windows have the same anchor at the same place. A difference cover
   fixes its places in advance and keeps about 9% of all for windows of 200
   bytes; anchors, which depend on the content, are about 1.5%.
2. **Name.** Neighbouring windows with one anchor form a segment. Segments are
   named by their content; all windows of a name that occurs twice repeat.
3. **Merge the rest.** Where segments agree in the anchor but not in the name,
   a repeat begins or ends. Their texts are brought together by anchor, and
   their windows compared one by one.

Names are 64-bit hashes in place of ranks, so no global renumbering is needed.
Anchors that very many different segments share are compared through Spark's
grouping, window by window, instead of within a task.

Null and empty texts, and those shorter than ``length``, lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.flat_text import RangeHash, gather, mix, pieces
from quarry.session import scratch_path

LENGTH = 200
ANCHOR_BYTES = 32
PLACE_BITS = 26  # a text may have 64 MB; longer ones are compared with coarser hashes
GROUP_SEGMENTS = 20_000
TOGETHER_BYTES = 2 << 20


def segments(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first and last window start, anchor hash and name of each segment."""
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes, bits = RangeHash(raw), max(PLACE_BITS, int(len(raw)).bit_length())
    place = np.arange(len(raw) - ANCHOR_BYTES + 1)
    anchors = hashes.of(place, place + ANCHOR_BYTES)
    low = np.uint64((1 << bits) - 1)
    least, width, reach = (anchors & ~low) | place.astype(np.uint64), length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least & low).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(anchor)]
    whole = np.arange(length, length + len(anchor)) <= at[row + 1]
    begins = np.ones(len(anchor), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(begins & whole)
    ends = np.flatnonzero(np.append(begins | ~whole, True))
    last = ends[np.searchsorted(ends, first, "right")] - 1
    offset = (anchor[first] - first).astype(np.uint64)
    return row[first], first, last, anchors[anchor[first]], mix(hashes.of(first, last + length) + offset)


def find_segments(texts: DataFrame, length: int) -> DataFrame:
    """All segments of ``doc`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in pieces(batch.column(1)):
                row, first, last, anchor, name = segments(raw, at, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(row)),
                     pa.array((first - at[row]).astype(np.int32)), pa.array((last - at[row]).astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(name.view(np.int64))],
                    ["doc", "first", "last", "anchor", "name"])

    return texts.mapInArrow(run, "doc bigint, first int, last int, anchor bigint, name bigint")


def bring_texts(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The segments ``wanted`` with their bytes as ``content``."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor", "times")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in pieces(batch.column(1)):
                parts = batch.column(2).slice(start, end - start)
                row = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
                first, last, anchor, times = parts.flatten().flatten()
                begin, size = at[row] + first.to_numpy(), last.to_numpy() - first.to_numpy() + length
                content = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(
                    np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.py_buffer(gather(raw, begin, size))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(row)), first, anchor, times, content],
                    ["doc", "first", "anchor", "times", "content"])

    return texts.join(lists, "doc").select("doc", "text", "parts").mapInArrow(
        run, "doc bigint, first int, anchor bigint, times bigint, content binary")


def window_names(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the batch's segments: its segment, its place in it, and its name."""
    content = batch.column("content").to_pylist()
    sizes = np.array([len(x) for x in content])
    hashes = RangeHash(np.frombuffer(b"".join(content), np.uint8))
    windows = sizes - length + 1
    segment = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(sizes) - sizes)[segment] + place
    return segment, place, hashes.of(start, start + length)


def runs(batch: pa.RecordBatch, segment: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Windows in order as ``doc``, ``first`` and ``last`` of each unbroken run."""
    new = np.ones(len(segment), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(segment))[:len(begin)] - 1
    first = batch.column("first").to_numpy()[segment[begin]]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc").take(pa.array(segment[begin])), pa.array((first + place[begin]).astype(np.int32)),
         pa.array((first + place[end]).astype(np.int32))], ["doc", "first", "last"])


def compare_windows(contents: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in segments that share an anchor but not their name."""

    def compared(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        segment, place, names = window_names(batch, length)
        _, which = np.unique(names, return_inverse=True)
        times = np.bincount(which, weights=batch.column("times").to_numpy()[segment])
        repeated = times[which] > 1
        return runs(batch, segment[repeated], place[repeated])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            anchor, first = batch.column("anchor").to_numpy(), 0
            for cut in [*(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(batch)]:
                if waiting and size > TOGETHER_BYTES and waiting[-1].column("anchor")[-1].as_py() != anchor[first]:
                    yield compared(waiting)
                    waiting, size = [], 0
                waiting.append(batch.slice(first, cut - first))
                size += waiting[-1].column("content").nbytes
                first = cut
        if size:
            yield compared(waiting)

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, RUNS)


def compare_by_name(contents: DataFrame, length: int) -> DataFrame:
    """The same for anchors of very many segments: Spark counts the names of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment, place, names = window_names(batch, length)
            rows = pa.array(segment)
            first = batch.column("first").to_numpy()[segment] + place
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(rows), pa.array(first.astype(np.int32)), batch.column("times").take(rows),
                 pa.array(names.view(np.int64))], ["doc", "first", "times", "name"])

    windows = contents.mapInArrow(run, "doc bigint, first int, times bigint, name bigint")
    twice = windows.groupBy("name").agg(F.sum("times").alias("n")).where("n > 1").select("name")
    return windows.join(twice, "name").select("doc", "first", F.col("first").alias("last"))


RUNS = "doc bigint, first int, last int"


def remove_repeats(docs: DataFrame, *, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``repeats`` (start and end of each removed run of
    bytes) and ``kept``, the other bytes. Columns of these names are replaced.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else too, in the same text or another.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Equal texts lose the same bytes, so a text's hash can stand for its rows.
    texts = docs.select(F.xxhash64(text).alias("doc"), F.col(text).cast("string").alias("text")).where(
        F.octet_length("text") >= length)
    found = stored(find_segments(texts, length), "segments")
    names = found.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("times"), F.min("doc").alias("doc"))
    names = names.withColumn("repeated", F.col("times") > 1)
    mixed = names.groupBy("anchor").agg(F.count(F.lit(1)).alias("names"), F.min("repeated").alias("all_repeated")).where(
        (F.col("names") > 1) & ~F.col("all_repeated")).select("anchor", "names")
    names = stored(names.join(mixed, "anchor", "left").where("repeated or names is not null"), "names")

    # All segments are shuffled for this join; most belong to no name that is sought, so what follows is small.
    held = stored(found.join(names.withColumnRenamed("doc", "chosen"), ["anchor", "name"]), "held")
    whole = held.where("repeated").select("doc", "first", "last")
    wanted = held.where("names is not null and doc = chosen").groupBy("anchor", "name").agg(
        F.min(F.struct("doc", "first", "last")).alias("at"), F.first("times").alias("times"), F.first("names").alias("names"))
    wanted = wanted.select("at.*", "anchor", "times", "names")
    few = bring_texts(wanted.where(F.col("names") <= GROUP_SEGMENTS), texts, length)
    many = wanted.where(F.col("names") > GROUP_SEGMENTS)
    parts = [whole, compare_windows(few, length)]
    if not many.isEmpty():
        parts.append(compare_by_name(bring_texts(many, texts, length), length))
    covered = parts[0]
    for part in parts[1:]:
        covered = covered.union(part)
    covered = stored(covered.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("repeats")), "covered")
    return without(docs, covered, text, length)


def without(docs: DataFrame, covered: DataFrame, text: str, length: int) -> DataFrame:
    """``docs`` less the windows that ``covered`` lists for each text."""
    names = [c for c in docs.columns if c.lower() not in ("n_bytes", "repeats", "kept")]
    keyed = docs.select(*(f"`{c}`" for c in names), F.xxhash64(text).alias("repeats_key"))
    rows = keyed.join(covered.withColumnRenamed("doc", "repeats_key"), "repeats_key", "left").select(
        *(f"`{c}`" for c in names), "repeats")
    place, plain = names.index(text), docs.select(*(f"`{c}`" for c in names)).schema
    added = StructType.fromDDL("n_bytes bigint, repeats array<struct<start:int,end:int>>, kept binary")
    schema = StructType(plain.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in pieces(batch.column(place)):
                part = batch.slice(start, end - start)
                listed = part.column(len(names)).fill_null([])
                row = np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())
                first, last = (x.to_numpy() for x in listed.flatten().flatten())
                steps = np.bincount(at[row] + first, minlength=len(raw) + 1) - np.bincount(
                    at[row] + last + length, minlength=len(raw) + 1)
                gone = np.cumsum(steps)[:len(raw)] > 0
                edges = np.zeros(len(raw) + 1, bool)
                edges[1:-1] = gone[1:] & ~gone[:-1]
                edges[at[:-1]] = True
                begin = np.flatnonzero(edges[:-1] & gone)
                stop = np.flatnonzero(np.append(~gone, True) | np.isin(np.arange(len(raw) + 1), at))
                finish = stop[np.searchsorted(stop, begin, "right")]
                owner = np.searchsorted(at, begin, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array((begin - at[owner]).astype(np.int32)), pa.array((finish - at[owner]).astype(np.int32))],
                    ["start", "end"])
                kept = np.concatenate([[0], np.cumsum(~gone)])[at].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(names)], pa.array(np.diff(at)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, at).astype(np.int32)), spans),
                     pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(kept), pa.py_buffer(raw[~gone])])],
                    schema.names)

    return rows.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document also stand elsewhere in the corpus, in how many
    runs, and a digest of what is left of it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
