"""Near-duplicate documents: MinHash bands, then verification that stops early.

A document is the set of its distinct runs of five words (``shingles``). Two
documents are linked if their sets' Jaccard similarity is at least
``similarity`` percent; groups are the connected components of the links.

1. Documents with equal sets form a class at once, and one stands for it.
2. Signatures of 252 minimum hashes are cut into 42 bands of six. Classes that
   agree in a whole band share a bucket.
3. Every member of a bucket is compared with the bucket's first member. That
   joins most copies, and pairs that are joined already need no comparison.
4. In buckets that still hold different groups, members of different groups are
   compared block by block, so a large bucket becomes many tasks of equal size.

Comparison is sequential and Bayesian: the signatures are read in batches, and
a pair is given up as soon as the posterior probability of reaching the
similarity falls below ``MISS``. Pairs that survive are confirmed on the full
sets. A pair exactly at the threshold shares no band with probability 3e-4.

Texts that are null or without words have an empty set and stay alone. Rows
that share an id count as one document when groups are formed; rows without id
get a group only through equal or similar rows that have one.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from quarry.llm.flat_text import RangeHash, add_columns, lists, lower_ascii, mix, pieces, spans_of
from quarry.operators.graph import Graph, connected_components
from quarry.session import brief_shuffles, scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
BANDS, BAND_ROWS = 42, 6
BATCH = 36  # signature values read between two looks at the posterior
MISS = 1e-3
BLOCK_MEMBERS = 512


@functools.lru_cache(maxsize=1)
def word_bytes() -> np.ndarray:
    """Every byte but ASCII white space belongs to a word."""
    table = np.ones(256, bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return table


def shingle_sets(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each row, one row after the other, and the row offsets."""
    start, end, row = spans_of(word_bytes()[raw], at)
    words = RangeHash(raw, lower_ascii()).of_words(start, end)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    joined = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = mix(joined + padded[k:k + len(words)])
    sets = []
    for a, b in zip(row[:-1].tolist(), row[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(joined[a:b - SHINGLE_WORDS + 1]))
        elif b > a:  # a shorter text is one shingle
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k])
            sets.append(whole)
        else:
            sets.append(words[:0])
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


@functools.lru_cache(maxsize=1)
def multipliers() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 63, (BANDS * BAND_ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of minimum hashes for each set that isn't empty."""
    begin = at[:-1][np.diff(at) > 0]
    out = np.empty((len(begin), BANDS * BAND_ROWS), np.uint64)
    if len(begin):
        for k, (turn, factor) in enumerate(multipliers()):
            out[:, k] = np.minimum.reduceat((sets ^ turn) * factor, begin)
    return mix(out)


def rows_of_bytes(table: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Each table row as binary; null where ``filled`` is false."""
    values = iter([x.tobytes() for x in table])
    return pa.array([next(values) if f else None for f in filled.tolist()], pa.binary())


SKETCH = [StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
          StructField("sketch", BinaryType()), StructField("bands", ArrayType(LongType()))]


def _sketch_piece(raw: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    sets, cut = shingle_sets(raw, at)
    sizes, filled = np.diff(cut), np.diff(cut) > 0
    sign = signatures(sets, cut)
    keys = np.zeros((len(sign), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + sign[:, k::BAND_ROWS])
    sums = [np.concatenate([[0], np.cumsum(mix(sets ^ np.uint64(seed)))]).astype(np.uint64) for seed in (1, 2)]
    names = [pa.array((mix(x[cut[1:]] - x[cut[:-1]])).view(np.int64)) for x in sums]
    keyed = np.concatenate([[0], np.cumsum(filled * BANDS)])
    return [pa.array(sizes, pa.int64()), *names, rows_of_bytes((sign & 0xFF).astype(np.uint8), filled),
            lists(keys.reshape(-1).view(np.int64), keyed)]


@functools.lru_cache(maxsize=8)
def fewest_matches(similarity: int) -> list[int]:
    """After each batch, the fewest equal values with which a pair can still be similar.

    With a uniform prior, the chance that the similarity exceeds t after m of n
    equal values is that of at most m successes in n + 1 trials of chance t.
    """
    t, out = similarity / 100, []
    for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        chance, m = (1 - t) ** (n + 1), 0
        while chance < MISS:
            m += 1
            chance += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def plausible(left: np.ndarray, right: np.ndarray, x: np.ndarray, y: np.ndarray, similarity: int) -> np.ndarray:
    """Which of the pairs ``left[x], right[y]`` of sketches may be similar."""
    open_pairs, equal = np.arange(len(x)), np.zeros(len(x), np.int64)
    for k, least in enumerate(fewest_matches(similarity)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal += (left[x[open_pairs], part] == right[y[open_pairs], part]).sum(1)
        kept = equal >= least
        open_pairs, equal = open_pairs[kept], equal[kept]
    return open_pairs


def table(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a table."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for _, _, raw, at in pieces(texts):
        sets, cut = shingle_sets(raw, at)
        yield from np.split(sets, cut[1:-1])


def confirm(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    Texts travel to the pairs, not sets: these are larger and don't compress.
    """
    both = pairs.join(texts.toDF("a", "text_of_a"), "a").join(texts.toDF("b", "text_of_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (x, y) in enumerate(zip(sets_of(batch.column(2)), sets_of(batch.column(3)), strict=True)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= similarity * (len(x) + len(y) - shared):
                    kept.append(i)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    return both.select("a", "b", "text_of_a", "text_of_b").mapInArrow(run, "a bigint, b bigint").distinct()


def likely_pairs(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` that their sketches don't rule out."""
    sketches = classes.select("node", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.arange(len(batch))
            kept = plausible(table(batch.column(2), np.uint8), table(batch.column(3), np.uint8), every, every, similarity) \
                if len(batch) else every
            yield batch.select([0, 1]).take(pa.array(kept))

    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint").distinct()


def pairs_between_groups(members: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Likely pairs ``a, b`` of different groups that share a bucket.

    ``members`` has ``bucket``, ``band``, ``node`` and ``component``. A bucket is
    cut into blocks; each pair of blocks is one row to compare, whatever the
    size of the bucket. A pair comes out of the first band that it shares.
    """
    mixed = members.groupBy("bucket", "band").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("bucket", "band", F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = members.join(mixed, ["bucket", "band"]).join(classes.select("node", "sketch", "bands"), "node")
    rows = rows.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = rows.groupBy("bucket", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("component").alias("components"),
        F.collect_list("own").alias("own"), F.collect_list("sketch").alias("sketches"),
        F.collect_list("bands").alias("bands"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                band, i, j = (batch.column(k)[r].as_py() for k in range(3))
                node, group, own = (batch.column(k)[r].values.to_numpy() for k in (3, 4, 5))
                sketch = table(batch.column(6)[r].values, np.uint8)
                bands = batch.column(7)[r].values.flatten().to_numpy().reshape(-1, BANDS)
                apart = group[:, None] != group[None]
                apart &= node[:, None] < node[None] if i == j else (own[:, None] == i) & (own[None] == j)
                x, y = np.nonzero(apart)
                kept = plausible(sketch, sketch, x, y, similarity)
                x, y = x[kept], y[kept]
                first = ~(bands[x, :band] == bands[y, :band]).any(1)
                x, y = x[first], y[first]
                yield pa.RecordBatch.from_arrays([pa.array(node[x]), pa.array(node[y])], ["a", "b"])

    return groups.select("band", "i", "j", "nodes", "components", "own", "sketches", "bands").mapInArrow(
        run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's group."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    equal = ["set_a", "set_b"]
    with brief_shuffles(spark):
        rows = stored(add_columns(texts, "text", SKETCH, lambda: _sketch_piece).drop("text"), "sketches")
        lowest = rows.where("n_shingles > 0").groupBy(equal).agg(F.min("doc_id").alias("node")).where("node is not null")
        lowest = stored(lowest, "classes")

        def representatives(named: DataFrame, *columns: str) -> DataFrame:
            found = rows.select("doc_id", *equal, *columns).join(named, equal).where("doc_id = node")
            return found.dropDuplicates(["node", *equal]).select("node", *columns)

        bucket = Window.partitionBy("bucket", "band")
        spread = representatives(lowest, "bands").select("node", F.posexplode("bands").alias("band", "bucket"))
        members = stored(spread.withColumn("pivot", F.min("node").over(bucket)).withColumn(
            "last", F.max("node").over(bucket)).where("pivot < last").drop("last"), "members")
        nodes = members.select("node").distinct()

        # Most documents share no bucket, so only the others' sketches and texts are kept for comparison.
        classes = stored(representatives(lowest.join(nodes, "node", "left_semi"), "sketch", "bands"), "representatives")
        compared = stored(texts.join(nodes.toDF("doc_id"), "doc_id", "left_semi").distinct(), "texts")

        stars = members.where("node > pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
        likely = stored(likely_pairs(stars, classes, similarity), "likely")
        links = stored(confirm(likely, compared, similarity), "links")
        groups = connected_components(Graph(nodes.toDF("id"), links.toDF("src", "dst"))).toDF("node", "component")
        between = stored(pairs_between_groups(members.join(groups, "node"), classes, similarity), "more-likely")
        more = stored(confirm(between, compared, similarity), "more-links")
        edges = links.union(more).toDF("src", "dst")
        groups = connected_components(Graph(nodes.toDF("id"), edges)).toDF("node", "component")
        named = stored(lowest.join(groups, "node", "left").select(
            *equal, F.coalesce("component", "node").alias("component")), "groups")

    return rows.select("doc_id", "n_shingles", *equal).join(named, equal, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(
            F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep.

    Keeping the rows marked ``kept`` leaves one document of each group, the one
    with the smallest id, and all documents that have no near copy.
    """
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
