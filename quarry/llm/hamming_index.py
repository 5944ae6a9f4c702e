"""Nearest vectors by multi-index hashing over learned binary codes.

A rotation is learned on a bounded sample so that the signs of the rotated,
centred vectors keep near vectors near (iterative quantisation). A code is cut
into substrings of eight bits, and each task indexes its rows by every
substring. If two codes differ in at most r of all bits, they differ in at most
r / (number of substrings) bits of some substring; so probing the substring
values that close to the query's finds every code within radius r. What is
found is ranked by exact Euclidean distance on the original vectors.

The radius is learned too: the one that holds ``COVERED`` of the sample's true
neighbours. Should a task's rows hold fewer codes within it than asked for, the
radius grows until there are enough or no rows are left.

Vectors that are null, zero, of another length than most, or that hold a null
or non-finite component take no part, nor do rows without id. A row is never
its own neighbour, nor that of another row with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_VECTORS = 8_000
COVERED = 0.985
QUERY_BLOCK = 4_000
TURNS = 30
ROW_BLOCK = 20_000


class Coder(NamedTuple):
    """What the sample taught: the centre, the rotation and the radius."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector; every byte is a substring of the code."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def usable(vectors: DataFrame, vec_id: str, column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(column).isNotNull()).where(
        ~bad & F.exists(column, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes.n if sizes else 0))


def learn(rows: DataFrame, neighbours: int) -> Coder | None:
    """Fit the codes on at most about ``SAMPLE_VECTORS`` vectors."""
    share = SAMPLE_VECTORS / max(1, rows.count())
    some = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1_000_000)) < int(min(1, share) * 1_000_000) + 1)
    found = np.array([r.vector for r in some.select("vector").collect()])
    if not len(found):
        return None
    centre = found.mean(0)
    moved, size = found - centre, found.shape[1]
    _, axes = np.linalg.eigh(moved.T @ moved)
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]
    flat = moved @ axes
    for _ in range(TURNS):  # the rotation that brings the vectors closest to the corners of a cube
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    coder = Coder(centre, axes @ turn, 0)
    codes, apart = coder.codes(found), []
    for i in range(0, len(found), max(1, len(found) // 400)):
        near = np.argsort(((found - found[i]) ** 2).sum(1), kind="stable")[1:neighbours + 1]
        apart += np.bitwise_count(codes[near] ^ codes[i]).sum(1).tolist()
    return coder._replace(radius=int(np.quantile(apart, COVERED)) if apart else size)


class SubstringIndex:
    """Rows listed by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.listed = [np.argsort(column, kind="stable") for column in codes.T]
        self.start = [np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        reach = radius // len(code)
        for k, value in enumerate(code):
            for near in np.flatnonzero(np.bitwise_count(VALUES ^ value) <= reach):
                found[self.listed[k][self.start[k][near]:self.start[k][near + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


VALUES = np.arange(256, dtype=np.uint8)


def nearest(queries: DataFrame, vectors: DataFrame, *, neighbours: int = 10, vec_id: str = "vec_id",
            column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest vectors, equal ones by id."""
    rows, asked = usable(vectors, vec_id, column), usable(queries, vec_id, column).distinct()
    spark, coder = vectors.sparkSession, learn(rows, neighbours)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = spark.createDataFrame([], "query int, query_id bigint, vec_id bigint, score double")
    for k in range(blocks if coder else 0):
        # About QUERY_BLOCK vectors; further queries are further passes over the rows.
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("id", "vector").collect()
        if some:
            block = np.array([r.id for r in some]), np.array([r.vector for r in some])
            search = _search(spark.sparkContext.broadcast((coder, *block)), neighbours)
            part = rows.mapInArrow(search, found.schema)
            found = found.union(part.withColumn("query", F.col("query") * blocks + k))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def _search(shared, neighbours: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, query_ids, queries = shared.value
        codes = coder.codes(queries)
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for first in range(0, len(batch), ROW_BLOCK):
                part = batch.slice(first, ROW_BLOCK)
                ids = part.column(0).to_numpy()
                vectors = part.column(1).flatten().to_numpy().reshape(len(ids), -1)
                index = SubstringIndex(coder.codes(vectors))
                for q, (own, query) in enumerate(zip(query_ids, queries, strict=True)):
                    radius = coder.radius
                    while True:
                        near = index.within(codes[q], radius)
                        near = near[ids[near] != own]
                        if len(near) >= neighbours or radius >= 8 * codes.shape[1]:
                            break
                        radius += codes.shape[1]
                    score = np.sqrt(((vectors[near] - query) ** 2).sum(1))
                    score, names = np.append(best[q][0], score), np.append(best[q][1], ids[near])
                    order = np.lexsort((names, score))[:neighbours]
                    best[q] = score[order], names[order]
        sizes = [len(x) for x, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)), pa.array(np.repeat(query_ids, sizes)),
             pa.array(np.concatenate([x for _, x in best])), pa.array(np.concatenate([x for x, _ in best]))],
            ["query", "query_id", "vec_id", "score"])

    return run


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, from all rows, to look for
    near copies and to watch how well clusters hold together."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
