"""Whitening of embeddings by shifted CholeskyQR, over distributed Gram matrices.

The centred vectors are the rows of a tall matrix A. Each pass over them sums the
Gram matrix of the rows as orthogonalised so far, takes its Cholesky factor R and
divides the rows by it, which is a triangular solve. The first pass adds a small
shift to the diagonal, so that rounding can't make the matrix indefinite; the later
ones repair what it and rounding left. The product of all factors is the R of A = QR.
Its singular value decomposition gives A's components without ever squaring their
condition. Only matrices of the vectors' dimension reach the driver.

Vectors that are null or empty, or hold a null or non-finite number, take no part,
nor do vectors of another length than most. Repeated rows count as often as they
stand there. Components without any variance are left out, so equal vectors, a
single one or an empty table give none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

PASSES = 3
ROUNDING = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """``n`` vectors with the column sums ``sums``; each component's direction, variance and share of all variance.

    A vector's mean is ``base + offset``. Keeping the two apart saves the digits
    that vectors far from zero would lose.
    """

    n: int
    sums: list
    base: np.ndarray
    offset: np.ndarray
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    shares: np.ndarray


def is_finite(vector: str) -> Column:
    """Whether a vector has entries, all of them numbers. NaN sorts above infinity, so one comparison finds both."""
    entries = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & entries, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all tasks of the flat arrays that ``of`` makes of blocks of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(rows.collect())]  # a row for each place of a matrix of the vectors' dimension


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``gram``; ``shift``, if not 0, is added to the diagonal, and grown until there is one."""
    eye, least = np.eye(len(gram)), ROUNDING * len(gram) * max(float(np.trace(gram)), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * eye).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit(vectors: DataFrame, *, column: str = "embedding", components: int | None = None) -> Whitening | None:
    """The whitening of all vectors in ``column``, or None if there are none."""
    rows = vectors.where(is_finite(column)).select(F.col(column).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    n, size = lengths["count"], lengths["length"]
    rows = rows.where(F.size("vector") == size)
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = column_totals(rows, lambda x: x.sum(0, dtype=np.int64 if whole else np.float64), "bigint" if whole else "double")
    base = np.array([round(s / n) for s in sums], np.int64 if whole else np.float64)
    offset = np.array(column_totals(rows, lambda x: (x - base).sum(0, dtype=float), "double")) / n
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = (x - base - offset).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q @ q.T

    composed = np.eye(size)
    for k in range(PASSES):
        total = np.array(column_totals(rows, gram, "double")).reshape(size, size)
        if not total.any():
            break
        shift = 11 * (n * size + size * (size + 1)) * ROUNDING / 2 * float(np.linalg.norm(total, 2)) if k == 0 else 0.0
        factors.append(cholesky(total, shift))
        composed = factors[-1] @ composed
    if not factors:
        composed = np.zeros((size, size))
    _, spread, directions = np.linalg.svd(composed)
    kept = (spread > size * ROUNDING * spread[0]) & (np.arange(size) < (components or size))
    variances = spread ** 2 / n
    return Whitening(n, sums, base, offset, directions[kept].T, variances[kept], variances[kept] / max(variances.sum(), math.ulp(0.0)))


def whiten(vectors: DataFrame, model: Whitening, *, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """``vectors`` with a new column ``out``: their coordinates along the components, each with variance 1.

    Vectors that take no part have null there. A column that is named ``out`` is replaced.
    """
    docs = vectors.select(*(f"`{c}`" for c in vectors.columns if c.lower() != out.lower() or c == column),
                          F.when(is_finite(column) & (F.size(column) == len(model.base)), F.col(column)).alias("_taken"))
    scale = model.directions / np.sqrt(model.variances)
    kept = [f for f in docs.schema.fields[:-1] if f.name.lower() != out.lower()]
    places = [docs.columns.index(f.name) for f in kept]
    schema = StructType([*kept, StructField(out, ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = batch.column(batch.num_columns - 1)
            found = (matrix(taken.drop_null()) - model.base - model.offset) @ scale if taken.null_count < len(taken) else ()
            rows = iter(found)
            new = pa.array([next(rows) if ok else None for ok in taken.is_valid().to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), new], schema.names)

    return docs.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, n: int, *, column: str = "whitened") -> float:
    """The largest absolute difference between the covariance of whitened vectors and the identity."""
    rows = whitened.where(F.size(column) > 0).select(column)
    means = np.array(column_totals(rows, lambda x: x.sum(0), "double")) / n
    if not len(means):
        return 0.0
    covariance = np.array(column_totals(rows, lambda x: (x - means).T @ (x - means), "double")) / n
    return float(np.abs(covariance.reshape(len(means), -1) - np.eye(len(means))).max())
