"""Train/test splits, hold-outs, folds and dense positions.

Every split here is reproducible whatever the partitioning or row order:
random assignments come from a seeded hash of the row's key, and positional
ones come from a total order over the data, not from file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_UNIT_BITS = 53


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftright(h, 64 - _UNIT_BITS).bitwiseAND((1 << _UNIT_BITS) - 1)
            .cast("double") / float(1 << _UNIT_BITS))


def hash_split(df: DataFrame, key: Sequence[str], weights: Sequence[float], seed: int,
               names: Sequence[str] = ("train", "test"), out: str = "part") -> DataFrame:
    """Add ``out``: the part of each row, drawn independently with probability
    proportional to ``weights`` from a seeded hash of ``key``. Rows equal in
    ``key`` always land in the same part."""
    total = float(sum(weights))
    u = hash_unit(seed, *key)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[len(weights) - 1])
    for name, b in reversed(list(zip(names, bounds))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                    out: str = "pos") -> DataFrame:
    """Add ``out``: each row's 0-based position in ``order`` over the whole table.

    The rows are range-partitioned on ``order`` and sorted within partitions;
    a row's local index comes from ``monotonically_increasing_id`` (partition
    id in the high bits, index in the low bits). The sorted rows are
    checkpointed once, because range boundaries are sampled and must not
    change between the count and the numbering; per-partition counts (one row
    per partition, a bounded table) give each partition's offset. Rows that
    tie on ``order`` get adjacent positions in arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_off"))
    local = F.col("_mid").bitwiseAND((1 << 33) - 1)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_off") + local)
            .drop("_mid", "_part", "_off"))


def contiguous_folds(df: DataFrame, order: Sequence[Column], k: int = 5,
                     out: str = "fold") -> DataFrame:
    """Add ``out`` in 1..k: fold ``floor(p * k / n) + 1`` of the row at global
    position ``p`` of ``n`` rows in ``order``."""
    pos = global_position(df, order)
    n = pos.agg(F.count(F.lit(1))).first()[0]
    # Exact integer arithmetic: a double quotient could round across a fold
    # boundary once positions pass 2^53.
    fold = F.expr(f"CAST(pos * {int(k)} div {max(n, 1)} AS INT) + 1")
    return pos.withColumn(out, fold).drop("pos")


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(col, out)``: distinct values of ``col`` numbered 0.. in ascending order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_position(values, [F.col(col)], out=out).withColumn(out, F.col(out).cast("int"))


def per_group_holdout(df: DataFrame, group: str, order: Sequence[Column], start: int = 1,
                      stop: int = 10, salt_buckets: int = 256, out: str = "part",
                      copies_per_task: int = 1_000_000, max_test: int | None = None) -> DataFrame:
    """Add ``out``: ``test`` for the rows at positions ``start..stop`` (1-based) of
    each group in ``order``, ``train`` for the rest. Identical rows are
    interchangeable. ``max_test`` caps the test rows of all groups together: those
    that come first in ``order`` over the whole table stay, the others are ``train``.

    Skew-safe: identical rows are first collapsed with a count. Each group is
    spread over ``salt_buckets`` buckets by a hash of the row; within a bucket
    only the first ``stop`` row copies can reach position ``stop``, so a
    bounded candidate set (at most ``salt_buckets * stop`` rows per group) is
    ranked per group. The exact number of test copies of every candidate is
    then joined back on the full row, so a group holding a third of the table
    never lands in one task; identical copies are expanded again in bounded
    chunks spread over tasks.
    """
    cols = df.columns
    key = [F.col(c) for c in cols]
    # Null-safe equality needs plain keys: carry a null flag per column.
    flags = [F.col(c).isNull().alias(f"_null_{c}") for c in cols]
    filled = [F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(f"_v_{c}")
              for c in cols]
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(salt_buckets)))
    # Candidates: copies ranked within (group, salt).
    ties = [F.col(c).asc_nulls_first() for c in cols]
    wb = Window.partitionBy(group, "_salt").orderBy(*order, *ties)
    # Every row is there at least once, so the first `stop` rows of a bucket suffice.
    first = counted.withColumn("_rank_b", F.row_number().over(wb)).where(
        F.col("_rank_b") <= stop).drop("_rank_b")
    cand = (first.withColumn("_before_b", F.sum("_copies").over(
                wb.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.coalesce(F.col("_before_b"), F.lit(0)) < stop))
    wg = Window.partitionBy(group).orderBy(*order, *ties)
    ranked = cand.withColumn("_before", F.coalesce(F.sum("_copies").over(
        wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    lo, hi = F.col("_before"), F.col("_before") + F.col("_copies")
    n_test = F.greatest(F.lit(0), F.least(hi, F.lit(stop)) - F.greatest(lo, F.lit(start - 1)))
    ranked = ranked.withColumn("_test", n_test).where(F.col("_test") > 0)
    if max_test is not None:
        # No row has more than `stop` test copies, so each may have a place of its own.
        units = ranked.select(*key, F.explode(F.array_repeat(F.lit(1), F.col("_test").cast("int"))).alias("_unit"))
        ranked = global_position(units, [*order, *ties], out="_place").where(F.col("_place") < max_test).groupBy(*key).agg(
            F.count(F.lit(1)).alias("_test"))
    tests = ranked.select(*flags, *filled, "_test")
    keyed = counted.select(*key, "_copies", *flags, *filled)
    joined = keyed.join(tests, [f"_null_{c}" for c in cols] + [f"_v_{c}" for c in cols], "left")
    # Copies are expanded back in chunks of at most `copies_per_task`, spread
    # over tasks, so a row repeated a billion times is not rebuilt in one task.
    chunks = joined.select(*key, "_copies", F.coalesce("_test", F.lit(0)).alias("_test"),
                           F.explode(F.sequence(F.lit(0), F.expr(
                               f"(_copies - 1) div {int(copies_per_task)}"))).alias("_chunk"))
    chunks = chunks.repartition(*key, "_chunk")
    lo = F.col("_chunk") * copies_per_task + 1
    hi = F.least(F.col("_copies"), (F.col("_chunk") + 1) * copies_per_task)
    expanded = chunks.select(*key, "_test", F.explode(F.sequence(lo, hi)).alias("_i"))
    return expanded.select(*key, F.when(F.col("_i") <= F.col("_test"), F.lit("test"))
                           .otherwise(F.lit("train")).alias(out))
