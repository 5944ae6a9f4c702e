"""Delimited text records: positional fields split without quoting, field-count
checks with a drop, quarantine or fail policy, and typed casts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stars import star_value
from quarry.sources.text import read_lines


def split_fields(line: Column, sep: str = "^", mode: str = "literal") -> Column:
    """Array of the fields of a line.

    ``literal``: ``sep`` is a literal string; inner empty fields are kept and
    trailing empty fields dropped. ``any_char``: every character of ``sep`` is
    a separator and all empty fields are dropped, so later fields shift left.
    """
    if mode == "literal":
        quoted = re.escape(sep)
        trimmed = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
        return F.split(trimmed, quoted, -1)
    if mode == "any_char":
        pieces = F.split(line, "[" + re.escape(sep) + "]", -1)
        return F.filter(pieces, lambda p: p != "")
    raise ValueError(f"unknown split mode {mode!r}")


def field_count_ok(fields: Column, n: int, at_least: bool = False) -> Column:
    """True when the record has exactly (or at least) ``n`` fields."""
    return F.size(fields) >= n if at_least else F.size(fields) == n


def require(cond: Column, message: Column | str) -> Column:
    """An expression that fails the query where ``cond`` is false."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(~cond, F.raise_error(msg))


def check_field_count(df: DataFrame, n: int, fields: str = "fields", at_least: bool = False,
                      on_bad: str = "drop") -> DataFrame:
    """Keep records with exactly (or at least) ``n`` fields. ``on_bad='drop'``
    leaves the others out; ``on_bad='fail'`` fails the query on the first one."""
    ok = field_count_ok(F.col(fields), n, at_least)
    if on_bad == "drop":
        return df.where(ok)
    if on_bad == "fail":
        msg = F.concat(F.lit(f"record without {n} fields: "),
                       F.array_join(F.col(fields), "|"))
        return df.withColumn("_check", require(ok, msg)).where(
            F.col("_check").isNull()).drop("_check")
    raise ValueError(f"unknown on_bad policy {on_bad!r}")


def read_delimited(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str],
                   sep: str = "^", mode: str = "literal") -> DataFrame:
    """Lines as ``value``, ``fields`` (the split array) and one string column per
    name (null where the field is missing)."""
    lines = read_lines(spark, paths)
    fields = split_fields(F.col("value"), sep, mode)
    return lines.select("value", fields.alias("fields")).select(
        "value", "fields", *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)])


def load_review_dump(spark: SparkSession, src: str | Sequence[str], table_path: str,
                     quarantine_path: str, sep: str = "^") -> DataFrame:
    """Load ``review_id^user_id^business_id^stars`` lines into a typed table.

    A line with exactly four fields is good; any other line goes, as its text,
    to ``quarantine_path``. Stars are trimmed and read as a number (null when
    not a number). The table is written as parquet to ``table_path`` and read
    back from there, so later jobs scan the typed copy, not the text.
    """
    names = ["review_id", "user_id", "business_id", "stars"]
    parsed = read_delimited(spark, src, names, sep).withColumn(
        "_ok", field_count_ok(F.col("fields"), len(names))).persist()  # read once for both outputs
    parsed.where(~F.col("_ok")).select("value").write.mode("errorifexists").text(quarantine_path)
    good = parsed.where(F.col("_ok")).select(
        "review_id", "user_id", "business_id", star_value("stars").alias("stars"))
    good.write.mode("errorifexists").parquet(table_path)
    parsed.unpersist()
    return spark.read.parquet(table_path)


def read_ratings(spark: SparkSession, paths: str | Sequence[str], sep: str = "::") -> DataFrame:
    """``user_id::item_id::rating::ts`` lines as typed ratings; the job fails on
    any line without exactly four fields of the right kinds."""
    lines = read_lines(spark, paths)
    f = F.split(F.col("value"), re.escape(sep), -1)
    typed = lines.select(
        F.col("value"), f.alias("f"),
        F.get(f, 0).try_cast("bigint").alias("user_id"),
        F.get(f, 1).try_cast("bigint").alias("item_id"),
        F.get(f, 2).try_cast("float").alias("rating"),
        F.get(f, 3).try_cast("bigint").alias("ts"))
    ok = (F.size("f") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() \
        & F.col("rating").isNotNull() & F.col("ts").isNotNull()
    checked = typed.withColumn("_check", require(ok, F.concat(F.lit("malformed rating line: "),
                                                              F.col("value"))))
    return checked.where(F.col("_check").isNull()).select("user_id", "item_id", "rating", "ts")


def read_edge_list(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t") -> DataFrame:
    """``src<TAB>dst`` lines as directed edges of weight 1; lines starting with
    ``#`` are comments. Repeated lines stay repeated."""
    return (spark.read.schema("src bigint, dst bigint").option("sep", sep)
            .option("comment", "#").option("mode", "FAILFAST")
            .csv(list(paths) if not isinstance(paths, str) else paths)
            .withColumn("weight", F.lit(1)))


def route_mixed_dump(spark: SparkSession, src: str | Sequence[str], business_path: str,
                     review_path: str, sep: str = "::", type_index: int = 22) -> DataFrame:
    """Route a mixed record dump by its record-type field into a business
    table (id at 2, address at 3, categories at 10) and a review table
    (business id at 2, text at 20), written as parquet. Records with fewer
    than ``type_index + 1`` fields are skipped. Returns both tables as one
    DataFrame with a ``record_type`` column."""
    rec = read_lines(spark, src).select(split_fields(F.col("value"), sep).alias("f"))
    rec = rec.where(field_count_ok(F.col("f"), type_index + 1, at_least=True)).withColumn(
        "record_type", F.get(F.col("f"), type_index)).persist()  # read once for both outputs
    bus = rec.where(F.col("record_type") == "business").select(
        F.get("f", 2).alias("business_id"), F.get("f", 3).alias("full_address"),
        F.get("f", 10).alias("categories"))
    rev = rec.where(F.col("record_type") == "review").select(
        F.get("f", 2).alias("business_id"), F.get("f", 20).alias("text"))
    bus.write.mode("errorifexists").parquet(business_path)
    rev.write.mode("errorifexists").parquet(review_path)
    rec.unpersist()
    b = spark.read.parquet(business_path).withColumn("record_type", F.lit("business"))
    r = spark.read.parquet(review_path).withColumn("record_type", F.lit("review"))
    return b.unionByName(r, allowMissingColumns=True).select(
        "record_type", "business_id", "full_address", "categories", "text")
