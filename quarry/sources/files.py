"""File-tree scans: path-regex and path-date selection, file listings, and
text recompression. File selection filters on the hidden ``_metadata``
column, which Spark applies while planning the scan, so excluded files are
never opened."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _tree_lines(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
            .text(root).select("value", _plain_path(F.col("_metadata.file_path")).alias("_path")))


def _plain_path(path: Column) -> Column:
    """A file path as it is on disk; the metadata column has it URL-encoded, but for ``+``."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def scan_by_path_regex(spark: SparkSession, root: str, regex: str,
                       include: bool = True) -> DataFrame:
    """Lines (``value``) of the files under ``root`` whose whole path matches
    ``regex`` (or, with ``include=False``, does not)."""
    lines = _tree_lines(spark, root)
    match = F.col("_path").rlike(f"^(?:{regex})$")
    return lines.where(match if include else ~match).select("value")


def path_date(path_col) -> Column:
    """The real calendar date of the last ``/yyyy/MM/dd`` in a path, else null."""
    text = F.regexp_extract(path_col, r".*/(\d{4}/\d{2}/\d{2})(?:/|$)", 1)
    return F.try_to_date(F.when(text != "", text), "yyyy/MM/dd")


def scan_by_path_date(spark: SparkSession, root: str, start: dt.date | str,
                      end: dt.date | str) -> DataFrame:
    """Lines of the files whose path date lies in ``[start, end]``; undated
    paths and impossible dates are skipped."""
    lines = _tree_lines(spark, root)
    d = path_date(F.col("_path"))
    return lines.where(d.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))) \
        .select("value")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as the file sources report it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())


def file_manifest(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """``(path, root_no, size_bytes)`` for every non-empty data file at any
    depth below each root; names starting with ``_`` or ``.`` are skipped and
    folders are not listed. ``path`` is relative to its root."""
    parts = []
    for no, root in enumerate(roots, start=1):
        base = qualified(spark, root).rstrip("/") + "/"
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root).select("path", "length"))
        name = F.regexp_extract("path", r"([^/]*)$", 1)
        parts.append(files.where((F.col("length") > 0) & ~name.rlike(r"^[_.]")).select(
            F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})"))
            .otherwise(F.col("path")).alias("path"),
            F.lit(no).alias("root_no"), F.col("length").alias("size_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recompress_text(spark: SparkSession, src: str, dst: str, codec: str = "none") -> DataFrame:
    """Rewrite a text dataset with ``codec``; each source file is decoded by
    the codec its suffix names (plain files pass through). Lines are kept as a
    multiset; file names are not. Returns the new files' lines."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(src)
    lines.write.mode("errorifexists").option("compression", codec).option("lineSep", "\n").text(dst)
    return spark.read.option("lineSep", "\n").text(dst)
