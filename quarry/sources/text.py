"""Text files in and out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str = "\n") -> DataFrame:
    """One row (``value``) per line of the files under ``paths``.

    Lines end at ``line_sep`` only, so a carriage return before a line feed
    stays in the line's text. Compressed files are decompressed by suffix.
    """
    reader = spark.read.option("lineSep", line_sep)
    return reader.text(list(paths) if not isinstance(paths, str) else paths)


def write_key_value_text(df: DataFrame, path: str, key: str, values: Sequence[str],
                         sep: str = "\t", sort_within: bool = True,
                         mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value...`` lines, failing if ``path`` exists.

    With ``sort_within`` each file is sorted by key (the classic MapReduce
    result layout); without it the rows keep their current order, so an
    ``orderBy`` upstream gives files in global rank order.
    """
    line = F.concat_ws(sep, F.col(key).cast("string"),
                       *[F.col(v).cast("string") for v in values])
    out = df.select(F.col(key).alias("_k"), line.alias("value"))
    if sort_within:
        out = out.sortWithinPartitions("_k")
    out.select("value").write.mode(mode).text(path)
