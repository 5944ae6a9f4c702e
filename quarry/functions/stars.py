"""Star ratings arrive as raw text (``'4'``, ``' 5'``, ``'4.0'``, ``'x'``, ``'five'``,
empty or null). These expressions turn them into numbers without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(c: Column | str) -> Column:
    """Remove white space (space, tab, line breaks, form feed) from both ends."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def star_value(c: Column | str = "stars", on_bad: str = "null") -> Column:
    """Star text as a double.

    ``on_bad='null'``: text that is not a number (or null) gives null, so an
    aggregate ignores it. ``on_bad='zero'``: it gives 0.0, which then counts
    toward a mean. ``on_bad='fail'``: the query fails on the first such value.
    """
    text = trim_space(c)
    number = text.try_cast("double")
    if on_bad == "null":
        return number
    if on_bad == "zero":
        return F.coalesce(number, F.lit(0.0))
    if on_bad == "fail":
        return F.when(number.isNull(), F.raise_error(F.concat(
            F.lit("bad star value: "), F.coalesce(text, F.lit("null"))))).otherwise(number)
    raise ValueError(f"unknown on_bad policy {on_bad!r}")
