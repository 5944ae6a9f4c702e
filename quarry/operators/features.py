"""Feature encoding: ordered categorical levels to numbers, label indexing,
vector assembly and back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered levels of the car-evaluation attributes, lowest code first
# (buying and maint: vhigh high med low; doors: 2 3 4 5more; persons: 2 4 more;
# lug_boot: small med big; safety: low med high).
CAR_LEVELS: dict[str, list[str]] = {
    "buying": ["vhigh", "high", "med", "low"],
    "maint": ["vhigh", "high", "med", "low"],
    "doors": ["2", "3", "4", "5more"],
    "persons": ["2", "4", "more"],
    "lug_boot": ["small", "med", "big"],
    "safety": ["low", "med", "high"],
}
CAR_FEATURES = [f"f{i}" for i in range(1, 7)]


def level_number(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of the value in ``levels``; null when null or unknown."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.when(pos > 0, pos.cast("double"))


def encode_levels(df: DataFrame, levels: Mapping[str, Sequence[str]],
                  names: Sequence[str] | None = None, drop_incomplete: bool = True) -> DataFrame:
    """Add one level-number column per attribute (named ``names`` or ``f1..``);
    rows with a null or unknown attribute are dropped unless asked otherwise."""
    names = list(names or [f"f{i}" for i in range(1, len(levels) + 1)])
    out = df.select("*", *[level_number(c, lv).alias(n)
                           for (c, lv), n in zip(levels.items(), names)])
    if drop_incomplete:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.col(n).isNotNull()
        out = out.where(cond)
    return out


def fit_label_index(df: DataFrame, col: str, out: str = "label") -> StringIndexerModel:
    """Label index by frequency, most frequent 0, ties by label ascending."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Add a dense vector column of ``columns``."""
    return VectorAssembler(inputCols=list(columns), outputCol=out,
                           handleInvalid="error").transform(df)


def decode_labels(df: DataFrame, index_col: str, labels: Sequence[str], out: str) -> DataFrame:
    """Index column back to label text (``IndexToString`` as an expression)."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(out, F.element_at(arr, F.col(index_col).cast("int") + 1))
