"""Market-basket jobs: parse raw basket lines and mine frequent itemsets and
association rules with Spark's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_baskets(baskets: DataFrame, line: str = "line", out: str = "items") -> DataFrame:
    """Trim spaces at both ends, split on single spaces, drop empty pieces and
    keep the first occurrence of a repeated item, in line order."""
    pieces = F.split(F.trim(F.col(line)), " ", -1)
    return baskets.withColumn(out, F.array_distinct(F.filter(pieces, lambda p: p != "")))


def fit_fpgrowth(baskets: DataFrame, items: str = "items", min_support: float = 0.6,
                 min_confidence: float = 0.8) -> FPGrowthModel:
    """FP-growth over baskets of distinct items; an itemset is frequent when it
    lies in at least ``ceil(min_support * n)`` of the ``n`` baskets."""
    return FPGrowth(itemsCol=items, minSupport=min_support,
                    minConfidence=min_confidence).fit(baskets.select(items))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``(items, freq)`` with items sorted in binary string order."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """``(antecedent, consequent, confidence)`` with one consequent item."""
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"), "confidence")
