"""Evaluation metrics as aggregates over prediction tables.

Classification metrics start from the confusion table (one row per actual and
predicted label pair), whose size is bounded by the square of the number of
labels; everything after it is arithmetic on that small table, computed
without collecting it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(pred: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """``(actual, predicted, n)`` for every pair that occurs."""
    return pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))


def per_label_metrics(pred: DataFrame, actual: str = "actual",
                      predicted: str = "predicted") -> DataFrame:
    """Per actual label: precision, recall, false-positive rate and F1 (each 0
    when its denominator is 0), plus the label's share of rows as ``weight``."""
    cm = confusion_matrix(pred, actual, predicted)
    # Per label: true positives, rows actually it, rows predicted as it.
    marks = cm.select(F.explode(F.array(
        F.struct(F.col("actual").alias("label"), F.col("n").alias("act"),
                 F.lit(0).cast("bigint").alias("prd"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n"))
                 .otherwise(0).alias("tp")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("bigint").alias("act"),
                 F.col("n").alias("prd"), F.lit(0).cast("bigint").alias("tp")))).alias("m"))
    per = marks.groupBy(F.col("m.label").alias("label")).agg(
        F.sum("m.act").alias("act"), F.sum("m.prd").alias("prd"), F.sum("m.tp").alias("tp"))
    # The per-label table has one row per label, so a whole-table window is small.
    per = per.withColumn("total", F.sum("act").over(Window.partitionBy()))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    precision = ratio(F.col("tp"), F.col("prd"))
    recall = ratio(F.col("tp"), F.col("act"))
    fpr = ratio(F.col("prd") - F.col("tp"), F.col("total") - F.col("act"))
    out = per.where(F.col("act") > 0).select(
        "label", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"),
        (F.col("act") / F.col("total")).alias("weight"), "tp", "act")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1).select("label", "precision", "recall", "fpr", "f1", "weight",
                                           "tp", "act")


def classification_summary(pred: DataFrame, actual: str = "actual",
                           predicted: str = "predicted") -> DataFrame:
    """One row: accuracy, test error and label-frequency-weighted precision,
    recall, F1 and false-positive rate."""
    per = per_label_metrics(pred, actual, predicted)
    weighted = per.agg((F.sum("tp") / F.sum("act")).alias("accuracy"),
                       *[F.sum(F.col(m) * F.col("weight")).alias(f"weighted_{m}")
                         for m in ("precision", "recall", "f1", "fpr")])
    return weighted.select(
        "accuracy", (1 - F.col("accuracy")).alias("test_error"), "weighted_precision",
        "weighted_recall", "weighted_f1", "weighted_fpr")


def regression_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: rmse, r2 and unexplained_variance (1 - r2)."""
    stats = pred.agg(F.avg((F.col(label) - F.col(prediction)) ** 2).alias("mse"),
                     F.var_pop(label).alias("var"))
    r2 = 1 - F.col("mse") / F.col("var")
    return stats.select(F.sqrt("mse").alias("rmse"), r2.alias("r2"),
                        (1 - r2).alias("unexplained_variance"))


def clustering_cost(points: DataFrame, centres: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row, ``cost``: the sum over points of the squared Euclidean distance
    to the nearest centre.

    ``centres`` is a fitted model with the same feature columns, so it fits the
    memory of one machine. It becomes one array literal: each point is scored
    by an expression whose size doesn't depend on the number of centres.
    """
    rows = centres.select(*features).collect()
    if not rows:
        raise ValueError("no centres")
    table = F.from_json(F.lit(json.dumps([[float(r[f]) for f in features] for r in rows])),
                        "array<array<double>>")
    nearest = F.array_min(F.transform(table, lambda centre: sum(
        ((F.col(f) - F.get(centre, F.lit(i))) ** 2 for i, f in enumerate(features)), F.lit(0.0))))
    return points.agg(F.sum(nearest).alias("cost"))
