"""Model-training jobs over ``car_evals``, ``kernels``, ``hull_trials``,
``ratings`` and ``baskets`` stored below ``base_dir``.

Jobs that also produce metrics (accuracy, RMSE, centres, fit summaries) print
them and return the row-level result; the ``*_run`` variants return both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models as M
from quarry.operators import patterns
from quarry.operators.features import CAR_FEATURES, CAR_LEVELS, encode_levels, fit_label_index
from quarry.operators.splits import contiguous_folds as folds
from quarry.operators.splits import hash_split, per_group_holdout
from quarry.sources.tables import read_table

KERNEL_FEATURES = ["area", "perimeter", "compactness", "kernel_length", "kernel_width",
                   "asymmetry", "groove_length"]
HULL_FEATURES = ["lcb_position", "prismatic_coef", "length_displacement", "beam_draught",
                 "length_beam", "froude_number"]
SPLIT_SEED = 1234


def _report(title: str, metrics: dict) -> None:
    print(f"{title}: " + ", ".join(f"{k}={v}" for k, v in metrics.items()))


def encoded_cars(spark: SparkSession, base_dir: str):
    """Complete car rows with level numbers f1..f6 and the label index; returns
    the DataFrame and the labels in index order."""
    cars = encode_levels(read_table(spark, base_dir, "car_evals"), CAR_LEVELS, CAR_FEATURES)
    indexer = fit_label_index(cars, "class", "label")
    return indexer.transform(cars), list(indexer.labels)


def encode_car_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric label and six ordered level numbers per complete car row."""
    cars, _ = encoded_cars(spark, base_dir)
    return cars.select("eval_id", "label", *CAR_FEATURES)


def car_train_test_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 70/30 train/test part of every car row."""
    cars = read_table(spark, base_dir, "car_evals")
    return hash_split(cars, ["eval_id"], (0.7, 0.3), seed).select("eval_id", "part")


def car_classifier_run(spark: SparkSession, base_dir: str, model: str = "tree",
                       pca_k: int | None = None, weights=(0.7, 0.3)) -> M.ClassifierRun:
    cars, labels = encoded_cars(spark, base_dir)
    run = M.classify(cars, CAR_FEATURES, labels, model=model, pca_k=pca_k, weights=weights,
                     seed=SPLIT_SEED)
    row = run.metrics.first()
    _report(f"car {model}{' pca' if pca_k else ''}", row.asDict() if row else {})
    return run


def car_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision-tree predictions for the 30% test cars."""
    return car_classifier_run(spark, base_dir, "tree").predictions


def car_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-tree forest predictions for the 30% test cars."""
    return car_classifier_run(spark, base_dir, "forest").predictions


def car_pca_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree on 4 principal components, 80/20 split."""
    return car_classifier_run(spark, base_dir, "tree", pca_k=4, weights=(0.8, 0.2)).predictions


def car_pca_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest on 4 principal components, 80/20 split."""
    return car_classifier_run(spark, base_dir, "forest", pca_k=4,
                              weights=(0.8, 0.2)).predictions


def car_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes predictions for the 30% test cars."""
    cars, labels = encoded_cars(spark, base_dir)
    run = M.naive_bayes(cars, CAR_FEATURES, labels, weights=(0.7, 0.3), seed=SPLIT_SEED)
    row = run.metrics.first()
    _report("car naive bayes", {"accuracy": row["accuracy"]} if row else {})
    return run.predictions


def car_tree_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the fitted car decision tree, one row each."""
    cars, labels = encoded_cars(spark, base_dir)
    run = M.classify(cars, CAR_FEATURES, labels, model="tree", seed=SPLIT_SEED)
    return M.tree_rules(spark, run.model.stages[-1], CAR_FEATURES, labels)


def _kernels(spark: SparkSession, base_dir: str) -> DataFrame:
    k = read_table(spark, base_dir, "kernels")
    return k.dropna(subset=KERNEL_FEATURES)


def kernels_pca(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Kernel measurements projected on their top 4 components (uncentred)."""
    out = M.pca_project(_kernels(spark, base_dir), KERNEL_FEATURES, k)
    return out.select("kernel_id", *[f"pc{i}" for i in range(1, k + 1)])


def kmeans_kernels(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Two clusters of kernels on unscaled measurements; prints the centres."""
    run = M.kmeans(_kernels(spark, base_dir), KERNEL_FEATURES, k=k, seed=seed)
    _report("kmeans centres", {i: c for i, c in enumerate(run.centres)})
    return run.assignments.select("kernel_id", "cluster")


def hull_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net coefficients of hull resistance; prints the fit summary."""
    run = M.elastic_net(read_table(spark, base_dir, "hull_trials"), HULL_FEATURES, "resistance")
    res = run.residuals.agg(F.count(F.lit(1)).alias("n"),
                            F.sqrt(F.avg(F.col("residuals") ** 2)).alias("rms")).first()
    _report("elastic net", {"iterations": run.iterations,
                            "objective_history": run.objective_history,
                            "residuals": res["n"], "residual_rms": res["rms"]})
    return run.terms


def als_rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALS predictions for held-out ratings; prints RMSE and cold-start drops."""
    run = M.als_predict(read_table(spark, base_dir, "ratings"))
    _report("als", {"rmse": run.rmse, "cold_start_dropped": run.cold_start_dropped})
    return run.predictions


def per_user_holdout(spark: SparkSession, base_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each user's first ten ratings by time as test, the rest as train."""
    r = read_table(spark, base_dir, "ratings").select("user_id", "item_id", "rating", "ts")
    order = [F.col("ts").asc(), F.col("item_id").asc(), F.col("rating").asc_nulls_first()]
    return per_group_holdout(r, "user_id", order, start, stop)


def contiguous_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous folds over the global time order of the ratings."""
    r = read_table(spark, base_dir, "ratings").select("user_id", "item_id", "rating", "ts")
    order = [F.col("ts").asc(), F.col("user_id").asc(), F.col("item_id").asc(),
             F.col("rating").asc_nulls_first()]
    return folds(r, order, k)


def read_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw basket lines as item arrays."""
    return patterns.parse_baskets(read_table(spark, base_dir, "baskets")).select(
        "basket_id", "items")


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.6) -> DataFrame:
    """Itemsets in at least 60% of baskets, with counts."""
    model = patterns.fit_fpgrowth(read_baskets(spark, base_dir), min_support=min_support)
    return patterns.frequent_itemsets(model)


def association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.6,
                      min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules with confidence at least 0.8."""
    model = patterns.fit_fpgrowth(read_baskets(spark, base_dir), min_support=min_support,
                                  min_confidence=min_confidence)
    return patterns.association_rules(model)


# Reference SQL (DuckDB dialect).
ENCODE_CAR_FEATURES_SQL = """
WITH c AS (SELECT eval_id, class,
             CAST(list_position(['vhigh','high','med','low'], buying) AS DOUBLE) AS f1,
             CAST(list_position(['vhigh','high','med','low'], maint) AS DOUBLE) AS f2,
             CAST(list_position(['2','3','4','5more'], doors) AS DOUBLE) AS f3,
             CAST(list_position(['2','4','more'], persons) AS DOUBLE) AS f4,
             CAST(list_position(['small','med','big'], lug_boot) AS DOUBLE) AS f5,
             CAST(list_position(['low','med','high'], safety) AS DOUBLE) AS f6
           FROM car_evals),
     k AS (SELECT * FROM c WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL
             AND f4 IS NOT NULL AND f5 IS NOT NULL AND f6 IS NOT NULL),
     l AS (SELECT class, CAST(row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS DOUBLE) AS label
           FROM k GROUP BY class)
SELECT k.eval_id, l.label, f1, f2, f3, f4, f5, f6 FROM k JOIN l USING (class)
"""

READ_BASKETS_SQL = """
SELECT basket_id, list_distinct_ordered FROM (
  SELECT basket_id,
         list_filter(string_split(trim(line, ' '), ' '), lambda p: p <> '') AS pieces FROM baskets) t,
  LATERAL (SELECT list(p ORDER BY i) AS list_distinct_ordered FROM (
     SELECT p, min(i) AS i FROM (SELECT unnest(pieces) AS p, generate_subscripts(pieces, 1) AS i)
     GROUP BY p))
"""

PER_USER_HOLDOUT_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating NULLS FIRST)
                 BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS part
FROM ratings
"""

CONTIGUOUS_FOLDS_SQL = """
SELECT user_id, item_id, rating, ts,
       CAST(floor((row_number() OVER (ORDER BY ts, user_id, item_id, rating NULLS FIRST) - 1) * 5
                  / count(*) OVER ()) + 1 AS INT) AS fold
FROM ratings
"""
