"""Model jobs on ``pyspark.ml``: trees, forests, naive Bayes, PCA, k-means,
elastic-net regression and ALS.

Fitting runs on the executors (histograms, gradients, factor blocks); only the
small fitted models live on the driver. Training inputs are persisted while a
fit iterates over them and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler, VectorIndexer
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import decode_labels
from quarry.operators.metrics import classification_summary
from quarry.operators.splits import dense_index, hash_split
from quarry.session import scratch_path


class ClassifierRun(NamedTuple):
    """Test-set predictions, their summary metrics and the fitted pipeline."""
    predictions: DataFrame
    metrics: DataFrame
    model: object


def classify(df: DataFrame, features: Sequence[str], labels: Sequence[str], *,
             model: str = "tree", pca_k: int | None = None, weights=(0.7, 0.3),
             seed: int = 1234, key: str = "eval_id", num_trees: int = 10,
             max_depth: int = 5, max_bins: int = 32, max_categories: int = 4,
             label_col: str = "label", class_col: str = "class") -> ClassifierRun:
    """Split by a seeded hash of ``key``, fit on the training part, predict the
    test part and decode the predicted index to its label text.

    Without PCA, features with at most ``max_categories`` distinct values are
    categorical (the indexer sees every row, labels excluded, so no level is
    unseen at prediction time). With ``pca_k``, the components come from the
    training rows only and the tree sees the projections as continuous.
    """
    parts = hash_split(df, [key], weights, seed)
    assembled = VectorAssembler(inputCols=list(features), outputCol="raw").transform(parts)
    train = assembled.where(F.col("part") == "train").persist()
    test = assembled.where(F.col("part") == "test")
    stages = []
    if pca_k:
        stages.append(PCA(k=pca_k, inputCol="raw", outputCol="vec"))
        feats = "vec"
    else:
        indexer = VectorIndexer(inputCol="raw", outputCol="vec", maxCategories=max_categories,
                                handleInvalid="keep").fit(assembled)
        stages.append(indexer)
        feats = "vec"
    if model == "tree":
        est = DecisionTreeClassifier(labelCol=label_col, featuresCol=feats, impurity="gini",
                                     maxDepth=max_depth, maxBins=max_bins, seed=seed)
    elif model == "forest":
        est = RandomForestClassifier(labelCol=label_col, featuresCol=feats, impurity="gini",
                                     maxDepth=max_depth, maxBins=max_bins, numTrees=num_trees,
                                     seed=seed)
    else:
        raise ValueError(f"unknown model {model!r}")
    fitted = Pipeline(stages=stages + [est]).fit(train)
    train.unpersist()
    scored = decode_labels(fitted.transform(test), "prediction", labels, "predicted_class")
    preds = scored.select(key, class_col, "predicted_class")
    return ClassifierRun(preds, classification_summary(preds, class_col, "predicted_class"),
                         fitted)


def naive_bayes(df: DataFrame, features: Sequence[str], labels: Sequence[str], *,
                weights=(0.7, 0.3), seed: int = 1234, key: str = "eval_id",
                smoothing: float = 1.0, label_col: str = "label",
                class_col: str = "class") -> ClassifierRun:
    """Multinomial naive Bayes on raw non-negative features (no indexing)."""
    parts = hash_split(df, [key], weights, seed)
    assembled = VectorAssembler(inputCols=list(features), outputCol="vec").transform(parts)
    train = assembled.where(F.col("part") == "train")
    test = assembled.where(F.col("part") == "test")
    fitted = NaiveBayes(labelCol=label_col, featuresCol="vec", modelType="multinomial",
                        smoothing=smoothing).fit(train)
    scored = decode_labels(fitted.transform(test), "prediction", labels, "predicted_class")
    preds = scored.select(key, class_col, "predicted_class")
    return ClassifierRun(preds, classification_summary(preds, class_col, "predicted_class"),
                         fitted)


def tree_rules(spark: SparkSession, tree_model, feature_names: Sequence[str],
               labels: Sequence[str] | None = None, path: str | None = None) -> DataFrame:
    """One row per node of a fitted decision tree: id, kind, prediction, impurity,
    gain, children and split (feature, threshold or left categories). The nodes
    of a forest carry the number of their tree, ``tree_id``, in front.

    The model is saved to a new folder below the checkpoint root and its node
    table is read back, so the nodes come out as a DataFrame without walking
    the tree on the driver.
    """
    where = path or scratch_path(spark, "tree")
    tree_model.write().save(where)
    nodes, tree = spark.read.parquet(f"{where}/data"), []
    if "treeID" in nodes.columns:
        nodes, tree = nodes.select(F.col("treeID").alias("tree_id"), "nodeData.*"), ["tree_id"]
    names = F.array(*[F.lit(n) for n in feature_names])
    split = F.col("split")
    is_leaf = F.col("leftChild") < 0
    pred = F.col("prediction")
    if labels:
        pred = F.element_at(F.array(*[F.lit(x) for x in labels]), pred.cast("int") + 1)
    return nodes.select(
        *tree, F.col("id").alias("node_id"),
        F.when(is_leaf, F.lit("leaf")).otherwise(F.lit("split")).alias("kind"),
        pred.cast("string").alias("prediction"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.when(~is_leaf, F.element_at(names, split.featureIndex + 1)).alias("feature"),
        F.when(~is_leaf & (split.numCategories < 0),
               split.leftCategoriesOrThreshold[0]).alias("threshold"),
        F.when(~is_leaf & (split.numCategories >= 0),
               split.leftCategoriesOrThreshold).alias("left_categories"),
    ).orderBy(*tree, "node_id")


def pca_project(df: DataFrame, features: Sequence[str], k: int = 4, fit_on: DataFrame | None = None,
                prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pck``: the rows' raw (uncentred) features projected on the top
    k principal components of the covariance of ``fit_on`` (default ``df``)."""
    asm = VectorAssembler(inputCols=list(features), outputCol="_raw")
    rows = asm.transform(df)
    model = PCA(k=k, inputCol="_raw", outputCol="_pc").fit(
        asm.transform(fit_on) if fit_on is not None else rows)
    arr = vector_to_array(F.col("_pc"))
    out = model.transform(rows)
    return out.select(*df.columns, *[arr[i].alias(f"{prefix}{i + 1}") for i in range(k)])


class KMeansRun(NamedTuple):
    assignments: DataFrame
    centres: list[list[float]]


def kmeans(df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1,
           max_iter: int = 20, out: str = "cluster") -> KMeansRun:
    """Cluster rows on unscaled ``features``; returns the assignment and centres."""
    asm = VectorAssembler(inputCols=list(features), outputCol="_v").transform(df).persist()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_v",
                   predictionCol=out).fit(asm)
    asm.unpersist()
    assigned = model.transform(asm).drop("_v")
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return KMeansRun(assigned.withColumn(out, F.col(out).cast("int")), centres)


class RegressionRun(NamedTuple):
    terms: DataFrame
    iterations: int
    objective_history: list[float]
    residuals: DataFrame
    model: object


def elastic_net(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 10,
                reg: float = 0.3, l1_ratio: float = 0.8) -> RegressionRun:
    """Elastic-net linear regression with standardised features and an
    intercept, on all rows; coefficients come back on the original scale."""
    spark = df.sparkSession
    asm = VectorAssembler(inputCols=list(features), outputCol="_v").transform(df)
    model = LinearRegression(featuresCol="_v", labelCol=label, maxIter=max_iter, regParam=reg,
                             elasticNetParam=l1_ratio, standardization=True,
                             fitIntercept=True).fit(asm)
    rows = [(n, float(v)) for n, v in zip(features, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    terms = spark.createDataFrame(rows, "term string, value double")
    s = model.summary
    return RegressionRun(terms, s.totalIterations, list(s.objectiveHistory), s.residuals, model)


class AlsRun(NamedTuple):
    predictions: DataFrame
    rmse: float
    cold_start_dropped: int


def als_predict(ratings: DataFrame, *, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
                weights=(0.8, 0.2), seed: int = 42, user: str = "user_id",
                item: str = "item_id", rating: str = "rating", time: str = "ts") -> AlsRun:
    """Explicit-feedback ALS trained on a seeded hash split; test rows whose
    user or item has no training row get no prediction and are dropped.

    User and item ids are renumbered densely (ALS needs 32-bit ids) with a
    distributed ordering, not a driver-side map.
    """
    obs = ratings.where(F.col(rating).isNotNull())
    obs = hash_split(obs, [user, item, time, rating], weights, seed)
    users = dense_index(obs, user, "_u")
    items = dense_index(obs, item, "_i")
    coded = obs.join(users, user).join(items, item)
    coded = coded.persist()
    train = coded.where(F.col("part") == "train")
    test = coded.where(F.col("part") == "test")
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="_u", itemCol="_i",
                ratingCol=rating, coldStartStrategy="drop", seed=seed).fit(train)
    scored = model.transform(test).select(
        F.col(user).cast("bigint").alias(user), F.col(item).cast("bigint").alias(item),
        F.col(rating).cast("float").alias(rating), F.col("prediction").cast("float"))
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.sqrt(F.avg((F.col("prediction") - F.col(rating)) ** 2)).alias("rmse")
                       ).first()
    n_test = test.count()
    coded.unpersist()
    return AlsRun(scored, float(stats["rmse"] or 0.0), int(n_test - stats["n"]))
