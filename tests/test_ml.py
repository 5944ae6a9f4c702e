"""Splits, features, metrics and models: small exact cases, laws for the
fitted models, and brute-force checks on the sf0.01 tables."""

import collections
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import check_against_sql
from quarry.operators import metrics as MT
from quarry.operators import models as M
from quarry.operators import patterns
from quarry.operators import splits as S
from quarry.plans import ml as P

RAT = "user_id bigint, item_id bigint, rating float, ts bigint"


def test_hash_split_is_stable_and_seeded(spark):
    df = spark.range(5000).withColumnRenamed("id", "eval_id")
    a = {r.eval_id: r.part for r in S.hash_split(df, ["eval_id"], (0.7, 0.3), 1234).collect()}
    b = {r.eval_id: r.part for r in S.hash_split(df.repartition(7).orderBy(F.rand(3)),
                                                 ["eval_id"], (0.7, 0.3), 1234).collect()}
    c = {r.eval_id: r.part for r in S.hash_split(df, ["eval_id"], (0.7, 0.3), 99).collect()}
    assert a == b and a != c
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / len(a))


def test_holdout_small_case(spark):
    # Users in order a a b a b; positions 1..2 of each user are test.
    rows = [(1, 10, 1.0, 1), (1, 11, 2.0, 2), (2, 10, 3.0, 3), (1, 12, None, 4), (2, 12, 4.0, 5),
            (1, 12, None, 4)]
    df = spark.createDataFrame(rows, RAT)
    out = S.per_group_holdout(df, "user_id", [F.col("ts"), F.col("item_id")], 1, 2)
    got = sorted((r.user_id, r.ts, r.part) for r in out.collect())
    assert got == [(1, 1, "test"), (1, 2, "test"), (1, 4, "train"), (1, 4, "train"),
                   (2, 3, "test"), (2, 5, "test")]


def test_holdout_hot_user_keeps_exactly_ten(spark):
    # One user holds most rows, with many identical copies.
    rows = [(7, i % 50, 3.0, i % 40) for i in range(3000)] + [(8, 1, 1.0, 5)] * 3
    df = spark.createDataFrame(rows, RAT)
    out = S.per_group_holdout(df, "user_id", [F.col("ts"), F.col("item_id")], 1, 10,
                              salt_buckets=16, copies_per_task=7)
    counts = {(r.user_id, r.part): r["count"] for r in out.groupBy("user_id", "part").count().collect()}
    assert counts == {(7, "test"): 10, (7, "train"): 2990, (8, "test"): 3}
    firsts = sorted((r.ts, r.item_id) for r in out.where("part = 'test' and user_id = 7").collect())
    want = sorted(sorted((i % 40, i % 50) for i in range(3000))[:10])
    assert firsts == want


@pytest.mark.parametrize("cap", [0, 7, 40, 10**6])
def test_holdout_with_a_cap_on_all_test_rows(spark, cap):
    rows = [(i * i % 9, i % 5, None if i % 4 == 0 else 3.0, i // 3) for i in range(200)] + [(3, 1, 2.0, 1)] * 6
    df = spark.createDataFrame(rows, RAT)
    out = S.per_group_holdout(df, "user_id", [F.col("ts"), F.col("item_id")], 2, 6, max_test=cap)
    seen, want, taken = collections.Counter(), collections.Counter(), 0
    order = lambda r: (r[3], r[1], r[0], r[2] is not None, r[2] or 0)
    for r in sorted(rows, key=order):
        seen[r[0]] += 1
        test = taken < cap and 2 <= seen[r[0]] <= 6
        taken += test
        want[(*r, "test" if test else "train")] += 1
    assert collections.Counter(tuple(r) for r in out.collect()) == want


def test_contiguous_folds_small(spark):
    df = spark.createDataFrame([(1, i, 1.0, 100 - i) for i in range(10)], RAT)
    got = sorted((r.ts, r.fold) for r in S.contiguous_folds(df, [F.col("ts")], 5).collect())
    assert [f for _, f in got] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_metrics_small(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")],
                                 "actual string, predicted string")
    per = {r.label: (r.precision, r.recall, r.fpr, r.f1) for r in MT.per_label_metrics(pred).collect()}
    assert per["a"] == (1.0, 0.5, 0.0, pytest.approx(2 / 3))
    assert per["b"][0] == pytest.approx(1 / 3) and per["b"][1] == 1.0
    assert per["c"] == (0.0, 0.0, 0.0, 0.0)
    s = MT.classification_summary(pred).first()
    assert s.accuracy == 0.5 and s.test_error == 0.5
    assert s.weighted_recall == pytest.approx(0.5)


def test_regression_metrics(spark):
    pred = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    r = MT.regression_metrics(pred).first()
    assert r.rmse == pytest.approx(math.sqrt(0.5 / 3))
    assert r.r2 == pytest.approx(1 - 0.5 / 2) and r.unexplained_variance == pytest.approx(0.25)


def test_clustering_cost(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (10.0, 10.0)], "x double, y double")
    ctr = spark.createDataFrame([(0.0, 0.0), (10.0, 11.0)], "x double, y double")
    assert MT.clustering_cost(pts, ctr, ["x", "y"]).first().cost == pytest.approx(2.0)


def test_fpgrowth_small(spark):
    b = spark.createDataFrame([(1, "a b"), (2, " a  b b "), (3, "a c"), (4, "")],
                              "basket_id bigint, line string")
    parsed = patterns.parse_baskets(b)
    assert [r.items for r in parsed.orderBy("basket_id").collect()] == [
        ["a", "b"], ["a", "b"], ["a", "c"], []]
    model = patterns.fit_fpgrowth(parsed, min_support=0.5, min_confidence=0.8)
    got = {tuple(r.items): r.freq for r in patterns.frequent_itemsets(model).collect()}
    assert got == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    rules = [(r.antecedent, r.consequent, r.confidence)
             for r in patterns.association_rules(model).collect()]
    assert rules == [(["b"], "a", 1.0)]


def test_frequent_itemsets_brute_force(spark, sf001):
    b = pd.read_parquet(f"{sf001}/baskets.parquet")
    sets = [set(x for x in line.strip(" ").split(" ") if x) for line in b.line]
    need = math.ceil(0.6 * len(sets))
    got = {tuple(r.items): r.freq for r in P.frequent_itemsets(spark, sf001).collect()}
    for items, freq in got.items():
        assert freq == sum(set(items) <= s for s in sets) and freq >= need
    singles = {x for s in sets for x in s if sum(x in t for t in sets) >= need}
    assert {i[0] for i in got if len(i) == 1} == singles
    for r in P.association_rules(spark, sf001).collect():
        whole = tuple(sorted(r.antecedent + [r.consequent]))
        assert r.confidence == pytest.approx(got[whole] / got[tuple(r.antecedent)])
        assert r.confidence >= 0.8


def test_kmeans_law(spark, sf001):
    out = P.kmeans_kernels(spark, sf001).toPandas()
    k = pd.read_parquet(f"{sf001}/kernels.parquet").dropna(subset=P.KERNEL_FEATURES)
    m = k.merge(out, on="kernel_id")
    x = m[P.KERNEL_FEATURES].to_numpy()
    means = [x[m.cluster == c].mean(axis=0) for c in (0, 1)]
    d = np.stack([((x - mu) ** 2).sum(axis=1) for mu in means], axis=1)
    own = d[np.arange(len(m)), m.cluster.to_numpy()]
    assert set(m.cluster) == {0, 1}
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()


def test_pca_matches_numpy_up_to_sign(spark, sf001):
    got = P.kernels_pca(spark, sf001).toPandas().sort_values("kernel_id")
    k = pd.read_parquet(f"{sf001}/kernels.parquet").dropna(subset=P.KERNEL_FEATURES)
    k = k.sort_values("kernel_id")
    x = k[P.KERNEL_FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:4]]
    want = x @ top
    for i in range(4):
        g = got[f"pc{i + 1}"].to_numpy()
        assert min(np.abs(g - want[:, i]).max(), np.abs(g + want[:, i]).max()) < 1e-6


def test_elastic_net_laws(spark, sf001):
    h = spark.read.parquet(f"{sf001}/hull_trials.parquet")
    terms = {r.term: r.value for r in P.hull_elastic_net(spark, sf001).collect()}
    assert terms["froude_number"] > 0
    pdf = h.toPandas()
    x = pdf[P.HULL_FEATURES].to_numpy()
    y = pdf.resistance.to_numpy()
    pred = x @ np.array([terms[f] for f in P.HULL_FEATURES]) + terms["intercept"]
    assert ((y - pred) ** 2).mean() <= ((y - y.mean()) ** 2).mean()
    ols = M.elastic_net(h, P.HULL_FEATURES, "resistance", max_iter=100, reg=0.0)
    beta, *_ = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y, rcond=None)
    fitted = {r.term: r.value for r in ols.terms.collect()}
    # Hull geometries repeat across speeds, so the design can be rank-deficient:
    # compare the fitted values, which least squares determines uniquely.
    ours = x @ np.array([fitted[f] for f in P.HULL_FEATURES]) + fitted["intercept"]
    best = np.c_[x, np.ones(len(x))] @ beta
    assert np.allclose(ours, best, rtol=1e-4, atol=1e-4)


def test_naive_bayes_closed_form(spark, sf001):
    cars, labels = P.encoded_cars(spark, sf001)
    run = M.naive_bayes(cars, [f"f{i}" for i in range(1, 7)], labels, seed=1234)
    parts = S.hash_split(cars, ["eval_id"], (0.7, 0.3), 1234).toPandas()
    train = parts[parts.part == "train"]
    feats = [f"f{i}" for i in range(1, 7)]
    n, c = len(train), len(labels)
    prior = {k: math.log((sum(train.label == k) + 1) / (n + c)) for k in range(c)}
    weight = {}
    for k in range(c):
        s = train[train.label == k][feats].sum()
        weight[k] = np.log((s.to_numpy() + 1) / (s.sum() + len(feats)))
    want = {}
    for r in parts[parts.part == "test"].itertuples():
        x = np.array([getattr(r, f) for f in feats])
        scores = [prior[k] + x @ weight[k] for k in range(c)]
        want[r.eval_id] = labels[int(np.argmax(scores))]
    got = {r.eval_id: r.predicted_class for r in run.predictions.collect()}
    assert got == want


def test_tree_predictions_and_rules(spark, sf001):
    preds = P.car_decision_tree(spark, sf001).toPandas()
    split = P.car_train_test_split(spark, sf001).toPandas()
    test_ids = set(split[split.part == "test"].eval_id)
    assert set(preds.eval_id) <= test_ids
    assert set(preds.predicted_class) <= {"unacc", "acc", "good", "vgood"}
    rules = P.car_tree_rules(spark, sf001).toPandas()
    assert (rules.kind == "leaf").sum() == (rules.kind == "split").sum() + 1


@pytest.mark.parametrize("name, weights", [("car_random_forest", (0.7, 0.3)), ("car_pca_decision_tree", (0.8, 0.2)),
                                           ("car_pca_random_forest", (0.8, 0.2))])
def test_each_test_row_is_predicted_once(spark, sf001, name, weights):
    preds = getattr(P, name)(spark, sf001).toPandas()
    cars = P.encode_car_features(spark, sf001)
    held_out = S.hash_split(cars, ["eval_id"], weights, P.SPLIT_SEED).where("part = 'test'").toPandas()
    assert sorted(preds.eval_id) == sorted(held_out.eval_id)
    assert set(preds.predicted_class) <= {"unacc", "acc", "good", "vgood"}


def test_forest_rules_hold_whole_trees(spark, sf001):
    cars, labels = P.encoded_cars(spark, sf001)
    run = M.classify(cars, P.CAR_FEATURES, labels, model="forest", num_trees=3)
    rules = M.tree_rules(spark, run.model.stages[-1], P.CAR_FEATURES, labels).toPandas()
    assert sorted(set(rules.tree_id)) == [0, 1, 2]
    for _, tree in rules.groupby("tree_id"):
        assert (tree.kind == "leaf").sum() == (tree.kind == "split").sum() + 1
        assert sorted(tree.node_id) == list(range(len(tree)))


def test_als_drops_cold_start(spark, sf001):
    run = M.als_predict(spark.read.parquet(f"{sf001}/ratings.parquet"))
    pdf = run.predictions.toPandas()
    assert np.isfinite(pdf.prediction).all() and len(pdf) > 0


@pytest.mark.parametrize("name", ["encode_car_features", "per_user_holdout", "contiguous_folds",
                                  "read_baskets"])
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(P, name)(spark, sf001)
    assert check_against_sql(df, sf001, getattr(P, name.upper() + "_SQL")) > 0
