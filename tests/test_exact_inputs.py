"""Inputs that are easy to cut short or to misread."""

import os

from pyspark.sql import functions as F
from quarry.operators.graph import Graph, pagerank
from quarry.operators.metrics import clustering_cost
from quarry.operators.splits import per_group_holdout
from quarry.sources.binary import csv_to_libsvm
from quarry.sources.delimited import split_fields
from quarry.sources.feed import read_posts_json
from quarry.sources.files import scan_by_path_regex
from quarry.streaming.feed import land_stream, read_feed_stream, read_landed


def test_landed_feed_keeps_every_column_of_every_row(spark, sf001, tmp_dir):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    posts.write.parquet(f"{tmp_dir}/in")
    stream = read_feed_stream(spark, f"{tmp_dir}/in", posts.schema)
    land_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/progress", available_now=True).awaitTermination()
    landed = read_landed(spark, f"{tmp_dir}/out", posts.schema)
    assert landed.count() == posts.count()
    assert landed.exceptAll(posts).isEmpty()


def test_rows_of_different_length_keep_all_cells(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "rows.csv"), "w") as file:
        file.write("1,2\n3,4,5\n0.0,,7\n")
    lines = csv_to_libsvm(spark, f"{tmp_dir}/rows.csv", f"{tmp_dir}/labelled")
    assert sorted(r.line for r in lines.collect()) == ["0 2:7", "1 1:2", "3 1:4 2:5"]
    lines = csv_to_libsvm(spark, f"{tmp_dir}/rows.csv", f"{tmp_dir}/unlabelled", label_index=-1)
    assert sorted(r.line for r in lines.collect()) == ["1 1:1 2:2", "1 1:3 2:4 3:5", "1 3:7"]


def test_path_regex_sees_spaces_and_plus_signs(spark, tmp_dir):
    for name in ("a b", "a+b"):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/part", "w") as file:
            file.write(name)
    for name, regex in (("a b", ".*/a b/part"), ("a+b", r".*/a\+b/part")):
        assert [r.value for r in scan_by_path_regex(spark, tmp_dir, regex).collect()] == [name]


def test_carriage_return_after_the_last_separator_is_a_field(spark):
    fields = spark.range(1).select(split_fields(F.lit("r^u^b^\r"))).first()[0]
    assert fields == ["r", "u", "b", "\r"]


def test_feed_schema_can_be_given(spark, tmp_dir):
    with open(f"{tmp_dir}/feed.json", "w") as file:
        file.write('{"post_id": 1, "text": "a"}\n')
    posts = read_posts_json(spark, tmp_dir, "post_id int, lang string")
    assert posts.dtypes == [("post_id", "int"), ("lang", "string")]
    assert posts.first() == (1, None)


def test_clustering_cost_takes_many_centres(spark):
    centres = spark.range(12_000).select((F.col("id") * 10.0).alias("x"))
    points = spark.createDataFrame([(1.0,), (22.0,), (None,)], "x double")
    assert clustering_cost(points, centres, ["x"]).first().cost == 5.0


def test_pagerank_rounds_join_the_edges_once(spark, monkeypatch):
    from quarry.operators import graph as module
    plans, cut = [], module._cut

    def noted(frame):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return cut(frame)

    monkeypatch.setattr(module, "_cut", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (1, 1)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(1, 5)], "id bigint")
    ranks = {r.id: r.rank for r in pagerank(Graph(vertices, edges), tol=1e-6).collect()}
    assert max(p.count("Join Inner") for p in plans) == 8
    want = dict.fromkeys(range(1, 5), 0.15)
    for _ in range(200):
        shares = {1: (want[1] / 2, [2, 1]), 2: (want[2], [3]), 3: (want[3], [1]), 4: (want[4], [1])}
        want = {v: 0.15 + 0.85 * sum(s * to.count(v) for s, to in shares.values()) for v in want}
    assert all(abs(ranks[v] - want[v]) < 1e-4 for v in want)


def test_holdout_prunes_rows_before_the_shuffle(spark):
    rows = spark.createDataFrame([(u, i) for u in (1, 2) for i in range(40)], "user bigint, ts bigint")
    split = per_group_holdout(rows, "user", [F.col("ts")], stop=3)
    assert "WindowGroupLimit" in split._jdf.queryExecution().executedPlan().toString()
    assert {(r.user, r.ts) for r in split.where("part = 'test'").collect()} == {(u, i) for u in (1, 2) for i in range(3)}
