"""Graph algorithms on a small hand-made graph with known answers, and the
jobs against reference SQL or brute force on the sf0.01 tables."""

import collections

import numpy as np
import pandas as pd
import pytest

from oracle import check_against_sql
from quarry.operators import graph as G
from quarry.plans import graph as P

# Vertices 1..6; edges 1->2, 2->3, 3->1, 3->4 and a loop 5->5; 6 is isolated.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)]


@pytest.fixture(scope="module")
def small(spark):
    v = spark.createDataFrame([(i, f"n{i}", 10 + 3 * i) for i in range(1, 7)],
                              "id bigint, name string, age int")
    e = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    return G.Graph(v, e)


def test_degrees(small):
    got = {r.id: (r.in_degree, r.out_degree, r.degree) for r in G.degrees(small.edges).collect()}
    assert got == {1: (1, 1, 2), 2: (1, 1, 2), 3: (1, 2, 3), 4: (1, 0, 1), 5: (1, 1, 2)}


def test_components(small):
    got = {r.id: r.component for r in G.connected_components(small).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}


def test_strong_components(small):
    got = {r.id: r.component for r in G.strongly_connected_components(small).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_path_needs_no_colouring(spark, monkeypatch):
    monkeypatch.setattr(G, "_propagate_min", None)
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 8)], "src bigint, dst bigint")
    got = {r.id: r.component for r in G.strongly_connected_components(G.build_graph(edges)).collect()}
    assert got == {i: i for i in range(1, 9)}


def test_triangles(small):
    got = {r.id: r.triangles for r in G.triangle_counts(small).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_pagerank_fixed_point(small):
    got = {r.id: r.rank for r in G.pagerank(small).collect()}
    want = {1: 0.3867, 2: 0.4787, 3: 0.5569, 4: 0.3867, 5: 1.0, 6: 0.15}
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-3


def test_normalised_pagerank_sums_to_vertex_count(small):
    plain = {r.id: r.rank for r in G.pagerank(small).collect()}
    scaled = {r.id: r.rank for r in G.pagerank(small, normalize=True).collect()}
    assert abs(sum(scaled.values()) - 6) < 1e-9
    assert all(abs(scaled[k] / plain[k] - scaled[1] / plain[1]) < 1e-9 for k in plain)


def test_max_degree_ties_to_smallest_id(small):
    got = {r.direction: (r.id, r.degree) for r in G.max_degree(small.edges).collect()}
    assert got == {"in": (1, 1), "out": (3, 2)}


def test_build_graph_adds_unlisted_endpoints(spark):
    v = spark.createDataFrame([(1, "a", 30)], "id bigint, name string, age int")
    e = spark.createDataFrame([(1, 9), (9, 9)], "src bigint, dst bigint")
    got = sorted(tuple(r) for r in G.build_graph(e, v).vertices.collect())
    assert got == [(1, "a", 30), (9, None, None)]


@pytest.mark.parametrize("name", ["build_graph", "graph_size", "triplets", "vertex_degrees",
                                  "max_degree", "strong_ties", "subgraph_by_vertices",
                                  "connected_components", "triangle_counts",
                                  "top_triangle_vertices"])
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(P, name)(spark, sf001)
    assert check_against_sql(df, sf001, getattr(P, name.upper() + "_SQL")) > 0


@pytest.fixture(scope="module")
def tables(sf001):
    people = pd.read_parquet(f"{sf001}/people.parquet")
    links = pd.read_parquet(f"{sf001}/links.parquet")
    ids = sorted(set(people.id) | set(links.src) | set(links.dst))
    return people, links, ids


def test_pagerank_job_within_half_percent(spark, sf001, tables):
    _, links, ids = tables
    idx = {v: i for i, v in enumerate(ids)}
    s = links.src.map(idx).values
    d = links.dst.map(idx).values
    w = 1.0 / links.src.map(links.groupby("src").size()).values
    r = np.full(len(ids), 0.15)
    for _ in range(3000):
        r = 0.15 + 0.85 * np.bincount(d, weights=r[s] * w, minlength=len(ids))
    got = P.pagerank(spark, sf001).toPandas()
    assert len(got) == len(ids)
    want = got.id.map(lambda v: r[idx[v]])
    assert ((got["rank"] - want).abs() / want).max() < 0.005


def test_strong_components_job_brute_force(spark, sf001, tables):
    _, links, ids = tables
    fwd, back = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in zip(links.src, links.dst):
        fwd[a].add(b)
        back[b].add(a)

    def reach(v, adj):
        seen, todo = {v}, [v]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    want = {}
    for v in ids:
        if v not in want:
            comp = reach(v, fwd) & reach(v, back)
            for u in comp:
                want[u] = min(comp)
    got = {r.id: r.component for r in P.strongly_connected_components(spark, sf001).collect()}
    assert got == want


def test_report_shape(spark, sf001):
    rows = P.collaboration_graph_report(spark, sf001).collect()
    counts = collections.Counter(r.measure for r in rows)
    assert counts == {"max_in_degree": 1, "max_out_degree": 1, "pagerank": 5, "component": 5,
                      "triangles": 5}
    comp = sorted((r.position, r.id, r.value) for r in rows if r.measure == "component")
    assert [c[0] for c in comp] == [1, 2, 3, 4, 5]
    assert all(c[2] <= c[1] for c in comp)


@pytest.mark.parametrize("shape", ["path", "ring"])
def test_long_chains_take_few_rounds(spark, monkeypatch, shape):
    tables = []
    cut = G._cut
    monkeypatch.setattr(G, "_cut", lambda df: tables.append(df) or cut(df))
    n = 1000
    edges = [(i + 1, i) for i in range(n - 1)] + ([(0, n - 1)] if shape == "ring" else [])
    graph = G.build_graph(spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r.id: r.component for r in G.strongly_connected_components(graph).collect()}
    assert got == {i: 0 if shape == "ring" else i for i in range(n)}
    assert len(tables) < 30


def test_strong_components_of_random_graphs(spark):
    chance = np.random.default_rng(1)
    edges = [(100 * k + int(a), 100 * k + int(b)) for k, m in enumerate((14, 20, 30, 45)) for a, b in chance.integers(0, 20, (m, 2))]
    edges += [(400 + i, 401 + i) for i in range(30)] + [(400 + i, 500 + i) for i in range(30)] + [(430, 400)]
    reach = {v: {v} for e in edges for v in e}
    while True:
        wider = {v: seen.union(*(reach[b] for a, b in edges if a == v)) for v, seen in reach.items()}
        if wider == reach:
            break
        reach = wider
    graph = G.build_graph(spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r.id: r.component for r in G.strongly_connected_components(graph).collect()}
    assert got == {v: min(w for w in seen if v in reach[w]) for v, seen in reach.items()}


def test_returned_edges_join_vertices_at_once(spark, monkeypatch):
    monkeypatch.setattr(G, "_propagate_min", None)
    groups = [[10, 11, 12, 13], [3, 4, 5, 6, 7]]
    edges = [(a, b) for group in groups for a in group for b in group] + [(13, 3), (7, 20), (20, 21), (21, 5)]
    got = {r.id: r.component for r in G.strongly_connected_components(
        G.build_graph(spark.createDataFrame(edges, "src bigint, dst bigint"))).collect()}
    assert got == {v: min(group) for group in ([10, 11, 12, 13], [3, 4, 5, 6, 7, 20, 21]) for v in group}


def test_pagerank_takes_few_rounds(spark, monkeypatch):
    tables = []
    cut = G._cut
    monkeypatch.setattr(G, "_cut", lambda df: tables.append(df) or cut(df))
    # Groups of five in a line, with a one-way ring beside them.
    edges = [(a, b) for k in range(12) for a in range(5 * k, 5 * k + 6) for b in range(5 * k, 5 * k + 6) if a != b]
    edges += [(100 + i, 100 + (i + 1) % 30) for i in range(30)] + [(100, 0), (115, 100)]
    ids = sorted({v for e in edges for v in e})
    sent, out = np.zeros((len(ids), len(ids))), collections.Counter(a for a, _ in edges)
    for a, b in edges:
        sent[ids.index(b), ids.index(a)] += 0.85 / out[a]
    want = dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - sent, np.full(len(ids), 0.15)), strict=True))
    got = {r.id: r["rank"] for r in G.pagerank(G.build_graph(spark.createDataFrame(edges, "src bigint, dst bigint"))).collect()}
    assert got.keys() == want.keys() and all(abs(got[v] / want[v] - 1) < 1e-3 for v in ids)
    assert len(tables) < 10


def test_top_pagerank_equals_a_direct_solution(spark, sf001, tables):
    _, links, ids = tables
    place = {v: i for i, v in enumerate(ids)}
    sent = np.zeros((len(ids), len(ids)))
    out = links.groupby("src").size()
    for a, b in zip(links.src, links.dst, strict=True):
        sent[place[b], place[a]] += 0.85 / out[a]
    ranks = np.linalg.solve(np.eye(len(ids)) - sent, np.full(len(ids), 0.15))
    want = sorted(zip(-ranks, ids, strict=True))[:5]
    got = P.top_pagerank(spark, sf001).collect()
    assert [r.id for r in got] == [v for _, v in want]
    assert all(abs(r["rank"] / -w - 1) < 0.005 for r, (w, _) in zip(got, want, strict=True))


def test_added_vertices_get_default_attributes(spark):
    v = spark.createDataFrame([(1, "a", None)], "id bigint, name string, age int")
    e = spark.createDataFrame([(1, 9)], "src bigint, dst bigint")
    got = G.build_graph(e, v, defaults={"name": "unknown", "age": 18}).vertices.collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", None), (9, "unknown", 18)]
