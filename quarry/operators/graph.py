"""Property graphs as two DataFrames and graph algorithms as DataFrame joins.

A graph is ``Graph(vertices, edges)``: ``vertices(id, ...attributes)`` and
``edges(src, dst, ...)``, directed as listed, repeats and loops allowed.

Iterative algorithms (components, strong components, PageRank) keep their
state as a DataFrame, cut its lineage every round with a reliable
``checkpoint`` into the session's shared checkpoint folder (so a lost executor
costs one round, not the whole history), and test convergence with one small
aggregate per round. Per-vertex aggregates are ``groupBy`` with partial
aggregation, so a hub vertex on a large share of edges is combined map-side;
joins of the edge list with per-vertex state are left to AQE, whose skew-join
handling splits the hub's partition.
"""

from __future__ import annotations

import itertools
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, scratch_path


def _pinned(df: DataFrame, *keys: str) -> DataFrame:
    """A static input of an iterative job: checkpointed (short plan, nothing
    to recompute), hash-partitioned and sorted on ``keys`` and cached, so every round
    joins it in place on ``keys`` without planning, shuffling or sorting it again."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pinned = _cut(df).repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it again, which drops its lineage.

    A checkpoint would also keep what the optimizer has derived about the
    columns, and over many rounds that alone takes ever longer to plan.
    """
    path = scratch_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring as ``src`` or ``dst``."""
    return (edges.select(F.col("src").alias("id"))
            .union(edges.select(F.col("dst").alias("id")))
            .distinct())


def build_graph(edges: DataFrame, vertices: DataFrame | None = None, defaults: dict | None = None) -> Graph:
    """Vertex table with every given vertex plus every edge endpoint that has
    no vertex row; the edges stay as listed. ``defaults`` holds attributes of
    the added vertices by name; those that it lacks are null."""
    ends = endpoint_ids(edges)
    if vertices is None:
        return Graph(ends, edges)
    missing = ends.join(vertices.select("id"), "id", "left_anti").select(
        "id", *(F.lit(value).cast(vertices.schema[name].dataType).alias(name) for name, value in (defaults or {}).items()))
    return Graph(vertices.unionByName(missing, allowMissingColumns=True), edges)


def graph_size(g: Graph) -> DataFrame:
    """One row: ``vertex_count``, ``edge_count`` (one aggregate over a union)."""
    marks = (g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
             .union(g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return marks.agg(F.sum("v").cast("bigint").alias("vertex_count"),
                     F.sum("e").cast("bigint").alias("edge_count"))


def triplets(g: Graph, attrs: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """Each edge with the attributes of both ends (``src_<a>``, ``dst_<a>``)."""
    vs = g.vertices.select("id", *attrs)
    left = vs.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    right = vs.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = g.edges.select("src", "dst").join(left, "src", "left").join(right, "dst", "left")
    return out.select("src", "dst", *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs])


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex with an edge.

    Both ends of every edge row go through one ``explode`` and one partially
    aggregated ``groupBy``: a single shuffle of per-task partial counts."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    agg = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"))
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degree(edges: DataFrame) -> DataFrame:
    """Two rows ``(direction, id, degree)``: the vertex of highest in-degree and
    of highest out-degree, ties to the smallest id. One aggregate, no sort."""
    d = degrees(edges)
    best = d.agg(
        F.max(F.struct(F.col("in_degree").alias("d"), (-F.col("id")).alias("n"))).alias("i"),
        F.max(F.struct(F.col("out_degree").alias("d"), (-F.col("id")).alias("n"))).alias("o"))
    return best.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), (-F.col("i.n")).alias("id"),
                 F.col("i.d").alias("degree")),
        F.struct(F.lit("out").alias("direction"), (-F.col("o.n")).alias("id"),
                 F.col("o.d").alias("degree")))).alias("r")).select("r.*")


def edge_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: how many edge rows list each ordered pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def subgraph_by_edges(g: Graph, predicate: Column) -> Graph:
    """Edges matching ``predicate``; every vertex is kept."""
    return Graph(g.vertices, g.edges.where(predicate))


def subgraph_by_vertices(g: Graph, predicate: Column) -> Graph:
    """Vertices matching ``predicate`` and the edges whose ends are both kept."""
    kept = g.vertices.where(predicate)
    ids = kept.select("id")
    edges = (g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(kept, edges)


def _merged(edges: DataFrame) -> DataFrame:
    """``(v, into)``: for every vertex of ``edges(src, dst)``, a vertex of its weakly
    connected component, which is the same one for the whole component.

    In each round a vertex merges into the first one among its neighbours and itself,
    in an order that is random and new each time (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Only edges between merged vertices go on
    to the next round. Even a path loses half of its vertices in a round and dense groups
    lose nearly all, so the first round is most of the work.
    """
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(F.lit(len(steps)), c)
        ways = edges.select(F.explode(F.array(F.struct(F.col("src").alias("v"), F.col("dst").alias("to")),
                                              F.struct(F.col("dst").alias("v"), F.col("src").alias("to")))).alias("e")).select("e.*")
        near = ways.groupBy("v").agg(F.min_by("to", order(F.col("to"))).alias("to"))
        step = _cut(near.select("v", F.when(order(F.col("v")) < order(F.col("to")), F.col("v")).otherwise(F.col("to")).alias("into")))
        for end in ("src", "dst"):
            edges = edges.join(step.select(F.col("v").alias(end), F.col("into").alias(f"{end}_into")), end)
        low, high = F.least("src_into", "dst_into"), F.greatest("src_into", "dst_into")
        edges = _cut(edges.where("src_into != dst_into").select(low.alias("src"), high.alias("dst")).distinct())
        steps.append(step)
    if not steps:
        return edges.select(F.col("src").alias("v"), F.col("dst").alias("into"))
    merged = steps.pop()
    while steps:
        later = merged.select(F.col("v").alias("into"), F.col("into").alias("last"))
        merged = steps.pop().join(later, "into", "left").select("v", F.coalesce("last", "into").alias("into"))
    return merged


def connected_components(g: Graph) -> DataFrame:
    """``(id, component)``: the smallest id in each vertex's weakly connected component."""
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    merged = _cut(_merged(_cut(g.edges.where(F.col("src") != F.col("dst")).select(low.alias("src"), high.alias("dst")).distinct())))
    smallest = merged.groupBy("into").agg(F.min("v").alias("component"))
    comp = merged.join(smallest, "into").select(F.col("v").alias("id"), "component")
    return (g.vertices.select("id").join(comp, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def _both_ways(edges: DataFrame) -> DataFrame:
    """``(way, v, to)``: each edge forwards (``way`` 1) and backwards (-1)."""
    return edges.select(F.explode(F.array(
        F.struct(F.lit(1).alias("way"), F.col("src").alias("v"), F.col("dst").alias("to")),
        F.struct(F.lit(-1).alias("way"), F.col("dst").alias("v"), F.col("src").alias("to")))).alias("e")).select("e.*")


def _propagate_min(edges: DataFrame, hops: int = 3) -> DataFrame:
    """``(v, before, after)``: the smallest vertex that reaches each vertex, and
    the smallest one that it reaches, itself included.

    A round takes the smallest label within ``hops`` edges of a vertex, then the
    label of the vertex that this label names: what reaches that one reaches this
    one too. So labels travel twice as far in each round, not a few edges further,
    if vertex ids are in random order. Most labels name a vertex that keeps its own; only
    the others are looked up.
    """
    ways = _both_ways(edges)
    start = ways.select("way", "v").union(ways.select("way", F.col("to").alias("v"))).distinct()
    sent = ways.union(start.select("way", "v", F.col("v").alias("to"))).persist(StorageLevel.MEMORY_AND_DISK)
    labels, last = start.withColumn("label", F.col("v")), None
    while True:
        near = labels
        for _ in range(hops):
            near = sent.join(near, ["way", "v"]).groupBy("way", F.col("to").alias("v")).agg(F.min("label").alias("label"))
        further = labels.where("label < v").select("way", F.col("v").alias("label"), F.col("label").alias("far"))
        labels = _cut(near.join(further, ["way", "label"], "left").select(
            "way", "v", F.coalesce("far", "label").alias("label")))
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == last:
            sent.unpersist()
            # Way 1 brings a label along the edges, from a vertex that reaches this one.
            return labels.groupBy("v").agg(F.max(F.when(F.col("way") == 1, F.col("label"))).alias("before"),
                                           F.max(F.when(F.col("way") == -1, F.col("label"))).alias("after"))
        last = now


def _chain_ends(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where chains lead: ``(v, before, after)`` for vertices on open chains, and
    ``(v, component)`` for those on rings.

    ``links`` has one row for each way and chain vertex, leading to the next
    vertex. Each round follows a row's target as far as that one has got, which
    doubles the steps. Open chains have vertices at all distances from their end,
    so fewer rows move in each round until only those of rings do.
    """
    ends, last = links.withColumn("low", F.least("v", "to")), None
    while True:
        ahead = ends.select("way", F.col("v").alias("to"), F.col("to").alias("next"), F.col("low").alias("next_low"))
        ends = _cut(ends.select("way", "v", "to", "low").join(ahead, ["way", "to"], "left").select(
            "way", "v", F.coalesce("next", "to").alias("to"), F.least("low", "next_low").alias("low"),
            F.col("next").isNotNull().alias("moved"), (F.col("next_low") < F.col("low")).alias("lower")))
        now = ends.agg(F.count_if("moved").alias("moved"), F.count_if("lower").alias("lower")).first()
        if not now.moved or (now.moved == last and not now.lower):
            break
        last = now.moved
    chains = ends.where("not moved").groupBy("v").agg(F.max(F.when(F.col("way") == -1, F.col("to"))).alias("before"),
                                                      F.max(F.when(F.col("way") == 1, F.col("to"))).alias("after"))
    return chains, ends.where("moved and way = 1").select("v", F.col("low").alias("component"))


def _among(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """The edges with both ends in ``ids(v)``."""
    return edges.join(ids.withColumnRenamed("v", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("v", "dst"), "dst", "left_semi").select("src", "dst")


def strongly_connected_components(g: Graph) -> DataFrame:
    """``(id, component)``: the smallest id among vertices mutually reachable
    with each vertex along edge direction; run to convergence.

    Vertices with edges in both directions between them share a component, so all
    that such pairs connect becomes one vertex at once; in graphs where most edges
    are returned, little else is left.

    Then the graph is made smaller, as long as that removes a quarter of it:
    vertices without incoming or without outgoing edges are components of their
    own, and a chain of vertices with one edge in and one out becomes one edge.
    Such a chain belongs to a component if both of its ends are in that one. In
    what is left, a vertex that is reached by and reaches the same smallest
    vertex is in that one's component. Vertices that differ in either of the two
    can't share a component, so the edges between them go, and the rest is
    labelled again. Ids are hashed, which puts them in random order: chains,
    rings and graphs of large diameter then take a number of rounds that grows
    with the logarithm of their size.
    """
    ids = g.vertices.select("id").distinct()
    pairs = g.edges.where(F.col("src") != F.col("dst")).groupBy(
        F.least("src", "dst").cast("bigint").alias("low"), F.greatest("src", "dst").cast("bigint").alias("high")).agg(
        F.max(F.col("src") < F.col("dst")).alias("up"), F.max(F.col("src") > F.col("dst")).alias("down"))
    pairs = _cut(pairs)
    returned = pairs.where("up and down").select(F.col("low").alias("src"), F.col("high").alias("dst"))
    merged = _merged(_cut(_among(returned, ids.select(F.col("id").alias("v")))))
    # The hash of a single long is a bijection, so different vertices keep different names.
    names = _cut(ids.join(merged.withColumnRenamed("v", "id"), "id", "left").select(
        "id", F.xxhash64(F.coalesce("into", "id").cast("bigint")).alias("v")))
    edges = pairs.where("not (up and down)").select(
        F.when(F.col("up"), F.col("low")).otherwise(F.col("high")).alias("src"),
        F.when(F.col("up"), F.col("high")).otherwise(F.col("low")).alias("dst"))
    for end in ("src", "dst"):
        edges = edges.join(names.select(F.col("id").alias(end), F.col("v").alias(f"{end}_v")), end)
    edges = _cut(edges.where("src_v != dst_v").select(F.col("src_v").alias("src"), F.col("dst_v").alias("dst")).distinct())
    found: list[DataFrame] = []  # (v, component); vertices in none of these are on their own
    folded: list[DataFrame] = []
    size, before = edges.count(), None
    while size and (before is None or size < 0.75 * before):
        degree = _both_ways(edges).groupBy("v").agg(F.count_if(F.col("way") == 1).alias("out"),
                                                    F.count_if(F.col("way") == -1).alias("into"))
        degree = _cut(degree.where("out > 0 and into > 0").select("v", (F.col("out") + F.col("into") == 2).alias("chain")))
        links = _both_ways(edges).join(degree.where("chain").select("v"), "v", "left_semi")
        chains, rings = _chain_ends(links)
        kept = edges.union(chains.where("before != after").select(F.col("before").alias("src"), F.col("after").alias("dst")))
        edges = _cut(_among(kept, degree.where("not chain").select("v")).distinct())
        found.append(rings)
        folded.append(chains)
        size, before = edges.count(), size
    while size:
        labels = _cut(_propagate_min(edges))
        same = F.col("before") == F.col("after")
        found.append(labels.where(same).select("v", F.col("before").alias("component")))
        rest = labels.where(~same)
        ends = [rest.select(F.col("v").alias(end), "before", "after") for end in ("src", "dst")]
        edges = _cut(edges.join(ends[0], "src").join(ends[1], ["dst", "before", "after"]).select("src", "dst"))
        size = edges.count()
    known = reduce(DataFrame.union, found, names.select("v", F.col("v").alias("component")).limit(0))
    for chains in reversed(folded):
        ends = chains
        for end in ("before", "after"):
            ends = ends.join(known.select(F.col("v").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
        # An end without a row is on its own; a chain that returns to it is a component with it.
        ends = ends.select("v", *(F.coalesce(f"{end}_in", end).alias(end) for end in ("before", "after"))).where("before = after")
        known = _cut(known.union(ends.select("v", F.col("before").alias("component"))))
    named = names.join(known, "v", "left").select("id", F.coalesce("component", "v").alias("group"))
    first = named.groupBy("group").agg(F.min("id").alias("component"))
    return named.join(first, "group").select(F.col("id").cast("bigint"), F.col("component").cast("bigint"))


def _best_steps(table: DataFrame, steps: list[str], least: float) -> list[float]:
    """How much of each step to take so that the change still due becomes smallest.

    A vertex counts by the inverse of its rank, which is ``least`` or more. In that measure a round of sending shrinks
    the changes of any graph, so the best mix shrinks them too, at least as much as
    plain rounds do. Only the sums of products reach the driver.
    """
    rank = reduce(Column.__add__, map(F.col, ["rank", *steps]))
    weight = F.lit(1.0) / F.greatest(rank, F.lit(least))
    drops = [F.col(a) - F.col(b) for a, b in itertools.pairwise(steps)]
    columns = [F.col(steps[0]), *drops]
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    sums = table.agg(*(F.sum(weight * columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in pairs)).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(np.diag(products))[1:]
    scale[scale == 0] = 1.0
    return (np.linalg.lstsq(products[1:, 1:] / np.outer(scale, scale), products[1:, 0] / scale)[0] / scale).tolist()


def pagerank(g: Graph, tol: float = 1e-4, reset: float = 0.15,
             max_iter: int | None = None, rounds_per_cut: int = 8,
             normalize: bool = False) -> DataFrame:
    """``(id, rank)``: unnormalised PageRank, the fixed point of
    ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edge rows
    ``u -> v`` (repeats counted, loops included, rank of sinks lost).
    ``normalize`` scales the ranks to sum to the number of vertices.

    Every vertex starts at rank 1 and has a ``due`` change, by which the formula
    differs from its rank. In a round, vertices send their neighbours the shares of
    their change, which gives the changes of the next round. ``rounds_per_cut``
    rounds form a block, a linear plan between written tables that keeps the changes
    of each round. Adding all of them to the ranks would be plain iteration; the block
    adds the mix of them that leaves the least change due (the minimal residual method,
    GMRES), which takes far fewer rounds. It ends when no change exceeds ``tol`` (or
    after ``max_iter`` rounds, rounded up to whole blocks), which leaves each rank
    within ``tol / reset`` of itself from the fixed point.

    Edges are cached, partitioned by source. A source with more than one
    partition's even share of all edges is salted by destination over as many
    partitions as it fills, and its changes are copied to each.
    """
    spark = g.edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = _cut(g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg")))
    limit = max(1, (out.agg(F.sum("outdeg")).first()[0] or 0) // parts)
    # Fewer than `parts` sources have more edges than that, so they may be broadcast.
    hot = _cut(out.where(F.col("outdeg") > limit).select("src", F.ceil(F.col("outdeg") / limit).alias("_salts")))
    salting = not hot.isEmpty()
    shares = g.edges.select("src", "dst").join(out, "src").select(
        "src", "dst", (F.lit(1.0 - reset) / F.col("outdeg")).alias("share"))
    if salting:
        shares = shares.join(F.broadcast(hot), "src", "left").select(
            "src", "dst", "share", F.pmod(F.xxhash64("dst"), F.coalesce("_salts", F.lit(1))).alias("salt"))
    keys = ["src", "salt"] if salting else ["src"]
    # A row without a share, from each vertex to itself, brings its state along.
    own = g.vertices.select("id").distinct().select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("share"),
        *([F.lit(0).cast("bigint").alias("salt")] if salting else []))
    edges = _pinned(shares.unionByName(own), *keys)

    def send(state: DataFrame, last: str, new: str) -> DataFrame:
        """``state(src, rank, ...)`` with the changes that the changes ``last`` cause."""
        kept = state.columns[1:]
        if salting:
            copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_salts", F.lit(1)) - 1)
            state = state.join(F.broadcast(hot), "src", "left").select("src", *kept, F.explode(copies).alias("salt"))
        return edges.join(state, keys).groupBy(F.col("dst").alias("src")).agg(
            *(F.sum(F.when(F.col("share").isNull(), F.col(c)).otherwise(0.0)).alias(c) for c in kept),
            F.coalesce(F.sum(F.col(last) * F.col("share")), F.lit(0.0)).alias(new))

    steps = [f"due{i}" for i in range(rounds_per_cut + 1)]
    state = _cut(edges.groupBy(F.col("dst").alias("src")).agg(
        F.lit(1.0).alias("rank"), (F.coalesce(F.sum("share"), F.lit(0.0)) + (reset - 1.0)).alias("due0")))
    rounds = 0
    while (state.agg(F.max(F.abs("due0"))).first()[0] or 0.0) > tol and (max_iter is None or rounds < max_iter):
        for last, new in itertools.pairwise(steps):
            state = send(state, last, new)
        state = _cut(state)
        taken = list(zip(_best_steps(state, steps, reset), itertools.pairwise(steps)))
        state = state.select(
            "src", reduce(Column.__add__, (F.col(a) * part for part, (a, _) in taken), F.col("rank")).alias("rank"),
            reduce(Column.__sub__, ((F.col(a) - F.col(b)) * part for part, (a, b) in taken), F.col("due0")).alias("due0"))
        rounds += rounds_per_cut
    edges.unpersist()
    ranks = state.select(F.col("src").alias("id"), (F.col("rank") + F.col("due0")).alias("rank"))
    if normalize:
        mean = ranks.agg(F.avg("rank")).first()[0]
        ranks = ranks.select("id", (F.col("rank") / (mean or 1.0)).alias("rank"))
    return ranks


def top_k(df: DataFrame, measure: str, k: int, key: str = "id") -> DataFrame:
    """The k rows with the largest ``measure``, ties by ``key`` ascending."""
    return df.orderBy(F.desc(measure), F.asc(key)).limit(k)


def triangle_counts(g: Graph) -> DataFrame:
    """``(id, triangles)`` for every vertex, zeros included, in the simple
    undirected graph (no loops, no repeated edges).

    Each undirected edge is oriented from the end with the lower (degree, id)
    to the higher one. Every triangle is then exactly one oriented path
    ``a -> b -> c`` closed by the edge ``a -> c``. The orientation bounds each
    vertex's out-degree by O(sqrt(m)), so a hub contributes few paths (it has
    the highest degree, so its edges point at it) and the 2-path join stays
    O(m^1.5) overall; the closing check is an equi-join on both ends.
    """
    und = (g.edges.where(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
           .distinct())
    und = _cut(und)
    deg = (und.select(F.explode(F.array("a", "b")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    oriented = (und.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a")
                .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b")
                .select(F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("a"))
                        .otherwise(F.col("b")).alias("u"),
                        F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("b"))
                        .otherwise(F.col("a")).alias("v")))
    oriented = _cut(oriented)
    first = oriented.select(F.col("u").alias("a"), F.col("v").alias("b"))
    second = oriented.select(F.col("u").alias("b"), F.col("v").alias("c"))
    closing = oriented.select(F.col("u").alias("a"), F.col("v").alias("c"))
    tri = first.join(second, "b").join(closing, ["a", "c"], "left_semi")
    counts = (tri.select(F.explode(F.array("a", "b", "c")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (g.vertices.select("id").join(counts, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
