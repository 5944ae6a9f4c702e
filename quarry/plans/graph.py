"""Co-authorship graph jobs over ``people(id, name, age)`` and ``links(src, dst)``
stored below ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.sources.tables import read_table


def _graph(spark: SparkSession, base_dir: str) -> G.Graph:
    people = read_table(spark, base_dir, "people").select("id", "name", "age")
    return G.build_graph(read_table(spark, base_dir, "links").select("src", "dst"), people)


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "links").select("src", "dst")


def build_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex table: every person plus every unlisted edge endpoint."""
    return _graph(spark, base_dir).vertices.select("id", "name", "age")


def graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex and edge counts."""
    return G.graph_size(_graph(spark, base_dir))


def triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge with the name and age of both ends."""
    return G.triplets(_graph(spark, base_dir))


def vertex_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-, out- and total degree of every vertex with an edge."""
    return G.degrees(_links(spark, base_dir))


def max_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices of highest in- and out-degree."""
    return G.max_degree(_links(spark, base_dir))


def strong_ties(spark: SparkSession, base_dir: str, min_weight: int = 2) -> DataFrame:
    """Directed pairs listed at least ``min_weight`` times, with their weight."""
    g = G.subgraph_by_edges(G.Graph(None, G.edge_weights(_links(spark, base_dir))),
                            F.col("weight") >= min_weight)
    return g.edges.select("src", "dst", "weight")


def subgraph_by_vertices(spark: SparkSession, base_dir: str, min_age: int = 18) -> DataFrame:
    """Edges between people older than ``min_age``."""
    people = read_table(spark, base_dir, "people").select("id", "name", "age")
    g = G.subgraph_by_vertices(G.Graph(people, _links(spark, base_dir)),
                               F.col("age") > min_age)
    return g.edges.select("src", "dst")


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest id of each vertex's connected component."""
    return G.connected_components(_graph(spark, base_dir))


def strongly_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest id of each vertex's strongly connected component."""
    return G.strongly_connected_components(_graph(spark, base_dir))


def pagerank(spark: SparkSession, base_dir: str, tol: float = 1e-4) -> DataFrame:
    """Unnormalised PageRank of every vertex."""
    return G.pagerank(_graph(spark, base_dir), tol=tol)


def top_pagerank(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k highest-ranked vertices."""
    return G.top_k(G.pagerank(_graph(spark, base_dir)), "rank", k)


def triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through every vertex."""
    return G.triangle_counts(_graph(spark, base_dir))


def top_triangle_vertices(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k vertices in the most triangles."""
    return G.top_k(G.triangle_counts(_graph(spark, base_dir)), "triangles", k)


def collaboration_graph_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """One report over the bare edge list (vertices are the endpoints):
    highest in/out degree, top-k PageRank, components of the k smallest ids
    and top-k triangle vertices, as ``(measure, position, id, value)`` rows."""
    links = _links(spark, base_dir)
    g = G.build_graph(links)
    md = G.max_degree(links).select(
        F.concat(F.lit("max_"), F.col("direction"), F.lit("_degree")).alias("measure"),
        F.lit(1).alias("position"), "id", F.col("degree").cast("double").alias("value"))

    def ranked(df: DataFrame, measure: str, value: str, desc: bool = True) -> DataFrame:
        order = [F.desc(value), F.asc("id")] if desc else [F.asc("id")]
        top = df.orderBy(*order).limit(k)
        # Numbering the k rows left after the limit: a bounded, tiny window.
        pos = F.row_number().over(Window.orderBy(*order))
        return top.select(F.lit(measure).alias("measure"), pos.cast("int").alias("position"),
                          "id", F.col(value).cast("double").alias("value"))

    parts = [md,
             ranked(G.pagerank(g), "pagerank", "rank"),
             ranked(G.connected_components(g), "component", "component", desc=False),
             ranked(G.triangle_counts(g), "triangles", "triangles")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the graph jobs that SQL states directly.
_VERTICES = """(SELECT id, name, age FROM people
   UNION ALL
   SELECT id, NULL, NULL FROM (SELECT src AS id FROM links UNION SELECT dst FROM links)
   WHERE id NOT IN (SELECT id FROM people))"""

BUILD_GRAPH_SQL = f"SELECT id, name, age FROM {_VERTICES}"

GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM {_VERTICES}) AS vertex_count, (SELECT count(*) FROM links) AS edge_count
"""

TRIPLETS_SQL = f"""
WITH v AS {_VERTICES}
SELECT l.src, l.dst, a.name AS src_name, a.age AS src_age, b.name AS dst_name, b.age AS dst_age
FROM links l LEFT JOIN v a ON l.src = a.id LEFT JOIN v b ON l.dst = b.id
"""

VERTEX_DEGREES_SQL = """
SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS degree
FROM (SELECT dst AS id, 1 AS i, 0 AS o FROM links UNION ALL SELECT src, 0, 1 FROM links)
GROUP BY id
"""

MAX_DEGREE_SQL = """
(SELECT 'in' AS direction, dst AS id, count(*) AS degree FROM links GROUP BY dst
 ORDER BY degree DESC, id LIMIT 1)
UNION ALL
(SELECT 'out', src, count(*) AS degree FROM links GROUP BY src ORDER BY degree DESC, src LIMIT 1)
"""

STRONG_TIES_SQL = """
SELECT src, dst, count(*) AS weight FROM links GROUP BY src, dst HAVING count(*) >= 2
"""

SUBGRAPH_BY_VERTICES_SQL = """
SELECT src, dst FROM links
WHERE src IN (SELECT id FROM people WHERE age > 18) AND dst IN (SELECT id FROM people WHERE age > 18)
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
     v AS {_VERTICES},
     reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""

TRIANGLE_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
     t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
     c AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t
                                          UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(c.n, 0) AS triangles FROM {_VERTICES} v LEFT JOIN c ON v.id = c.id
"""

TOP_TRIANGLE_VERTICES_SQL = f"""
SELECT id, triangles FROM ({TRIANGLE_COUNTS_SQL}) ORDER BY triangles DESC, id LIMIT 5
"""
