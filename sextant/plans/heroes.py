"""Hero co-appearance graph: edges from adjacency lines, most connected and
highest-degree heroes, degrees of separation and hop distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.graph import (
    adjacency_to_edges,
    clustering,
    hop_distances,
    out_degrees,
    pagerank,
    separation,
    total_degrees,
)
from sextant.operators.relational import attach_names, top_k
from sextant.sources.delimited import read_quoted
from sextant.sources.schemas import HERO_NAMES
from sextant.sources.tables import read_table


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_names")


def hero_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges of the adjacency lines, repeats kept."""
    return adjacency_to_edges(read_table(spark, data_dir, "hero_graph"))


def hero_graph_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges of the adjacency lines."""
    return hero_graph_edges(spark, data_dir).distinct()


def most_popular_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex with the most listed neighbours (ties to the larger id),
    with its name."""
    degrees = out_degrees(hero_graph_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")
    best = top_k(degrees, [F.col("connections").desc(), F.col("hero_id").desc()], 1, rank=None)
    return attach_names(best, names(spark, data_dir), "hero_id").select(
        "hero_id", "name", "connections"
    )


def top_degree_heroes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` named vertices with the highest in- plus out-degree."""
    degrees = total_degrees(hero_graph_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")
    named = attach_names(
        degrees, names(spark, data_dir).where(F.col("name").isNotNull()), "hero_id", how="inner"
    )
    best = top_k(named, [F.col("degree").desc(), F.col("hero_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "hero_id", "name", "degree").orderBy("rank")


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int = 1, target: int = 41, max_hops: int = 10
) -> DataFrame:
    """Hops from ``source`` to ``target`` by a search from both ends and the
    number of vertices one hop short of the target that link to it; no row
    when the target is not reached within ``max_hops``."""
    found = separation(hero_graph_edges(spark, data_dir), source, target, max_hops)
    return spark.createDataFrame([found] if found else [], "hops int, directions bigint")


def hero_hop_distances(
    spark: SparkSession, data_dir: str, source: int = 1, max_hops: int = 10
) -> DataFrame:
    """Shortest directed hop count from ``source`` to every named vertex
    (NULL when unreached within ``max_hops``)."""
    distances = hop_distances(hero_graph_edges(spark, data_dir), source, max_hops)
    reached = distances.select(F.col("vertex").alias("hero_id"), F.col("hops").cast("int"))
    return attach_names(names(spark, data_dir), reached, "hero_id").select("hero_id", "name", "hops")


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its name and PageRank, most influential first."""
    ranks = pagerank(hero_graph_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")
    return attach_names(ranks, names(spark, data_dir), "hero_id").select("hero_id", "name", "score").orderBy(
        F.col("score").desc(), "hero_id"
    )


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many partners every hero has, and which share of the pairs of partners
    also appear together."""
    circles = clustering(hero_graph_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")
    return attach_names(circles, names(spark, data_dir), "hero_id").select("hero_id", "name", "partners", "triangles", "clustering")


def load_hero_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id "name"`` lines (space separated, name in double quotes with
    inner quotes doubled) into (hero_id, name), skipping lines without a
    name."""
    return read_quoted(spark, path, HERO_NAMES, sep=" ").where(F.col("name").isNotNull())


# ------------------------------------------------------ expected-result SQL

_EDGES = """
WITH RECURSIVE toks AS (
  SELECT line_id, list_filter(string_split(line, ' '), lambda t: t <> '') AS t FROM hero_graph),
edges AS (
  SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks)
"""

HERO_GRAPH_EDGES_SQL = _EDGES + "SELECT src, dst FROM edges"

HERO_GRAPH_DISTINCT_EDGES_SQL = _EDGES + "SELECT DISTINCT src, dst FROM edges"

MOST_POPULAR_HERO_SQL = _EDGES + """,
d AS (SELECT src AS hero_id, count(*) AS connections FROM edges GROUP BY src
      ORDER BY connections DESC, hero_id DESC LIMIT 1)
SELECT d.hero_id, n.name, d.connections FROM d LEFT JOIN hero_names n ON d.hero_id = n.hero_id
"""

TOP_DEGREE_HEROES_SQL = _EDGES + """,
ends AS (SELECT src AS v FROM edges UNION ALL SELECT dst AS v FROM edges),
d AS (SELECT v AS hero_id, count(*) AS degree FROM ends GROUP BY v),
r AS (SELECT d.hero_id, n.name, d.degree,
             CAST(row_number() OVER (ORDER BY d.degree DESC, d.hero_id) AS INTEGER) AS rank
      FROM d JOIN hero_names n ON d.hero_id = n.hero_id WHERE n.name IS NOT NULL)
SELECT rank, hero_id, name, degree FROM r WHERE rank <= 10 ORDER BY rank
"""

_DISTANCES = _EDGES + """,
de AS (SELECT DISTINCT src, dst FROM edges),
walk AS (
  SELECT 1::BIGINT AS vertex, 0 AS hops
  UNION
  SELECT de.dst, walk.hops + 1 FROM walk JOIN de ON de.src = walk.vertex WHERE walk.hops < 10),
dist AS (SELECT vertex, min(hops) AS hops FROM walk GROUP BY vertex)
"""

HERO_HOP_DISTANCES_SQL = _DISTANCES + """
SELECT n.hero_id, n.name, CAST(d.hops AS INTEGER) AS hops
FROM hero_names n LEFT JOIN dist d ON n.hero_id = d.vertex
"""

DEGREES_OF_SEPARATION_SQL = _DISTANCES + """,
h AS (SELECT hops FROM dist WHERE vertex = 41)
SELECT CAST(h.hops AS INTEGER) AS hops,
       (SELECT count(DISTINCT d.vertex) FROM dist d JOIN de ON de.src = d.vertex AND de.dst = 41
        WHERE d.hops = h.hops - 1) AS directions
FROM h
"""

HERO_NAMES_WITH_NAME_SQL = "SELECT hero_id, name FROM hero_names WHERE name IS NOT NULL"

HERO_CLUSTERING_SQL = _EDGES + """,
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
p AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
n AS (SELECT a AS id, count(*) AS partners FROM p GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM p x JOIN p y ON x.a = y.a AND x.b < y.b JOIN p z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id AS hero_id, h.name, coalesce(partners, 0) AS partners, coalesce(triangles, 0) AS triangles,
       CASE WHEN partners > 1 THEN coalesce(triangles, 0) / (partners * (partners - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN t USING (id) LEFT JOIN hero_names h ON h.hero_id = v.id
"""
