"""The co-star graph: actors linked when they share a film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components, hops_from
from reelhouse.sources.catalogue import Tables


def _graph(t: Tables) -> tuple[DataFrame, DataFrame]:
    edges = t("film_actor", "actor_id", "film_id").where(F.col("actor_id").isNotNull() & F.col("film_id").isNotNull())
    vertices = t("actor", "actor_id").unionByName(edges.select("actor_id")).where(F.col("actor_id").isNotNull())
    return vertices.distinct(), edges.distinct()


def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-star graph: smallest actor id and size per component."""
    vertices, edges = _graph(Tables(spark, root))
    labels = connected_components(vertices, edges, "actor_id", "film_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        "actor_id", F.col("component").alias("component_id"), "size"
    )


def actor_separation_degrees(spark: SparkSession, root: str, source_actor: int = 1) -> DataFrame:
    """Fewest co-star links from ``source_actor`` to every reachable actor."""
    vertices, edges = _graph(Tables(spark, root))
    return hops_from(source_actor, vertices, edges, "actor_id", "film_id")


# Recursive DuckDB statements over the same graph, used as tests.
ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
v AS (SELECT actor_id FROM actor UNION SELECT actor_id FROM e),
adj AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM e a JOIN e b ON a.film_id = b.film_id),
reach(src, dst) AS (
  SELECT actor_id, actor_id FROM v
  UNION
  SELECT r.src, adj.dst FROM reach r JOIN adj ON adj.src = r.dst),
comp AS (SELECT src AS actor_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT actor_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp
"""

ACTOR_SEPARATION_DEGREES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
v AS (SELECT actor_id FROM actor UNION SELECT actor_id FROM e),
adj AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM e a JOIN e b ON a.film_id = b.film_id),
bfs(actor_id, degree) AS (
  SELECT actor_id, 0 FROM v WHERE actor_id = 1
  UNION
  SELECT adj.dst, b.degree + 1 FROM bfs b JOIN adj ON adj.src = b.actor_id WHERE b.degree < 50)
SELECT actor_id, CAST(min(degree) AS INTEGER) AS degree FROM bfs GROUP BY actor_id
"""
