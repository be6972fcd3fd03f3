"""Traversals of a bipartite membership graph (members linked through groups).

Two actors are co-stars when they share a film.  Rather than materialising
actor pairs -- quadratic in a film's cast -- these operators walk the
bipartite actor-film graph: one hop member -> group -> member equals one
co-star link, and a film with a huge cast or an actor in many films only
ever meets partial aggregates.  Lineage is cut every round in the shared
checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import linked_components
from reelhouse.session import ensure_checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame, member: str, group: str) -> DataFrame:
    """Label each vertex with the smallest vertex id in its connected component.

    Each group links its members to its smallest one, so links number as the
    edges do, and long chains fold in a logarithmic number of rounds.

    ``vertices`` has one column ``member``; ``edges`` are distinct
    (member, group) pairs.  Returns (member, component).
    """
    lowest = edges.groupBy(group).agg(F.min(member).alias("low"))
    links = edges.join(lowest, group).select(F.col(member).alias("a"), F.col("low").alias("b"))
    found = linked_components(links)
    return vertices.select(member).distinct().join(found.withColumnRenamed("node", member), member, "left").select(
        member, F.coalesce("component", member).alias("component")
    )


def hops_from(source, vertices: DataFrame, edges: DataFrame, member: str, group: str) -> DataFrame:
    """Fewest member -> group -> member hops from ``source`` to every reachable member.

    Returns (member, degree); the source has degree 0.  Empty when the
    source is not a vertex.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(member).alias("v"), F.col(group).alias("g")).distinct().checkpoint()
    reached = (
        vertices.select(F.col(member).alias("v")).where(F.col("v") == F.lit(source)).distinct()
        .withColumn("degree", F.lit(0)).checkpoint()
    )
    frontier = reached
    seen_groups = spark.createDataFrame([], "g " + links.schema["g"].dataType.simpleString())
    degree = 0
    while True:
        degree += 1
        groups = (
            links.join(frontier.select("v"), "v", "left_semi").select("g").distinct()
            .join(seen_groups, "g", "left_anti").checkpoint()
        )
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        nxt = (
            links.join(groups, "g", "left_semi").select("v").distinct()
            .join(reached.select("v"), "v", "left_anti")
            .withColumn("degree", F.lit(degree))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached.select(F.col("v").alias(member), F.col("degree").cast("int").alias("degree"))
