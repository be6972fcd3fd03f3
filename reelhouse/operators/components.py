"""Connected components of a graph given as a table of links.

Alternating stars: each node's larger neighbours are linked to its smallest
neighbour, then each node and its smaller neighbours to the smallest of
them.  Every step keeps what is connected and brings the links closer to
one star per component, so long chains fold in about the logarithm of
their length rather than link by link.  A node with many links meets only
partial minima and joins that Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import Scratch


def _stars(links: DataFrame) -> DataFrame:
    """One round: links (child, parent) with parent < child, closer to stars."""
    both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    lowest = both.groupBy("child").agg(F.least(F.min("parent"), F.col("child")).alias("low"))
    large = both.join(lowest, "child").where("parent > child").select(F.col("parent").alias("child"), F.col("low").alias("parent")).distinct()
    least = large.groupBy("child").agg(F.min("parent").alias("low"))
    small = large.join(least, "child").where("parent > low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    return small.unionByName(least.select("child", F.col("low").alias("parent"))).distinct()


def _is_stars(links: DataFrame) -> bool:
    """Whether each child has one parent and no parent is a child."""
    roles = links.select(F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.lit(2).alias("role")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("role")),
    )).alias("r")).select("r.*")
    mixed = roles.groupBy("node").agg(F.sum("role").alias("children"), F.min("role").alias("least"))
    return mixed.where("children > 2 or (children = 2 and least = 0)").limit(1).count() == 0


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` are pairs in any order; nulls, repeats and links of a node to
    itself say nothing and are skipped.  Returns (node, component) for each
    node with a link to another; a component's smallest node is included.
    """
    scratch = Scratch(links.sparkSession, "components")
    edges = scratch.save(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct()
    )
    while not _is_stars(edges):
        edges = scratch.save(_stars(edges))
        scratch.drop(keep=1)
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
