"""Connected components of a large graph by alternating star steps.

Every step ties nodes to the smallest neighbour they know, so that each component ends as
a star around its smallest node.  A step is one aggregation and one join; no component is
ever gathered in one place, and each step's edges are kept in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.session import kept


def star_step(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the larger (or else the smaller) neighbours of each node to its smallest one."""
    if large:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    tied = edges.join(least, "high")
    if large:
        tied = tied.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        own = least.select("high", F.col("least").alias("low"))
        tied = tied.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(own)
    return tied.where("high > low").distinct()


def is_star(edges: DataFrame) -> bool:
    """True if no node has two smaller neighbours and no smallest node has a smaller one."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("upper"))
    ends = ends.unionByName(edges.select(F.col("low").alias("node"), F.lit(0).alias("upper")))
    tied = ends.groupBy("node").agg(F.sum("upper").alias("upper"), F.count("*").alias("n"))
    return tied.where("upper > 0 AND n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """Rows (high, low): each node but the smallest of its component, with that smallest node.

    `edges` has two columns of type long with the nodes of each edge, in any order.
    """
    a, b = edges.columns
    ordered = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    edges = kept(ordered.distinct(), "edges")
    while not is_star(edges):
        edges = kept(star_step(star_step(edges, True), False), "edges")
    return edges
