"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around that node."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (near.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.unionByName(least.select("a", F.col("m").alias("b")))
            .where("a > b").distinct())


def _is_done(edges: DataFrame) -> bool:
    """Whether every node has a single edge down, to a node that has none."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))))
    nodes = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down + up > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from every node of ``edges`` (``a, b``).

    Alternates between two star operations until every component is one star around its
    smallest node; the number of rounds grows with the logarithm of the graph's diameter.
    The smallest neighbour is a plain aggregate, so a node with very many edges is reduced
    before the shuffle, and Spark can split the join that hands it back. Loops, repeated
    edges and nulls add nothing. Only nodes with an edge to another node appear.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                                (F.col("a") != F.col("b")).alias("differ"))
                   .where("differ").select("a", "b").distinct(), "edges")
    while not _is_done(edges):
        edges = stored(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
