"""Connected components of large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for the ends of all edges.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeated rows and loops
    do not matter, rows with a null are left out. Each round links every node's neighbours to the
    smallest of them, first the larger neighbours, then the smaller ones, until the graph consists
    of stars. Half rounds are written to the shared folder, which keeps plans short and survives
    lost executors.
    """
    spark = edges.sparkSession
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = materialize(_ordered(edges.select("a", "b")).distinct(), spark, "links")
    while not _only_stars(links):
        links = materialize(_larger_star(links), spark, "links")
        links = materialize(_smaller_star(links), spark, "links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = members.unionByName(roots).unionByName(loops)
    return found.groupBy("node").agg(F.min("component").alias("component"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge from its larger node ``a`` to its smaller node ``b``; loops and nulls go."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is either the smaller end of its links or has just one, to such an end."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def _larger_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return _ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()


def _smaller_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(moved).unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
