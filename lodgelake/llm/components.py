"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.session import shared_folder


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """`node` and `component`, the smallest node that its links reach, for every node of an edge.

    Nodes are longs without NULLs; loops and repeated edges are harmless. Each
    step links nodes to the smallest neighbour they know, until nothing changes.
    """
    shared_folder(edges.sparkSession)
    links = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        links = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(joined.select("a", F.col("m").alias("b"))).where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
