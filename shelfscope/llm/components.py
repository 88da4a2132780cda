"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .staging import stage


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has a parent itself."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    ends = ends.groupBy("u").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return ends.where("up > 1 OR up > 0 AND down > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``edges`` has two columns of one orderable type; loops, repeats and nulls are ignored.
    Returns ``(node, root)`` for each node but the roots. Alternating large-star and
    small-star steps turn each component into one star in about log(n) rounds, however
    long its chains are. Each round is a grouped minimum and a join, so a node with very
    many links is combined before the shuffle and split by adaptive execution after it.
    """
    a, b = edges.columns[:2]
    now = stage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    while not _settled(now):
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
        now = stage(small.where("u <> v").distinct(), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
