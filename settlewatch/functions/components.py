"""Connected components of a graph that is kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.session import shared_dir


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """node, component (the smallest node that can be reached) of every node of ``edges`` (a, b) with another neighbour.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one is. Each
    step is an aggregation and a join, so no node's links meet in one task, and
    the number of links never grows. Null ends and links of a node to itself
    are ignored.
    """
    shared_dir(edges.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = edges.filter("a <> b").select(larger, smaller).distinct().checkpoint()
    known = _fingerprint(now)
    for _ in range(max_rounds):
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = downward.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        if known == (known := _fingerprint(now)):
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first()
    return tuple(row)
