"""Connected components of a graph given by its links, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangekit.session import saved


def _signed(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Every round hangs the neighbours of a node on the smallest among them, first the larger ones, then the smaller.
    It ends when nothing changes. Links of a node to itself and repeated links don't matter.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(saved)
    before, now = None, _signed(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        edges = edges.transform(saved)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        edges = edges.transform(saved)
        before, now = now, _signed(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
