"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _to_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` of ``links`` with the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of links ``a``, ``b``.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest neighbour it knows. The
    number of links never grows, and the number of rounds grows with the
    logarithm of the graph.
    """
    links = cut_lineage(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (both.join(_to_least(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _to_least(links)
        links = cut_lineage(
            links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
