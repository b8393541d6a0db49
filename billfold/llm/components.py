"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): for every node of ``links`` (a, b) the least node reachable from it.

    Alternates two steps until nothing changes: every node ties its greater
    neighbours, then its smaller ones, to the least of its neighbourhood. Each
    step keeps at most one link a node and neighbour, and a node's least neighbour is an aggregate,
    so a node with very many links is never gathered. The number of steps grows with the
    logarithm of the longest chain. Null ends are ignored; no links give no rows.
    """
    links = saved(_ordered(links.select("a", "b").dropna()))
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        greater = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        stars = _ordered(greater)
        # Now by the greater end: its smaller neighbours and itself to the least of them.
        least = stars.groupBy("b").agg(F.min("a").alias("m"))
        smaller = stars.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
        links = saved(_ordered(smaller.union(least.select(F.col("m").alias("a"), "b"))))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(links.select("a", "a").distinct().toDF("node", "root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first; links of a node to itself are dropped."""
    return (
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
