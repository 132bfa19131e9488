"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import materialize


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``edges`` (``a``, ``b``).

    Alternates two rewrites that keep components as they are: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. Edges turn into stars around each
    component's smallest node in few rounds, about the logarithm of the longest chain. Minima are
    aggregates with map-side folding and a hot node's edges join as splittable rows, so a component
    of any size is spread over tasks. Each round is written to the shared folder; the driver only
    sees whether the edges still change.
    """
    links = materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    for _ in range(max_rounds):
        # Larger neighbours go to the least of a node and its neighbours.
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, go to the least of them.
        large = materialize(large, "components")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(
            large.join(low, "a").select(F.explode(F.array(
                F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct(), "components")
        # Rounds end once the edges repeat; their count and a sum over their hashes tell.
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
