"""Connected components of an undirected graph, by alternating star operations.

Each round links every node's neighbours to the smallest node among them,
first the larger neighbours, then the smaller ones.  Components turn into
stars around their smallest node in a number of rounds that grows with the
logarithm of the graph's size, also for long chains.  Nodes with very many
neighbours are never gathered: a minimum per node is joined back to its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst", max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node with an edge to another; a component is named by its smallest node.

    Direction, repeated edges, loops and edges with a null end don't matter.
    Raises if the graph has not settled after ``max_rounds``.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars, before = cut_lineage(pairs.distinct()), None
    for _ in range(max_rounds):
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(stars.join(low, "u").select("u", F.col("m").alias("v"))).where("u != v").distinct()
        large = cut_lineage(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        stars = cut_lineage(small.where("u != v").distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
