"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``edges(a, b)``.

    Each pass links the larger neighbours of a node to its smallest neighbour, then a node and its
    smaller neighbours to the smallest of them, until every node hangs on its component's smallest.
    Only minima are combined per node, so a node with very many edges never gathers them in a task,
    and the join that hands the minimum back can be split by adaptive execution.
    Self-edges and repeated edges change nothing; nodes without an edge to another are not returned.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    stars, before = staged(stars, "edges"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = state
        both = stars.union(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        stars = staged(small.select("e.*").where("hi <> lo").distinct(), "edges")
