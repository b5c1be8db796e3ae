"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_metrics.llm.tables import freeze


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves; a root is its component's smallest node.

    Edges are rewired to ever smaller neighbours until each component is a star,
    which takes a number of steps that grows with the logarithm of its size. Each
    step is written out, so a lost executor costs one step only.
    """
    total = lambda df: df.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    upper = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = freeze(upper, job)
    before, state = None, total(now)
    while state != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        # Larger neighbours move to a node's smallest neighbour, then smaller ones do.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = freeze(small.select("e.*").where("a <> b").distinct(), job)
        before, state = state, total(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
