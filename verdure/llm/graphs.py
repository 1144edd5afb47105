"""Connected components of an edge table, by joins and group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.sources.scratch import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Rewire neighbours to the smallest node they can see.

    Large stars rewire each node's larger neighbours; small stars its smaller ones and
    the node itself. Both keep the components as they are.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        rewired = edges.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        rewired = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        rewired = rewired.unionByName(least.select("a", F.col("root").alias("b")))
    return rewired.where("a > b").distinct()


def components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges``; ``root`` is its component's smallest node.

    Alternates large and small stars until the edges stop changing, which takes a number
    of steps that grows with the logarithm of the largest component. Each step is
    checkpointed. Self-links are ignored; nodes without a link to another are absent.
    """
    a, b = F.col(first), F.col(second)
    edges = materialize(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        edges = materialize(_stars(_stars(edges, large=True), large=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
