"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portrecon.llm.common import stored


def components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (columns a and b).

    Each round hangs the larger neighbours of every node on its smallest one,
    and then its smaller ones too, until only stars are left: a number of
    rounds that grows with the logarithm of the longest chain. A node with very
    many links is never gathered in one place, since only minimums and joins
    are taken. Links with a null end, and of a node to itself, count for nothing.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("a is not null and b is not null and u <> v").distinct(), job)
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "v")).distinct(), job)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, which hangs on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below")).unionAll(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("below")))
    uses = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return uses.filter("below > 1 or (below = 1 and least = 0)").isEmpty()
