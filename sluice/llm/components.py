"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import tables


def _starred(edges: DataFrame) -> DataFrame:
    """One step of alternating stars: both link the neighbours of each node to the smallest of them.

    First every node passes its larger neighbours on to its smallest, then its smaller ones.  Minima are
    taken before the shuffle, so a node with very many links is no heavier than others; joins may be split.
    """
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    large = large.distinct()
    smallest = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.join(smallest, "node").where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return small.union(smallest.toDF("high", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every linked node: the root is the smallest node that it is linked to by any path.

    ``links`` has two columns of numbers.  Links with a null or from a node to itself count for nothing.
    Each step is written to the shared folder; the links never leave the cluster.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    state = None
    while True:
        edges = tables.stored(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root").union(edges.select("low", "low").distinct())
        state = now
        edges = _starred(edges)
