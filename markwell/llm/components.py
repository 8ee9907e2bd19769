"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwell.session import work_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the links ``a``-``b``.

    Nodes that are the smallest of their component, or that have no link, get no row.
    Each step hangs every node's neighbours on its smallest neighbour, which keeps the
    number of links at most what it was and needs about log(n) steps.  Links are never
    collected, and a node with very many links is an ordinary skewed join key.
    """
    work_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (both.join(_lowest(both), "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct())
        low = _lowest(large)
        small = (large.join(low, "node").where("other <> low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        edges = small.unionByName(low.withColumnRenamed("low", "other")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.withColumnRenamed("other", "component")
        seen = now
