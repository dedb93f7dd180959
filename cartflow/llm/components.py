"""Connected components of links too many for one machine, and for links within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by ``a[i]``-``b[i]``, the smallest node of each one's component."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
        if (before == root).all():
            break
    return root


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Rounds alternate between hanging each node's larger neighbours and its smaller
    ones below the smallest, until every component is a star around its smallest
    node.  Each round starts from a written table.  Work per round is one
    aggregation and one join, so a node with any number of links is pre-aggregated
    or split, never gathered.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), job)
    before = None
    while True:
        # Larger neighbours (and the node itself) move to the smallest of all neighbours.
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).withColumn("m", F.least("node", "m"))
        large = (both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
                 .union(least.filter("m < node").select("node", "m")).distinct())
        # Smaller neighbours move to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(least, "high").filter("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .union(least.select("high", "m")).distinct())
        edges = stored(small, job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
