"""Connected components of a link table, and small groups of links inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import written


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 joined by links (a[i], b[i]): the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that a link touches.

    ``links`` has long columns ``a`` and ``b``. Each round hangs all neighbours of
    a node on the smallest of them, first the larger ones, then the smaller
    ones, until every component is a star. The number of rounds grows with the
    logarithm of the longest chain, and nothing but counts reaches the driver.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    stars = written(pairs, "links")
    while True:
        # A forest of stars: every u has one v, and no v is a u.
        flaws = stars.select("u").unionByName(stars.select(F.col("v").alias("u")).distinct()).groupBy("u").count().where("count > 1").limit(1)
        if not flaws.take(1):
            break
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = larger.unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = written(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
