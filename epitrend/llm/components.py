"""Connected components, within a task and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.llm.staging import staged


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of the linked positions ``a`` and ``b``, in place.

    ``label`` holds the smallest position of each one's group, before and after.
    """
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``edges``.

    ``edges`` has two long columns ``a`` and ``b``; nodes without an edge to
    another do not appear.  Every round links each node's larger neighbours,
    then its smaller ones, to the smallest, until each component is a star;
    that takes a logarithmic number of rounds.
    """
    apart = edges.where(F.col("a") != F.col("b"))
    links = staged(apart.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    while True:
        # Done when each larger node has one link and no node is larger in one link and smaller in another.
        ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("lo", F.lit(0), F.lit(1))
        )
        seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if seen.where((F.col("up") > 1) | (F.col("up") == 1) & (F.col("down") == 1)).isEmpty():
            break
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        # Written out, so that Spark can split a node with very many links in the join.
        least = staged(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = staged(large, "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = staged(small.union(least.select("hi", "m")).distinct(), "links")
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
