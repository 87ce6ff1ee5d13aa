"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import materialize


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node for each of the nodes 0..n-1, given links ``a[i] - b[i]`` that fit in memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then itself and its smaller neighbours, on the smallest node
    it knows.  This halves the distances to a component's smallest node, so a
    few rounds suffice.  Hot nodes only meet partial aggregates and joins that
    Spark can split.  Each round is written out, which bounds the lineage.
    Links of a node to itself and repeated links do no harm.
    """
    current = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .where("u != v").distinct(), "links")
    state = lambda: current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = state()
    while before[0]:
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select("u", F.col("m").alias("v")).union(small.where("v != m").select("v", "m")).distinct()
        current = materialize(small, "links")
        # stars around their smallest nodes come out as they went in
        before, after = state(), before
        if before == after:
            break
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(members.select("component", "component").distinct())
