"""Connected components of a link table, as repeated joins; no graph is held in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 with links a[i]-b[i]: the smallest item that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Every round hangs each node's larger neighbours below the smallest node near it, first over
    all neighbours, then over the smaller ones, until only stars are left: a number of rounds
    that grows with the logarithm of a chain's length. Each half round is written to the shared
    checkpoint folder. The smallest neighbours are stored before they are joined, so that Spark
    can split a node with very many links. Empty links give an empty table.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = cut_lineage(pairs.where("u > v").distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        low = cut_lineage(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest")
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = cut_lineage(large.where("u > v").distinct(), "links")
        low = cut_lineage(large.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = cut_lineage(small.union(low.select("u", "low")).where("u > v").distinct(), "links")
