"""Connected components of very large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.sinks import cut_lineage


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``size`` positions reaches over the given links.

    Tasks use it to hand on a tree of links per group instead of all its pairs."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        reached = root.copy()
        np.minimum.at(reached, root[left], low)
        np.minimum.at(reached, root[right], low)
        reached = reached[reached]
        if np.array_equal(reached, root):
            return root
        root = reached


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component, which
    is the component's name.

    Links turn into stars round the smallest node by alternating two steps: each node
    hands its larger neighbours, then its smaller ones, to the smallest node it knows.
    The smallest neighbour comes from an aggregate and a join, never from a window, so a
    node with very many links does not meet in one task. Each round is checkpointed.
    Nulls and links of a node to itself are ignored; no links give no rows."""
    stars = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node > component and component is not null").distinct()
    )
    stars = cut_lineage(stars)
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if found[0] == 0 or found == state:
            return stars
        state = found
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
        larger = (
            both.join(lowest, "node").where("component > node")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .where("node > component").distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        stars = cut_lineage(
            smaller.unionByName(lowest.select("node", F.col("low").alias("component")))
            .where("node > component").distinct()
        )
