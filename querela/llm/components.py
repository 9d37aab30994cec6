"""Connected components: of links inside one task, and of a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.session import stored


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; ``parent`` maps each position to the smallest of its group."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node but the smallest.

    ``links`` has two columns of one orderable type.  Each round points every node's larger neighbours,
    then its smaller ones, at the smallest neighbour, until only stars are left; the number of rounds
    grows with the logarithm of the longest chain.  Minima are pre-aggregated and joined back, so a
    node with very many links is split by adaptive execution instead of meeting in one task.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node <> near").distinct()
    links, seen = stored(links, "links"), None
    while True:
        both = links.union(links.select("near", "node"))
        lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        large = stored(large.distinct(), "links")
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(lowest, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = stored(small.union(lowest).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select("node", F.col("near").alias("component"))
        seen = now
