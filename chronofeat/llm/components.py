"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import stored


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0 .. n - 1 of a small graph."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        if (label[left] == low).all() and (label[right] == low).all():
            return label
        # Hook both ends and their present labels, then shorten all paths.
        for ends in (left, right):
            np.minimum.at(label, label[ends], low)
            np.minimum.at(label, ends, low)
        while (label[label] != label).any():
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected links (a, b).

    ``component`` is the smallest node reachable. Alternates between linking
    every larger neighbour of a node, and every smaller one, to the smallest
    node around it, until only stars are left. The links shrink as this goes
    on, and each round is written to shared storage. Nodes without a link to
    another node are not returned.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links"
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(lowest, "node")
        links = stored(
            smaller.where("near <> low")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .unionByName(lowest.select("node", F.col("low").alias("near")))
            .distinct(),
            "links",
        )
        row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    stars = links.select("node", F.col("near").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(centres)
