"""Connected components of a graph held in a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node of ``links`` (columns a, b): columns node, component.

    Links are redirected towards the smallest neighbour, from both ends in turn,
    until every node points at its component's smallest node; the number of
    rounds grows with the logarithm of the longest path.  Minima are
    aggregated before they are joined back, so a node with very many links
    is no special case.  Each round is checkpointed in the shared folder.  Nodes without links do not occur.
    """
    work_root(links.sparkSession)
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node <> to").distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours move to the smallest node next to them ...
        both = down.unionByName(down.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        moved = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        # ... then each node and its smaller neighbours move to the smallest of these.
        least = moved.groupBy("node").agg(F.min("to").alias("least"))
        rest = moved.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        down = least.withColumnRenamed("least", "to").unionByName(rest).distinct().checkpoint()
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or state[0] == 0:
            roots = down.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return down.withColumnRenamed("to", "component").unionByName(roots)
        before = state


def smallest_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes held in memory, the smallest index that the links a-b lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != (up := label[label])).any():
            label = up
        if (label[a] == label[b]).all():
            return label
