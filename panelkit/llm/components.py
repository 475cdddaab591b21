"""Connected components of an undirected graph held as a table of links.

Alternates two rewrites until the links no longer change: every node hands the
smallest node it knows first to its larger neighbours, then to its smaller
ones.  The number of passes grows with the logarithm of a component's length.
Minima are aggregated before they are joined back, so a node with very many
links never gathers them in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a[i] - b[i]``, one for each node but the smallest of a component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            break
        x, y = x[apart], y[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    held = root != np.arange(len(nodes))
    return nodes[held], nodes[root[held]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: integers): the smallest node it reaches.

    Links from a node to itself and links with a NULL end are ignored; an empty
    table gives an empty result.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(),
        "links",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select("node", F.col("to").alias("component")).union(
                links.select("to", "to").distinct()
            )
        mark = now
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select(F.col("node").alias("_n"), F.least("node", "least").alias("least"))
        outward = (
            both.join(least, both["node"] == least["_n"])
            .where("to > node AND to <> least")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        least = outward.groupBy("node").agg(F.min("to").alias("least"))
        inward = (
            outward.join(least.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"))
            .where("to <> least")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
        )
        links = stored(inward.union(least.select("node", "least")).distinct(), "links")
