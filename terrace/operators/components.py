"""Connected components by iterative graph contraction.

Edges are sorted and split into bounded-size blocks, and each block is contracted to its local
components. Nodes shared between blocks link those components, forming a much smaller graph for the
next iteration. When neighbours have similar IDs, as grid cells do, each iteration shrinks a chain
by a factor of roughly the block size. No component has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.sources.scratch import materialize

BLOCK_EDGES = 500_000


def _contract_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Return one row per node and block, labelled with the smallest node reachable within that block."""

    def contract_block(block: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat([block["a"], block["b"]]), sort=True)
        a, b = np.split(codes, 2)
        root = np.arange(len(nodes))
        # Union-find: attach each edge's larger root to its smaller root, compress paths, and repeat.
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "component": nodes[root]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            pending = pd.concat([pending, batch])
            while len(pending) > block_size:
                yield contract_block(pending.iloc[:block_size])
                pending = pending.iloc[block_size:]
        if pending is not None:
            yield contract_block(pending)

    return edges.sort("a", "b").mapInPandas(
        contract_partition, edges.toDF("node", "component").schema
    )


def connected_components(edges: DataFrame, block_size: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the smallest node in its ``component``."""
    labels_by_level = []
    while True:
        block_labels = materialize(_contract_blocks(edges.select("a", "b"), block_size))
        label_ranges = block_labels.groupBy("node").agg(
            F.min("component").alias("a"), F.max("component").alias("greatest")
        )
        labels = materialize(label_ranges)
        labels_by_level.append(labels.select("node", F.col("a").alias("component")))
        conflicts = labels.where(F.col("a") != F.col("greatest"))
        if conflicts.isEmpty():
            break
        component_edges = block_labels.join(conflicts, "node").select(
            "a", F.col("component").alias("b")
        )
        edges = component_edges.where(F.col("a") != F.col("b")).distinct()

    # Propagate labels from the most contracted graph back to the original nodes.
    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        merged = level_labels.join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return labels
