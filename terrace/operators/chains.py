"""Traverse parent pointers to any depth, starting from the latest node in each group."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.bounded import broadcast_if_small
from terrace.sources.scratch import materialize

MAX_NODES_PER_TASK = 20_000

_NODE_KEY = ["group", "node"]


def _traverse_in_tasks(nodes: DataFrame) -> DataFrame:
    def traverse_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("rank", "descending"), ("node", "descending")])
        ids = group["node"].to_pylist()
        parents = dict(zip(ids, group["parent"].to_pylist()))
        node, steps = ids[0], {}
        while node in parents and node not in steps:
            steps[node] = len(steps)
            node = parents[node]
        return group.select(["group", "node"]).append_column(
            "steps", pa.array(map(steps.get, ids), pa.int64())
        )

    schema = nodes.select(*_NODE_KEY, F.lit(None).cast("bigint").alias("steps")).schema
    return nodes.groupBy("group").applyInArrow(traverse_group, schema)


def _traverse_by_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Traverse chains with joins, doubling the visited depth and the jump length on each iteration."""
    latest_node = F.max(F.struct("rank", "node"))["node"].alias("node")
    visited = nodes.groupBy("group").agg(
        latest_node, F.lit(0).cast("bigint").alias("steps")
    )
    jumps = materialize(
        nodes.filter(F.col("parent").isNotNull()).select(
            *_NODE_KEY, F.col("parent").alias("target")
        )
    )
    jump_length = 1
    while True:
        ancestors = visited.join(jumps, _NODE_KEY).select(
            "group", "target", F.col("steps") + jump_length
        )
        visited = materialize(
            visited.union(ancestors)
            .groupBy(*_NODE_KEY)
            .agg(F.min("steps").alias("steps"))
        )
        jump_length *= 2
        if visited.filter(F.col("steps") == jump_length - 1).isEmpty():
            return nodes.select(*_NODE_KEY).join(visited, _NODE_KEY, "left")
        doubled_jumps = jumps.toDF(*_NODE_KEY, "via").join(
            jumps.toDF("group", "via", "target"), ["group", "via"]
        )
        jumps = materialize(doubled_jumps.select(*_NODE_KEY, "target"))


def compute_steps_from_latest(
    nodes: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Compute the ``steps`` to each node, given ``group``, ``node``, ``parent`` and ``rank`` columns.

    Traversal starts at each group's highest (rank, node) and stops at a parent that is null, outside
    the group or already visited. Unreached nodes get null. Groups are counted first: small ones are
    traversed in memory after one shuffle, while large ones take O(log n) joins for a chain of n nodes.
    """
    large_groups = materialize(
        nodes.groupBy("group")
        .count()
        .filter(F.col("count") > max_nodes_per_task)
        .select("group")
    )
    if large_groups.isEmpty():
        return _traverse_in_tasks(nodes)
    large_groups = broadcast_if_small(large_groups)
    small_group_steps = _traverse_in_tasks(
        nodes.join(large_groups, "group", "left_anti")
    )
    return small_group_steps.unionByName(
        _traverse_by_pointer_doubling(nodes.join(large_groups, "group", "left_semi"))
    )
