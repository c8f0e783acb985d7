"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.sources.scratch import materialize

MAX_BROADCAST_EDGES = 250_000

_EDGE_KEY = ["origin", "destination"]


def _dijkstra_per_origin(legs: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm from every origin, distributing the origins across executors."""
    adjacency = defaultdict(list)
    for origin, destination, cost in zip(*legs.toArrow().to_pydict().values()):
        adjacency[origin].append((destination, cost))
    sc = legs.sparkSession.sparkContext
    broadcast_adjacency = sc.broadcast(dict(adjacency))

    def find_paths_from(origin: int) -> pa.RecordBatch:
        distances = {origin: (0, 0)}
        queue = [(0, 0, origin)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if (cost, hops) > distances[node]:
                continue
            for destination, edge_cost in broadcast_adjacency.value.get(node, ()):
                candidate = (cost + edge_cost, hops + 1)
                if destination not in distances or candidate < distances[destination]:
                    distances[destination] = candidate
                    heapq.heappush(queue, (*candidate, destination))
        del distances[origin]
        columns = [
            [origin] * len(distances),
            list(distances),
            *zip(*distances.values()),
        ]
        return pa.record_batch(columns, names=["origin", "destination", "cost", "hops"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(find_paths_from, batch["origin"].to_pylist())

    # Repartition before distinct(), or AQE would coalesce the small set of origins into a single task.
    origins = (
        legs.select("origin").repartition(sc.defaultParallelism, "origin").distinct()
    )
    return origins.mapInArrow(
        search_partition, "origin bigint, destination bigint, cost bigint, hops bigint"
    )


def _relax_by_joins(legs: DataFrame) -> DataFrame:
    """Extend newly improved paths by one edge per iteration, until no path improves."""
    best_paths = frontier = legs.withColumn("hops", F.lit(1).cast("bigint"))
    outgoing_edges = legs.toDF("destination", "next", "leg_cost")
    while not frontier.isEmpty():
        extended_paths = (
            frontier.join(outgoing_edges, "destination")
            .filter(F.col("origin") != F.col("next"))
            .select(
                "origin",
                "next",
                F.col("cost") + F.col("leg_cost"),
                F.col("hops") + 1,
                F.lit(True),
            )
        )
        candidates = best_paths.select(
            *_EDGE_KEY, "cost", "hops", F.lit(False).alias("new")
        ).union(extended_paths)
        best_per_pair = candidates.groupBy(*_EDGE_KEY).agg(
            F.min(F.struct("cost", "hops", "new")).alias("chain")
        )
        best_paths = materialize(best_per_pair.select(*_EDGE_KEY, "chain.*"))
        frontier = best_paths.filter("new")
    return best_paths.drop("new")


def find_shortest_paths(
    legs: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Find shortest paths over edges with integer ``origin``, ``destination`` and non-negative ``cost``.

    ``legs`` may have at most one edge per ordered pair of distinct nodes. Returns each connected pair's
    minimum ``cost``, the fewest ``hops`` at that cost, and the ``direct_cost`` of its direct edge, if any.
    Edges are counted first: small graphs are broadcast, and larger ones are solved with iterative joins.
    """
    legs = materialize(
        legs.select(*(F.col(name).cast("bigint") for name in (*_EDGE_KEY, "cost")))
    )
    solve = (
        _dijkstra_per_origin if legs.count() <= max_broadcast_edges else _relax_by_joins
    )
    return solve(legs).join(
        legs.withColumnRenamed("cost", "direct_cost"), _EDGE_KEY, "left"
    )
