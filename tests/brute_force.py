"""Brute-force reference implementations of the iterative operators."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def near_clusters(rows, max_distance):
    """Map each distinct clustered ``(group, x, y)`` to its occurrence count, cluster size and smallest cluster member."""
    row_counts = Counter(rows)
    edges = [
        (a, b)
        for a, b in combinations(row_counts, 2)
        if a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= max_distance
    ]
    roots = find_connected_components(edges)
    cluster_sizes = Counter(roots.values())
    return {
        row: (row_counts[row], cluster_sizes[root], root) for row, root in roots.items()
    }


def compute_clipped_stats(values, num_sigmas=3):
    """Sigma-clip ``values`` and return the retained count, outlier count, clipping iterations, mean and stddev."""
    retained, iterations = [Fraction(repr(value)) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [
            value
            for value in retained
            if (value - mean) ** 2 <= num_sigmas**2 * variance
        ]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                float(mean),
                float(variance) ** 0.5,
            )
        retained, iterations = inliers, iterations + 1


def cheapest_chains(edge_costs):
    """Run Floyd-Warshall on ``{(origin, destination): cost}`` and return the minimum cost and its hops per reachable pair."""
    nodes = sorted({node for edge in edge_costs for node in edge})
    scale = len(nodes) + 1
    dist = np.full((len(nodes), len(nodes)), np.inf)
    for (origin, destination), cost in edge_costs.items():
        dist[nodes.index(origin), nodes.index(destination)] = cost * scale + 1
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    return {
        (nodes[a], nodes[b]): divmod(int(dist[a, b]), scale)
        for a, b in np.argwhere(np.isfinite(dist))
        if a != b
    }
