"""Test clustering, ancestry, shortest paths and clipping against brute force, above and below their size thresholds."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from terrace.operators.clipping import clip_outliers
from terrace.operators.components import connected_components
from terrace.operators.kmeans import refine_clusters
from terrace.operators.paths import find_shortest_paths
from terrace.operators.proximity import find_proximity_clusters
from terrace.operators.quantiles import (
    build_equi_depth_histogram,
    exact_quantiles,
    quantiles_from_counts,
    running_totals,
)
from terrace.reports.snapshots import current_ancestry
from tests import brute_force
from tests.builders import make_df, collect_sorted_rows


@pytest.mark.parametrize("block_edges", [12, 1000])
def test_connected_components_match_brute_force(spark, block_edges):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(500, n) for n in range(470, 530)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), block_edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        brute_force.find_connected_components(edges).items()
    )


@pytest.mark.parametrize(
    ("extent", "reach", "block_edges"),
    [(30, 5, 40), (90, 5, 1000), (400, 5, 1000), (900, 50, 1000)],
)
def test_proximity_clusters_match_brute_force(spark, extent, reach, block_edges):
    rng = random.Random(extent)
    rows = [
        (
            rng.choice([None, 1]),
            rng.randint(-extent, extent),
            rng.randint(-extent, extent),
        )
        for _ in range(1200)
    ]
    points_df = make_df(spark, [*rows, (1, None, 0)], "g int, x bigint, y bigint")
    clusters = find_proximity_clusters(
        points_df, ["g"], F.col("x"), F.col("y"), reach, block_edges=block_edges
    ).collect()
    expected = brute_force.near_clusters(rows, reach)
    assert len(clusters) == len(expected)
    assert {
        row[:3]: (row.row_count, row.cluster_size, tuple(row.first)) for row in clusters
    } == expected


def test_proximity_clustering_scales_to_many_near_duplicates(spark):
    points_df = spark.range(100_000).selectExpr(
        "0 AS g", "id AS x", "id * 7919 % 100000 AS y"
    )
    clusters_df = find_proximity_clusters(
        points_df, ["g"], F.col("x"), F.col("y"), reach=60_000
    )
    assert collect_sorted_rows(clusters_df.groupBy("cluster_size").count()) == [
        (100_000, 100_000)
    ]


@pytest.mark.parametrize("max_nodes_per_task", [3, 1000])
def test_ancestry_handles_branches_cycles_and_cross_table_parents(
    spark, max_nodes_per_task
):
    start = datetime(2024, 1, 1)
    snapshots = [(n, n - 1, "line", start + timedelta(n)) for n in range(1, 34)] + [
        (40, 10, "line", start)
    ]
    snapshots += [(100 + n, 100 + (n + 1) % 5, "cycle", start) for n in range(5)]
    snapshots += [(200, 33, "stray", start), (199, None, "stray", start)]
    schema = "snapshot_id bigint, parent_id bigint, table_name string, committed_at timestamp_ntz"
    ancestry_df = current_ancestry(
        make_df(spark, snapshots, schema), max_nodes_per_task
    )
    expected = {n: 33 - n for n in range(1, 34)} | {
        100 + n: (n + 1) % 5 for n in range(5)
    }
    expected |= {40: None, 199: None, 200: 0}
    assert collect_sorted_rows(ancestry_df, "snapshot_id", "steps_from_head") == sorted(
        expected.items()
    )


@pytest.mark.parametrize("max_broadcast_legs", [0, 1000])
def test_shortest_paths_match_brute_force(spark, max_broadcast_legs):
    rng = random.Random(3)
    edge_costs = {
        tuple(rng.sample(range(-3, 20), 2)): rng.randint(1, 4) for _ in range(60)
    } | {(2**40, 99): 1}
    schema = "origin bigint, destination bigint, cost bigint"
    edges_df = make_df(
        spark, [(*pair, cost) for pair, cost in edge_costs.items()], schema
    )
    expected = [
        (*pair, *cost_and_hops, edge_costs.get(pair))
        for pair, cost_and_hops in brute_force.cheapest_chains(edge_costs).items()
    ]
    assert collect_sorted_rows(
        find_shortest_paths(edges_df, max_broadcast_legs)
    ) == sorted(expected)


@pytest.mark.parametrize("max_values_per_task", [1, 145, 1000])
def test_sigma_clipping_matches_brute_force(spark, max_values_per_task):
    rng = random.Random(4)
    groups = {
        None: [round(rng.lognormvariate(3, 0.7), 2) for _ in range(150)]
        + [1e300, -1e9],
        "single": [0.1],
        "zeros": [0.0, -0.0],
        "edge at zero": [-0.3] * 16 + [0.0, -0.6],
        "exactly three deviations away": [10.2] * 16 + [10.1, 10.3],
        "just beyond": [0.1] * 10 + [0.1 + 1e-16],
    }
    values_df = make_df(
        spark,
        [(name, x) for name, group in groups.items() for x in group],
        "group string, value double",
    )
    result = {
        row[0]: row[1:]
        for row in clip_outliers(values_df, 3, max_values_per_task).collect()
    }
    assert result == {
        name: pytest.approx(brute_force.compute_clipped_stats(group), rel=1e-14)
        for name, group in groups.items()
    }


@pytest.mark.parametrize(
    ("places", "clusters"),
    [([0.1] * 7, 1), ([0.1, 0.1, 0.3], 2), ([0.0, 0.1, 5.0, 5.1, 9.0, 20.0], 4)],
)
def test_kmeans_fills_empty_clusters_up_to_distinct_point_count(
    spark, places, clusters
):
    points_df = make_df(
        spark,
        [(n, [x], 0) for n, x in enumerate(places)],
        "id bigint, vector array<double>, cluster int",
    )
    result = refine_clusters(points_df, clusters=4, dimensions=1).collect()
    assert len({row.cluster for row in result}) == clusters
    assert max(row.squared_distance for row in result) < 0.01


def test_quantiles_are_observed_values_and_skip_nulls(spark):
    rows = (
        [("full", x) for x in range(1, 21)]
        + [("gaps", x) for x in (None, None, 15, 21)]
        + [(None, None)]
    )
    result_df = exact_quantiles(
        make_df(spark, rows, "g string, x int"),
        ["g"],
        F.col("x"),
        {"median": 0.5, "top": 0.95},
    )
    assert collect_sorted_rows(result_df) == [
        (None, 1, None, None),
        ("full", 20, 10, 19),
        ("gaps", 4, 15, 21),
    ]


def test_merged_histograms_preserve_rank_error_bound_on_skewed_data(spark):
    rng, num_bins = random.Random(5), 10
    rows = [
        (n % 3, 40 if rng.random() < 0.4 else rng.randrange(100)) for n in range(1000)
    ]
    counts_df = (
        make_df(spark, [*rows, (0, None)], "g int, value int")
        .groupBy("g", "value")
        .count()
    )
    histograms_df = build_equi_depth_histogram(counts_df, ["g"], num_bins).withColumn(
        "g", F.lit(0)
    )
    probabilities = {f"p{percent}": percent / 100 for percent in range(5, 95, 5)}
    [(_, count, *quantiles)] = quantiles_from_counts(
        histograms_df, ["g"], probabilities
    ).collect()

    sorted_values = sorted(value for _, value in rows)
    assert count == len(rows) and histograms_df.count() <= 3 * num_bins
    for probability, value in zip(probabilities.values(), quantiles):
        index = round(probability * count) - 1
        assert sorted_values[index] <= value <= sorted_values[index + count // num_bins]


def test_running_totals_follow_sort_order_including_infinity_and_nan(spark):
    values = [
        -math.inf,
        -1e300,
        -2.0,
        -1e-9,
        0.0,
        1e-9,
        1000.0,
        1000.01,
        1e300,
        math.inf,
        math.nan,
    ]
    df = make_df(
        spark, [(0, x, n) for n, x in enumerate(values, 1)], "g int, x double, n bigint"
    )
    weights = range(1, len(values) + 1)
    expected = [
        (n, running_total, sum(weights))
        for n, running_total in zip(weights, accumulate(weights))
    ]
    assert (
        collect_sorted_rows(
            running_totals(df, ["g"], "x", ["n"]), "n", "n_through", "n_all"
        )
        == expected
    )
