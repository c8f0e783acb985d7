"""Duplicate trip reports: conflicting records, and duplicates missed by deduplication on month and trip key."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.clock import MICROS_PER_SECOND, epoch_micros
from terrace.operators.joins import (
    join_null_safe,
    split_by_keys,
    order_timestamps_first,
)
from terrace.operators.proximity import find_proximity_clusters
from terrace.sources.scratch import materialize
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    ROUTE_KEY,
    TRIP_KEY,
    TRIP_VALUE_COLS,
    filter_valid_trips,
)


def conflicting_copies(bronze: DataFrame) -> DataFrame:
    """Return valid trips with conflicting duplicates, and the range of ``total_amount`` across those duplicates."""
    key = MONTHLY_TRIP_KEY
    trips = filter_valid_trips(bronze)
    row_count = F.count("*")
    # Find the few conflicting keys in one pass, so that only their rows need distinct counts.
    conflict_conditions = (
        (F.min(name) != F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in TRIP_VALUE_COLS
    )
    amount_bounds = F.min("total_amount").alias("min_total"), F.max(
        "total_amount"
    ).alias("max_total")
    key_stats = trips.groupBy(*key).agg(
        row_count.alias("copies"),
        *amount_bounds,
        reduce(or_, conflict_conditions).alias("disputed"),
    )
    conflicts = materialize(key_stats.filter("disputed"))

    conflicting_rows = split_by_keys(trips, conflicts, key, conflicts.count()).touched
    versions_by_load = materialize(
        conflicting_rows.select(
            *key, F.struct(*TRIP_VALUE_COLS).alias("version"), "_run_id"
        ).distinct()
    )
    version_counts = versions_by_load.groupBy(*key).agg(
        F.count_distinct("version").alias("versions")
    )
    load_counts = versions_by_load.groupBy(*key).agg(
        F.count_distinct("_run_id").alias("loads")
    )
    conflict_stats = join_null_safe(
        join_null_safe(conflicts, version_counts, key), load_counts, key
    )
    return conflict_stats.select(
        *key, "copies", "versions", "loads", "min_total", "max_total"
    )


def repeats_across_months(silver: DataFrame) -> DataFrame:
    """Return silver rows that duplicate a trip from an earlier month, with its first month and first total."""
    # Silver is deduplicated within each month, so a window partition has at most one row per month.
    trip_window = Window.partitionBy(*order_timestamps_first(silver, TRIP_KEY)).orderBy(
        MONTH_COL
    )
    return silver.select(
        *MONTHLY_TRIP_KEY,
        "total_amount",
        F.first(MONTH_COL).over(trip_window).alias("first_month"),
        F.first("total_amount").over(trip_window).alias("first_total"),
    ).filter(F.col(MONTH_COL) != F.col("first_month"))


def resent_trips(trips: DataFrame, seconds: float = 5) -> DataFrame:
    """Cluster near-duplicate trips: same vendor and route, with pickup and dropoff times each within ``seconds``.

    Matching is transitive. Returns each clustered trip key with its row count, the cluster size and
    the timestamps of the cluster's earliest key. Exact duplicates alone do not form a cluster.
    """
    clusters = find_proximity_clusters(
        trips.select(*TRIP_KEY),
        by=("vendor_id", *ROUTE_KEY),
        x=epoch_micros("pickup_ts"),
        y=epoch_micros("dropoff_ts"),
        reach=round(seconds * MICROS_PER_SECOND),
    )
    first_timestamps = (
        F.col("first")[name].alias(f"first_{name}")
        for name in ("pickup_ts", "dropoff_ts")
    )
    return clusters.select(*TRIP_KEY, "row_count", "cluster_size", *first_timestamps)
