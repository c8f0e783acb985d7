"""Reconcile deliveries, loads, tiers and marts with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.months import month_number, month_number_of
from terrace.operators.bounded import broadcast_if_small
from terrace.operators.joins import join_null_safe, order_timestamps_first
from terrace.operators.reconcile import compare_rows_by_key, filter_to_shared_partitions
from terrace.sources.scratch import materialize
from terrace.trips import (
    LOAD_KEY,
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    SOURCE_MONTH_COL,
    TRIP_VALUE_COLS,
    ZONE_MONTH_KEY,
    rename_source_columns,
    filter_valid_trips,
)


def redelivery_changes(feed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the trips that loading ``feed`` would add, remove or change in months already in bronze."""
    incoming = rename_source_columns(feed).withColumnRenamed(
        SOURCE_MONTH_COL, MONTH_COL
    )
    value_cols = [name for name in incoming.columns if name not in MONTHLY_TRIP_KEY]
    comparison = compare_rows_by_key(
        *filter_to_shared_partitions(bronze, incoming, MONTH_COL),
        MONTHLY_TRIP_KEY,
        value_cols,
    )
    stored_rows = F.col("left_rows")
    delivered_rows = F.col("right_rows")
    change_type = (
        F.when(stored_rows == 0, "added")
        .when(delivered_rows == 0, "removed")
        .otherwise("changed")
    )
    return comparison.filter(~F.col("identical")).select(
        *MONTHLY_TRIP_KEY,
        change_type.alias("difference"),
        stored_rows.alias("stored_rows"),
        delivered_rows.alias("delivered_rows"),
    )


def tier_agreement(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare valid bronze with silver per shared month, counting trips that match, differ or are in only one tier."""
    bronze, silver = filter_to_shared_partitions(bronze, silver, MONTH_COL)
    comparison = compare_rows_by_key(
        filter_valid_trips(bronze), silver, MONTHLY_TRIP_KEY, TRIP_VALUE_COLS
    )
    in_bronze = F.col("left_rows") > 0
    in_silver = F.col("right_rows") > 0
    return comparison.groupBy(MONTH_COL).agg(
        F.count_if("overlapping").alias("matching"),
        F.count_if(in_bronze & in_silver & ~F.col("overlapping")).alias("differing"),
        F.count_if(~in_silver).alias("only_bronze"),
        F.count_if(~in_bronze).alias("only_silver"),
    )


def compare_trip_counts(revenue: DataFrame, durations: DataFrame) -> DataFrame:
    """Compare ``trip_count`` between two marts for every zone and month present in either."""
    joined = join_null_safe(
        revenue.select(*ZONE_MONTH_KEY, F.col("trip_count").alias("revenue_trips")),
        durations.select(*ZONE_MONTH_KEY, F.col("trip_count").alias("duration_trips")),
        ZONE_MONTH_KEY,
        "full",
    )
    status = (
        F.when(F.col("duration_trips").isNull(), "only_revenue")
        .when(F.col("revenue_trips").isNull(), "only_duration")
        .when(F.col("revenue_trips") == F.col("duration_trips"), "equal")
        .otherwise("different")
    )
    return joined.withColumn("status", status)


def reconcile_marts(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare trip counts between a revenue mart from stored silver and a duration mart from freshly cleaned bronze."""
    silver, bronze = filter_to_shared_partitions(silver, bronze, MONTH_COL)
    cleaned = filter_valid_trips(bronze).select(*MONTHLY_TRIP_KEY).distinct()
    counts = (
        trips.groupBy(*ZONE_MONTH_KEY).agg(F.count("*").alias("trip_count"))
        for trips in (silver, cleaned)
    )
    return compare_trip_counts(*counts)


def load_lineage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each load's rows, distinct trip keys, first-seen trip keys and rows promoted to silver.

    A load with zero ``new_keys`` is a replay of previously loaded trips.
    """
    load_window = Window.partitionBy(MONTH_COL).orderBy("ingested_at", "_run_id")
    loads = materialize(
        bronze.groupBy(*LOAD_KEY)
        .agg(
            F.min("_ingested_at").alias("ingested_at"), F.count("*").alias("row_count")
        )
        .withColumn("load_number", F.row_number().over(load_window).cast("bigint"))
    )
    # Partial aggregation collapses a trip's duplicates to a set of loads, avoiding skew in the single trip shuffle.
    load_numbers = F.sort_array(F.collect_set("load_number")).alias("sightings")
    key_counts = (
        bronze.select(*MONTHLY_TRIP_KEY, "_run_id")
        .join(
            broadcast_if_small(loads.select(*LOAD_KEY, "load_number")), list(LOAD_KEY)
        )
        .groupBy(*order_timestamps_first(bronze, MONTHLY_TRIP_KEY))
        .agg(load_numbers)
        .select(
            MONTH_COL, F.posexplode("sightings").alias("earlier_loads", "load_number")
        )
        .groupBy(MONTH_COL, "load_number")
        .agg(
            F.count("*").alias("trip_keys"),
            F.count_if(F.col("earlier_loads") == 0).alias("new_keys"),
        )
    )
    silver_counts = silver.groupBy(*LOAD_KEY).count()
    silver_rows = F.coalesce("count", F.lit(0)).alias("silver_rows")
    return (
        loads.join(key_counts, [MONTH_COL, "load_number"])
        .join(silver_counts, list(LOAD_KEY), "left")
        .select(
            *LOAD_KEY,
            "ingested_at",
            "load_number",
            "row_count",
            "trip_keys",
            "new_keys",
            silver_rows,
        )
    )


def lateness(bronze: DataFrame) -> DataFrame:
    """Count rows per delivery month and vendor by their arrival lag, in months since pickup."""
    pickup_counts = bronze.groupBy(
        MONTH_COL, "vendor_id", month_number_of(F.col("pickup_ts")).alias("picked_up")
    ).count()
    delivery_month = month_number(F.col(MONTH_COL))
    return pickup_counts.filter(delivery_month.isNotNull()).select(
        MONTH_COL,
        "vendor_id",
        (delivery_month - F.col("picked_up")).alias("months_late"),
        F.col("count").alias("row_count"),
        (
            F.col("count")
            / F.sum("count").over(Window.partitionBy(MONTH_COL, "vendor_id"))
        ).alias("vendor_share"),
    )
