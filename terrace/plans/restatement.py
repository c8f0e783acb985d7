"""Restate published revenue for late-arriving corrections without rebuilding the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.bounded import broadcast_if_small, distinct_labels
from terrace.operators.joins import join_null_safe
from terrace.plans.corrections import (
    LEDGER_TABLE,
    apply_latest_changes,
    append_to_ledger,
)
from terrace.reports.marts import zone_revenue
from terrace.run import Run
from terrace.sources.scratch import materialize
from terrace.sources.warehouse import Warehouse
from terrace.trip_changes import get_latest_changes
from terrace.trips import MONTH_COL, ZONE_MONTH_KEY, filter_by_months


def restate_revenue(
    warehouse: Warehouse,
    changes: DataFrame,
    run: Run | None = None,
    *,
    silver: DataFrame | None = None,
) -> DataFrame:
    """Recompute the revenue mart for only the zone-months affected by ``changes``.

    Changes are appended to the ledger so later restatements include them. Silver is not modified and
    may or may not already reflect them. Groups with no remaining trips are removed. Returns the groups
    whose published metrics changed.

    :param silver: trips to use instead of the warehouse's silver table.
    """
    run = run or Run()
    affected_keys = broadcast_if_small(
        materialize(
            append_to_ledger(warehouse, changes, run).select(*ZONE_MONTH_KEY).distinct()
        )
    )
    months = distinct_labels(affected_keys, MONTH_COL)
    ledger_entries = join_null_safe(
        warehouse.table(LEDGER_TABLE).read(months),
        affected_keys,
        ZONE_MONTH_KEY,
        "left_semi",
    )
    silver = (
        warehouse.silver.read(months)
        if silver is None
        else filter_by_months(silver, months)
    )
    affected_trips = join_null_safe(silver, affected_keys, ZONE_MONTH_KEY, "left_semi")
    recomputed_df = zone_revenue(
        apply_latest_changes(
            affected_trips, materialize(get_latest_changes(ledger_entries)), run
        )
    )

    mart = warehouse.revenue
    mart.settle()
    before_df = mart.read(months)
    unaffected_df = join_null_safe(
        before_df, affected_keys, ZONE_MONTH_KEY, "left_anti"
    )
    staged = mart.stage(
        unaffected_df.unionByName(recomputed_df), months, rebalance=True
    )
    diff_df = materialize(diff_revenue_metrics(before_df, staged.read()))
    if months:
        mart.publish(staged, run)
    return diff_df


def diff_revenue_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the zone-months whose trip count or revenue differs between two versions of the revenue mart."""

    def select_metrics(mart_df: DataFrame, suffix: str) -> DataFrame:
        trip_count = F.col("trip_count").alias(f"trips_{suffix}")
        revenue = F.col("total_revenue").alias(f"revenue_{suffix}")
        return mart_df.select(*ZONE_MONTH_KEY, trip_count, revenue)

    joined_df = join_null_safe(
        select_metrics(before_df, "before"),
        select_metrics(after_df, "after"),
        ZONE_MONTH_KEY,
        "full",
    )
    metric_cols = ("trips_before", "trips_after", "revenue_before", "revenue_after")
    return joined_df.select(
        *ZONE_MONTH_KEY,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_cols),
    ).filter(
        (F.col("trips_before") != F.col("trips_after"))
        | (F.col("revenue_before") != F.col("revenue_after"))
    )
