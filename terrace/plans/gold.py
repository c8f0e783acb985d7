"""Gold: publish the zone revenue and trip duration marts, incrementally by month or as a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from terrace.functions.months import require_months
from terrace.reports.marts import (
    STAGING_COLUMNS,
    join_marts,
    staging_trips,
    zone_durations,
    zone_revenue,
)
from terrace.run import Run, run_concurrently
from terrace.sources import schemas
from terrace.sources.folder_table import FolderTable
from terrace.sources.literals import empty_frame
from terrace.sources.warehouse import Warehouse
from terrace.trips import filter_by_months

logger = logging.getLogger(__name__)

STAGING_VIEW = "staging_trips"


@dataclass(frozen=True)
class MartRowCounts:
    """Number of rows written to each gold table."""

    revenue: int
    durations: int


def _publish_marts(
    warehouse: Warehouse, trips: DataFrame, months: list[str] | None, run: Run
) -> MartRowCounts:
    """Stage both marts before publishing either, so a failed write leaves them consistent."""
    staged_revenue, staged_durations = run_concurrently(
        warehouse.spark,
        lambda: warehouse.revenue.stage(zone_revenue(trips), months),
        lambda: warehouse.durations.stage(zone_durations(trips), months),
    )
    row_counts = MartRowCounts(
        revenue=warehouse.revenue.publish(staged_revenue, run).added_rows,
        durations=warehouse.durations.publish(staged_durations, run).added_rows,
    )
    logger.info(
        "run %s wrote %d revenue and %d duration rows",
        run.run_id,
        row_counts.revenue,
        row_counts.durations,
    )
    return row_counts


def build_gold(
    warehouse: Warehouse,
    months: Iterable[str],
    run: Run | None = None,
    *,
    silver: DataFrame | None = None,
) -> MartRowCounts:
    """Overwrite ``months`` in both gold tables, creating the tables if they do not exist.

    :param silver: trips to use instead of the warehouse's silver table.
    """
    months = require_months(months)
    if not months:
        return MartRowCounts(0, 0)
    trips = (
        warehouse.silver.read(months)
        if silver is None
        else filter_by_months(silver, months)
    )
    return _publish_marts(warehouse, trips, months, run or Run())


def staging_view_name(warehouse: Warehouse) -> str:
    """Return the qualified name of the warehouse's trip-level staging view."""
    return f"{warehouse.identifier}.{STAGING_VIEW}"


def publish_staging_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace the trip-level catalog view over silver. The view is not materialized."""
    view_name = staging_view_name(warehouse)
    if isinstance(warehouse.silver, FolderTable):
        warehouse.silver.register_view()
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(STAGING_COLUMNS)} FROM {warehouse.silver.identifier}"
    )
    return warehouse.spark.table(view_name)


def publish_session_view(silver: DataFrame) -> DataFrame:
    """Register the staging view as a session-scoped temp view, for silver data outside a warehouse."""
    staging_df = staging_trips(silver)
    staging_df.createOrReplaceTempView(STAGING_VIEW)
    return staging_df


def rebuild_marts(
    warehouse: Warehouse, run: Run | None = None, *, silver: DataFrame | None = None
) -> MartRowCounts:
    """Publish the staging view and rebuild both gold tables from it, overwriting all existing data."""
    staging_df = (
        publish_staging_view(warehouse)
        if silver is None
        else publish_session_view(silver)
    )
    return _publish_marts(warehouse, staging_df, None, run or Run())


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Read and join both marts. The result is empty if no month has been published to gold."""
    if warehouse.durations.exists():
        return join_marts(warehouse.revenue.read(), warehouse.durations.read())
    empty_df = empty_frame(warehouse.spark, schemas.SILVER)
    return join_marts(zone_revenue(empty_df), zone_durations(empty_df))
