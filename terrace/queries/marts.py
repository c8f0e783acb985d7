"""Queries for the staging view, the two gold marts and related aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terrace.plans import gold
from terrace.plans.duration_summaries import (
    quarterly_durations,
    store_duration_summaries,
)
from terrace.queries.sandbox import FIRST_RUN, create_sandbox
from terrace.reports import marts
from terrace.sources.exports import ExportReader


def staging_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip-level view over silver, with each trip's duration, and return its rows."""
    return gold.publish_session_view(ExportReader(spark, data_dir).silver())


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, total and mean revenue (to the cent) and mean distance per pickup zone and month."""
    return marts.zone_revenue(ExportReader(spark, data_dir).silver())


def zone_duration_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 75th and 95th percentile duration per pickup zone and month."""
    return marts.zone_durations(ExportReader(spark, data_dir).silver())


def build_gold_month(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = ("2023-07", "2023-08", "2023-08"),
) -> DataFrame:
    """Run the monthly gold job for each of ``months`` in turn and return both stored marts.

    The job is idempotent: it overwrites the month's partition and leaves other months unchanged.
    """
    silver = ExportReader(spark, data_dir).silver()
    warehouse = create_sandbox(spark)
    for month in months:
        gold.build_gold(warehouse, [month], silver=silver)
    return gold.read_marts(warehouse)


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, rebuild both marts from it over all months, and return them."""
    warehouse = create_sandbox(spark)
    gold.rebuild_marts(
        warehouse, FIRST_RUN, silver=ExportReader(spark, data_dir).silver()
    )
    return gold.read_marts(warehouse)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and duration metrics per pickup zone, dropoff zone and month."""
    return marts.route_summary(ExportReader(spark, data_dir).silver())


def district_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per district and month, with subtotals and a grand total."""
    exports = ExportReader(spark, data_dir)
    return marts.district_rollup(exports.silver(), exports.zones())


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten pickup zones by revenue, with zone name and revenue share."""
    exports = ExportReader(spark, data_dir)
    return marts.top_zones(exports.silver(), exports.zones())


def zone_revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's revenue growth over the previous calendar month and its year-to-date revenue."""
    return marts.month_over_month(ExportReader(spark, data_dir).silver())


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's trip count, revenue and mean duration by weekday and hour."""
    return marts.hourly_profile(ExportReader(spark, data_dir).silver())


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing seven-day revenue per zone, deduplicating trips across monthly partitions."""
    return marts.rolling_revenue(ExportReader(spark, data_dir).silver())


def duration_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a duration sketch per zone and month, and estimate quarterly percentiles from the sketches alone."""
    warehouse = create_sandbox(spark)
    store_duration_summaries(
        warehouse, run=FIRST_RUN, silver=ExportReader(spark, data_dir).silver()
    )
    return quarterly_durations(warehouse)
