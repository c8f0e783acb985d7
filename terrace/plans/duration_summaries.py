"""Compact, mergeable duration histograms for aggregating longer periods without rescanning trips."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.months import month_number, require_months, well_formed
from terrace.operators.quantiles import (
    build_equi_depth_histogram,
    quantiles_from_counts,
)
from terrace.reports.marts import DURATION_QUANTILES
from terrace.run import Run
from terrace.sources.warehouse import Warehouse
from terrace.trips import (
    MONTH_COL,
    ZONE_COL,
    ZONE_MONTH_KEY,
    duration_minutes,
    filter_by_months,
)

SUMMARY_TABLE = "duration_summaries"

# Keeps the percentile rank error below 0.4%, regardless of how many summaries are merged.
SUMMARY_BINS = 256


def store_duration_summaries(
    warehouse: Warehouse,
    months: Iterable[str] | None = None,
    run: Run | None = None,
    *,
    silver: DataFrame | None = None,
) -> int:
    """Write one ``minutes`` histogram per zone and month, and return the number of rows written.

    If ``months`` is given, overwrite only those partitions. Otherwise, rebuild from all well-formed months.

    :param silver: trips to use instead of the warehouse's silver table.
    """
    months = None if months is None else require_months(months)
    trips = (
        warehouse.silver.read(months)
        if silver is None
        else filter_by_months(silver, months)
    )
    counts = (
        trips.filter(well_formed(F.col(MONTH_COL)))
        .groupBy(*ZONE_MONTH_KEY, duration_minutes().alias("value"))
        .count()
    )
    histogram = F.sort_array(F.collect_list(F.struct("value", "count")))
    summaries = (
        build_equi_depth_histogram(counts, ZONE_MONTH_KEY, SUMMARY_BINS)
        .groupBy(*ZONE_MONTH_KEY)
        .agg(F.sum("count").alias("trip_count"), histogram.alias("minutes"))
    )
    table = warehouse.table(SUMMARY_TABLE)
    return table.publish(table.stage(summaries, months), run or Run()).added_rows


def quarterly_durations(warehouse: Warehouse) -> DataFrame:
    """Compute duration percentiles per zone and calendar quarter using only the stored summaries."""
    quarter = F.floor(month_number(F.col(MONTH_COL)) % 12 / 3) + 1
    quarter_label = F.concat(
        F.substring(MONTH_COL, 1, 4), F.lit("-Q"), quarter.cast("string")
    )
    bins = (
        warehouse.table(SUMMARY_TABLE)
        .read()
        .select(ZONE_COL, quarter_label.alias("quarter_label"), F.inline("minutes"))
    )
    return quantiles_from_counts(
        bins, [ZONE_COL, "quarter_label"], DURATION_QUANTILES
    ).withColumnRenamed("count", "trip_count")
