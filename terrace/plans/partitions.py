"""Map trips and their change records to partitions in tables partitioned by month or by month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terrace.operators.bounded import collect_small, distinct_labels
from terrace.operators.placement import repartition_with_salt
from terrace.sources.layout import Layout, Partition
from terrace.trips import MONTH_COL, PICKUP_DAY, pickup_day


def with_partition_columns(trips: DataFrame, layout: Layout) -> DataFrame:
    """Add the pickup day column if ``layout`` partitions by it."""
    return (
        trips.withColumn(PICKUP_DAY, pickup_day())
        if PICKUP_DAY in layout.partition_by
        else trips
    )


def repartition_for_layout(trips: DataFrame, layout: Layout) -> DataFrame:
    """Repartition trips to match ``layout``. Daily partitions are numerous and need no salting; Spark splits oversized ones."""
    is_daily = PICKUP_DAY in layout.partition_by
    return (
        repartition_with_salt(trips, layout.partition_by, salts=1)
        if is_daily
        else repartition_with_salt(trips, layout.partition_by)
    )


def get_trip_partitions(trips: DataFrame, layout: Layout) -> list[Partition]:
    """Return the finest-grained partitions of ``layout`` that these trips belong to."""
    if layout.partition_by[:2] == (MONTH_COL, PICKUP_DAY):
        return [
            tuple(row)
            for row in collect_small(trips.select(MONTH_COL, pickup_day()).distinct())
        ]
    return distinct_labels(trips, MONTH_COL)
