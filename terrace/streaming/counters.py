"""Streams that keep summaries current: zone revenue, hourly activity and the status of each load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.clock import floor_to_hour
from terrace.operators.bounded import rows_per_label
from terrace.operators.gate import no_future_timestamps
from terrace.operators.joins import join_null_safe, split_by_keys
from terrace.operators.rules import is_valid
from terrace.plans.partitions import repartition_for_layout
from terrace.reports.marts import zone_revenue
from terrace.run import Run
from terrace.sources.layout import Layout
from terrace.sources.scratch import materialize
from terrace.sources.table import Table
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT, Warehouse
from terrace.streaming.inbox import MicroBatch, FileStreamSource
from terrace.trips import (
    LOAD_KEY,
    MAX_NULL_VENDOR_RATE,
    PICKUP_DAY,
    PICKUP_MONTH,
    MIN_AMOUNT,
    TRIP_KEY,
    ZONE_COL,
    pickup_day,
    pickup_month,
    build_trip_rules,
    rename_source_columns,
    filter_valid_trips,
    cast_to_silver_types,
)

LIVE_REVENUE_TABLE = "zone_revenue_live"
LOAD_STATUS_TABLE = "load_status"
HOURLY_TABLE = "zone_hourly_activity"
SEEN_TRIPS_TABLE = "zone_hourly_seen_trips"

# Enough for a few million groups. The partition count is fixed once a stream's checkpoint is created.
STATE_PARTITIONS = 4


def _clone_session_with_state_partitions(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Clone the session with a shuffle partition count suited to low-cardinality aggregations.

    A stream keeps one state store per shuffle partition and commits each in every batch, so a count tuned
    for full months would waste time on empty stores. Scans and partial aggregations stay fully parallel.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def _stream_aggregate_to_table(
    aggregate_df: DataFrame, inbox: FileStreamSource, table: Table, run_id: str
) -> StreamingQuery:
    """Overwrite ``table`` with a low-cardinality streaming aggregate on every batch. Writes are idempotent."""

    def write_batch(batch: MicroBatch) -> None:
        table.rebuild(batch.rows, Run(run_id).noting(batch=batch.name))

    table.create_if_absent(aggregate_df.schema, Run(run_id))
    return inbox.start(aggregate_df, write_batch, mode="complete")


def maintain_zone_revenue(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    run_id: str,
    *,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the zone revenue mart from a stream of silver rows.

    The state holds exact, unrounded totals per zone and month, so the mart always matches a
    full rebuild regardless of batch boundaries.
    """
    stream_df = inbox.stream(
        _clone_session_with_state_partitions(warehouse.spark, state_partitions)
    )
    return _stream_aggregate_to_table(
        zone_revenue(stream_df),
        inbox,
        warehouse.table(LIVE_REVENUE_TABLE, UNPARTITIONED_LAYOUT),
        run_id,
    )


def compute_load_status(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute the silver quality gate's metrics and pass/fail status for each load.

    Pickups after ``as_of``, which defaults to the processing time, count as future timestamps.
    """
    typed_df = cast_to_silver_types(bronze)
    valid = F.col("_valid")
    valid_rows = F.col("valid_rows")
    is_below_min = F.least("total_amount", "trip_distance") < MIN_AMOUNT
    is_future = no_future_timestamps("pickup_ts", as_of).offends
    counts = (
        typed_df.withColumns(
            {"_valid": is_valid(build_trip_rules(typed_df)), "_ahead": is_future}
        )
        .groupBy(*LOAD_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(valid).alias("valid_rows"),
            F.count_if(valid & F.col("vendor_id").isNull()).alias("null_vendor_rows"),
            F.count_if(valid & is_below_min).alias("tiny_rows"),
            F.count_if(valid & F.col("_ahead")).alias("future_rows"),
        )
    )
    null_vendor_rate_ok = (
        F.try_divide("null_vendor_rows", valid_rows) <= MAX_NULL_VENDOR_RATE
    )
    return counts.withColumn(
        "passed",
        (valid_rows > 0)
        & null_vendor_rate_ok
        & (F.col("tiny_rows") + F.col("future_rows") == 0),
    )


def watch_loads(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    run_id: str,
    as_of: datetime | None = None,
    *,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain :func:`compute_load_status` over a stream of bronze rows to detect bad loads early."""
    stream_df = inbox.stream(
        _clone_session_with_state_partitions(warehouse.spark, state_partitions)
    )
    return _stream_aggregate_to_table(
        compute_load_status(stream_df, as_of),
        inbox,
        warehouse.table(LOAD_STATUS_TABLE, UNPARTITIONED_LAYOUT),
        run_id,
    )


def _count_trips_per_hour(trip_keys: DataFrame) -> DataFrame:
    hour_start = floor_to_hour(F.col("pickup_ts")).alias("hour_start")
    return trip_keys.groupBy(pickup_month(), ZONE_COL, hour_start).agg(
        F.count("*").alias("trip_count")
    )


def count_hourly_activity(
    warehouse: Warehouse, inbox: FileStreamSource, run_id: str
) -> StreamingQuery:
    """Count distinct valid trips per zone and pickup hour directly from the raw feed.

    A watermark would drop late trips, and far-future pickups would advance it past all real event times.
    Deduplication state is stored in a table partitioned by pickup day instead of in executor memory. Each batch
    reads only its own days and appends its new keys and their counts; :func:`read_hourly_activity` sums the counts.
    """
    seen_table = warehouse.folder_table(
        SEEN_TRIPS_TABLE, Layout(partition_by=(PICKUP_DAY,))
    )
    hourly_table = warehouse.folder_table(
        HOURLY_TABLE, Layout(partition_by=(PICKUP_MONTH,))
    )
    trips = filter_valid_trips(
        rename_source_columns(inbox.stream(warehouse.spark))
    ).select(*TRIP_KEY, pickup_day())

    def write_batch(batch: MicroBatch) -> None:
        batch_keys = materialize(batch.rows.distinct())
        day_counts = rows_per_label(batch_keys, PICKUP_DAY)
        existing_keys = split_by_keys(
            seen_table.read(day_counts), batch_keys, TRIP_KEY, day_counts.total()
        ).touched
        new_keys = materialize(
            join_null_safe(batch_keys, existing_keys, TRIP_KEY, "left_anti")
        )
        # Write the counts first: a retried batch would not count keys that were already stored.
        hourly_table.append_once(
            _count_trips_per_hour(new_keys), batch.name, Run(run_id), rebalance=True
        )
        seen_table.append_once(
            repartition_for_layout(new_keys, seen_table.layout()),
            batch.name,
            Run(run_id),
        )

    seen_table.create_if_absent(trips.schema, Run(run_id))
    hourly_table.create_if_absent(_count_trips_per_hour(trips).schema, Run(run_id))
    return inbox.start(trips, write_batch)


def read_hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return the current totals of :func:`count_hourly_activity` per zone and pickup hour, including late trips."""
    return (
        warehouse.table(HOURLY_TABLE)
        .read()
        .groupBy(ZONE_COL, "hour_start")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
