"""Replay a full table through each streaming job, in out-of-order micro-batches with a restart halfway."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.corrections import read_corrected_trips
from terrace.plans.partitions import repartition_for_layout, with_partition_columns
from terrace.queries.sandbox import AS_OF, FIRST_RUN, create_sandbox
from terrace.run import Run
from terrace.sources.exports import ExportReader
from terrace.sources.warehouse import DAILY_LAYOUT
from terrace.streaming import counters, tiers
from terrace.streaming.replay import replay
from terrace.trips import MONTHLY_TRIP_KEY, DEDUP_ORDER


def stream_ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new bronze table, quarantining malformed months, and return that table."""
    warehouse = create_sandbox(spark)
    replay(
        ExportReader(spark, data_dir).feed(),
        partial(tiers.ingest_to_bronze, warehouse, run_id=FIRST_RUN.run_id),
    )
    return warehouse.bronze.read()


def stream_promote_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a typed, validated, deduplicated table, and return the record retained for each trip."""
    warehouse = create_sandbox(spark)
    replay(
        ExportReader(spark, data_dir).bronze(),
        partial(tiers.promote_to_live_silver, warehouse, run_id=FIRST_RUN.run_id),
    )
    live_silver = warehouse.table(tiers.LIVE_SILVER_TABLE).read()
    return live_silver.select(
        *MONTHLY_TRIP_KEY, *DEDUP_ORDER, "passenger_count", "fare_amount"
    )


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order corrections into a copy of silver that is partitioned by day, and return its trips."""
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark)
    silver = repartition_for_layout(
        with_partition_columns(exports.silver(), DAILY_LAYOUT), DAILY_LAYOUT
    )
    warehouse.table(warehouse.names.silver, DAILY_LAYOUT).append(silver, Run("copy"))
    replay(
        exports.corrections(),
        partial(tiers.apply_corrections, warehouse, run_id=FIRST_RUN.run_id),
    )
    return read_corrected_trips(warehouse)


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the revenue mart from a stream of silver rows, and return its final state."""
    warehouse = create_sandbox(spark)
    streaming_job = partial(
        counters.maintain_zone_revenue, warehouse, run_id=FIRST_RUN.run_id
    )
    replay(ExportReader(spark, data_dir).silver(), streaming_job)
    return warehouse.table(counters.LIVE_REVENUE_TABLE).read()


def stream_hourly_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid trips per zone and pickup hour from the streamed feed, including all late-arriving data."""
    warehouse = create_sandbox(spark)
    replay(
        ExportReader(spark, data_dir).feed(),
        partial(counters.count_hourly_activity, warehouse, run_id=FIRST_RUN.run_id),
    )
    return counters.read_hourly_activity(warehouse)


def stream_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track quality metrics and pass/fail status per load from a bronze stream, and return their final state."""
    warehouse = create_sandbox(spark)
    streaming_job = partial(
        counters.watch_loads, warehouse, run_id=FIRST_RUN.run_id, as_of=AS_OF
    )
    replay(ExportReader(spark, data_dir).bronze(), streaming_job)
    return warehouse.table(counters.LOAD_STATUS_TABLE).read()
