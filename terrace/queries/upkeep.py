"""Table maintenance: layout, commit history, rollback, compaction, snapshots and orphan files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.functions.money import exact_total, merge_totals, rounded_total
from terrace.operators.dedup import count_duplicates
from terrace.plans import maintenance
from terrace.plans.bronze import migrate_bronze_history
from terrace.plans.expiry import plan_expiry
from terrace.queries.sandbox import (
    FIRST_RUN,
    SECOND_RUN,
    repartition_export,
    create_sandbox,
)
from terrace.reports import snapshots
from terrace.sources.exports import ExportReader
from terrace.sources.layout import Layout
from terrace.sources.scratch import materialize
from terrace.trips import MONTH_COL, PICKUP_MONTH, ZONE_COL, pickup_month


def append_sorted(
    spark: SparkSession, data_dir: str, *, split_at: datetime = datetime(2023, 10, 10)
) -> DataFrame:
    """Create a sorted table from bronze loads before ``split_at``, append the rest, and check file sort order.

    The second write specifies a different layout, which is ignored for an existing table. Returns the
    row count, first and last pickup, and out-of-order row count per zone and month.
    """
    bronze = ExportReader(spark, data_dir).bronze()
    warehouse = create_sandbox(spark)
    is_before_split = F.col("_ingested_at") < timestamp_ntz_literal(split_at)
    table = warehouse.table(
        "trips_by_zone",
        Layout(partition_by=(MONTH_COL,), sort_by=(ZONE_COL, "pickup_ts")),
    )
    table.append(bronze.filter(is_before_split), FIRST_RUN)
    warehouse.table("trips_by_zone", Layout(partition_by=("vendor_id",))).append(
        bronze.filter(~is_before_split), SECOND_RUN
    )
    return (
        maintenance.flag_out_of_order_rows(table)
        .groupBy(ZONE_COL, MONTH_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
            F.count_if("out_of_order").alias("out_of_order_rows"),
        )
    )


def commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the bronze loads in order, each overwriting its month partition, and return the stored commit log."""
    table = create_sandbox(spark).bronze
    migrate_bronze_history(ExportReader(spark, data_dir).bronze(), table)
    return table.log.read().select(
        "commit_number",
        F.explode("partitions").alias(MONTH_COL),
        F.col("run_id").alias("_run_id"),
        "added_rows",
        "removed_rows",
        "table_rows",
    )


def rollback_bronze(
    spark: SparkSession, data_dir: str, *, to: datetime = datetime(2023, 10, 10)
) -> DataFrame:
    """Roll back loads after ``to`` in a copy of bronze, and report each month's row counts and whether it changed."""
    warehouse = create_sandbox(spark, bronze=ExportReader(spark, data_dir).bronze())
    stats_before = materialize(
        warehouse.bronze.read()
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("rows_before"))
    )
    changed_months = maintenance.roll_back_bronze(warehouse, to, FIRST_RUN)
    stats_after = (
        warehouse.bronze.read()
        .groupBy(MONTH_COL)
        .agg(
            F.count("*").alias("rows_after"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    return (
        stats_before.join(stats_after, MONTH_COL, "left")
        .fillna(0)
        .withColumn("changed", F.col(MONTH_COL).isin(changed_months))
    )


def repartition_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition silver by pickup month, relocating late-arriving trips, and summarize each partition."""
    table = create_sandbox(spark).table("trips_silver_by_pickup")
    trips = ExportReader(spark, data_dir).silver().select("*", pickup_month())
    maintenance.change_layout(
        table, trips, Layout(partition_by=(PICKUP_MONTH,)), FIRST_RUN
    )

    row_count = F.col("rows")
    return (
        table.read()
        .groupBy(PICKUP_MONTH, MONTH_COL)
        .agg(F.count("*").alias("rows"), exact_total("total_amount").alias("revenue"))
        .groupBy(PICKUP_MONTH)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(
                F.when(F.col(MONTH_COL) != F.col(PICKUP_MONTH), row_count).otherwise(0)
            ).alias("moved_rows"),
            F.count("*").alias("delivery_months"),
            rounded_total(merge_totals(F.col("revenue"))).alias("total_revenue"),
        )
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as small files, one or more per load and payment type, compact it, and count rows and files."""
    bronze = ExportReader(spark, data_dir).bronze()
    table = create_sandbox(
        spark, bronze=repartition_export(bronze, by=["_run_id", "payment_type"])
    ).bronze

    def count_files_by_month(count_col: str) -> DataFrame:
        files = table.read().select(MONTH_COL, "_metadata.file_path")
        return materialize(
            files.groupBy(MONTH_COL).agg(F.count_distinct("file_path").alias(count_col))
        )

    files_before = count_files_by_month("files_before")
    maintenance.compact(table, FIRST_RUN)
    files_after = count_files_by_month("files_after")

    distinct_rows = count_duplicates(table.read(), "copies")
    row_counts = distinct_rows.groupBy(MONTH_COL).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return row_counts.join(files_before, MONTH_COL).join(files_after, MONTH_COL)


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's retained snapshots and the rows they added and removed."""
    return snapshots.snapshot_counts(ExportReader(spark, data_dir).snapshots())


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's distance from its table's latest snapshot, or null if it was rolled back."""
    return snapshots.current_ancestry(ExportReader(spark, data_dir).snapshots())


def expire_snapshots(
    spark: SparkSession, data_dir: str, *, before: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Plan snapshot expiry, reporting the snapshots to expire and the reclaimable files and bytes per table."""
    exports = ExportReader(spark, data_dir)
    return plan_expiry(
        create_sandbox(spark),
        exports.snapshots(),
        exports.file_listing(),
        before,
        FIRST_RUN,
    )


def find_orphan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settled_before: datetime = datetime(2024, 6, 28),
) -> DataFrame:
    """Find files that no snapshot references, and referenced files that are missing from storage."""
    exports = ExportReader(spark, data_dir)
    return snapshots.unmatched_files(
        exports.snapshots(), exports.file_listing(), settled_before
    )
