"""Queries for bronze-to-silver promotion: validation, deduplication, the quality gate and reconciliation."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.gate import QualityGateError
from terrace.plans import silver
from terrace.queries.sandbox import FIRST_RUN, create_sandbox
from terrace.reports import previews, rejects
from terrace.sources.exports import ExportReader
from terrace.sources.literals import literal_frame
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    SOURCE_MONTH_COL,
    DEDUP_ORDER,
    rename_source_columns,
    filter_valid_trips,
)


def bronze_month(
    spark: SparkSession, data_dir: str, *, month: str = "2023-08"
) -> DataFrame:
    """Write bronze partitioned by month and read one month back, as promotion does. No other partition is scanned."""
    return create_sandbox(
        spark, bronze=ExportReader(spark, data_dir).bronze()
    ).bronze.read([month])


def valid_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that pass all seven validation rules, cast to silver types. Duplicates are kept."""
    return filter_valid_trips(ExportReader(spark, data_dir).bronze())


def bronze_as_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's input: bronze cast, filtered and deduplicated, with lineage. Nothing is written."""
    return silver.to_silver(ExportReader(spark, data_dir).bronze(), FIRST_RUN)


def clean_trips_for_month(
    spark: SparkSession, data_dir: str, *, month: str = "2024-06"
) -> DataFrame:
    """Clean the full feed, which has no lineage columns, into silver rows for ``month``. Nothing is written."""
    trips = rename_source_columns(
        ExportReader(spark, data_dir).feed().drop(SOURCE_MONTH_COL)
    )
    return silver.to_silver(trips, FIRST_RUN, month)


def promote_month_to_silver(
    spark: SparkSession, data_dir: str, *, month: str = "2023-08"
) -> DataFrame:
    """Promote one bronze month into a copy of silver, and return the whole table.

    If the month fails the quality gate, its violations are logged and the table is returned unchanged.
    """
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, silver=exports.silver())
    with suppress(QualityGateError):
        silver.promote_month(warehouse, month, FIRST_RUN, bronze=exports.bronze())
    return warehouse.silver.read()


def promote_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each bronze month that passes the quality gate into a copy of silver, and report on all months."""
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, silver=exports.silver())
    promotions = silver.promote_months(
        warehouse, run=FIRST_RUN, bronze=exports.bronze()
    )
    report = literal_frame(
        spark,
        [(p.month, p.bronze_rows, p.kept_rows, p.published) for p in promotions],
        f"{MONTH_COL} string, bronze_rows bigint, kept_rows bigint, published boolean",
    )
    silver_counts = (
        warehouse.silver.read()
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("silver_rows"))
    )
    return report.join(silver_counts, MONTH_COL, "left").fillna(0)


def reject_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's bronze row count against its retained, invalid and duplicate rows."""
    return rejects.row_accounts(ExportReader(spark, data_dir).bronze())


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, and those that fail only that rule, per month and vendor."""
    return rejects.reasons_by_vendor(ExportReader(spark, data_dir).bronze())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's bronze revenue into invalid, duplicate and retained amounts."""
    return previews.revenue_bridge(ExportReader(spark, data_dir).bronze())


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and quarantine tables, and return the quarantined rows with their reject reasons."""
    warehouse = create_sandbox(spark)
    silver.quarantine_invalid_rows(
        warehouse, FIRST_RUN, bronze=ExportReader(spark, data_dir).bronze()
    )
    return warehouse.table(silver.QUARANTINE_TABLE).read()


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested bronze row per month and trip key, valid or not, with the key's row count."""
    columns = [
        *MONTHLY_TRIP_KEY,
        *DEDUP_ORDER,
        "passenger_count",
        "fare_amount",
        "_run_id",
    ]
    bronze = ExportReader(spark, data_dir).bronze().select(*columns)
    return deduplicate_by_key(bronze, MONTHLY_TRIP_KEY, DEDUP_ORDER, count_as="copies")
