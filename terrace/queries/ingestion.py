"""Queries for source file ingestion: column names, types, schema versions and month labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.money import money_sum
from terrace.functions.months import is_month, well_formed
from terrace.operators.bounded import distinct_labels
from terrace.operators.conform import cast_failures, conformed_name
from terrace.operators.profile import count_non_nulls
from terrace.operators.schema import compare_schemas
from terrace.plans.bronze import ingest_month, ingest_months, to_bronze
from terrace.queries.sandbox import (
    FIRST_RUN,
    SECOND_RUN,
    write_landing_files,
    create_sandbox,
)
from terrace.reports.monitors import label_conformance
from terrace.sources.exports import ExportReader
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT
from terrace.trips import (
    MONTH_COL,
    SILVER_TYPES,
    SOURCE_ALIASES,
    SOURCE_MONTH_COL,
    TRIP_KEY,
    TRIP_VALUE_COLS,
    rename_source_columns,
    cast_to_silver_types,
)


def conformed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with warehouse column names, leaving values and types unchanged."""
    return rename_source_columns(ExportReader(spark, data_dir).feed())


def feed_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed as bronze rows with their source file paths, without writing anything.

    Rows with a malformed month are excluded because every bronze ingestion path rejects them.
    """
    feed = (
        ExportReader(spark, data_dir)
        .feed()
        .filter(well_formed(F.col(SOURCE_MONTH_COL)))
    )
    return to_bronze(
        feed, F.col("_metadata.file_path"), F.col(SOURCE_MONTH_COL), FIRST_RUN
    ).drop(SOURCE_MONTH_COL)


def ingest_month_to_bronze(
    spark: SparkSession, data_dir: str, *, month: str = "2024-01"
) -> DataFrame:
    """Append one monthly file to a new bronze table, and return that table."""
    warehouse = create_sandbox(spark)
    ingest_month(
        warehouse,
        write_landing_files(ExportReader(spark, data_dir).feed(), [month]),
        month,
        FIRST_RUN,
        append=True,
    )
    return warehouse.bronze.read()


def reingest_month(
    spark: SparkSession, data_dir: str, *, month: str = "2023-12"
) -> DataFrame:
    """Ingest a republished month twice into a copy of bronze, and return totals per month and run.

    Each run overwrites the month's partition, so only the second run's rows remain. Other months are unchanged.
    """
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, bronze=exports.bronze())
    source = write_landing_files(exports.feed(), [month])
    for run in (FIRST_RUN, SECOND_RUN):
        ingest_month(warehouse, source, month, run)
    loads = warehouse.bronze.read().groupBy(MONTH_COL, "_run_id")
    return loads.agg(
        F.count("*").alias("row_count"), money_sum("total_amount").alias("amount_sum")
    )


def ingest_legacy_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all months of the legacy feed into a new bronze table, and return that table.

    The two colliding tip columns are reported and coalesced. Numeric strings are not cast until silver.
    """
    feed = ExportReader(spark, data_dir).legacy_feed()
    warehouse = create_sandbox(spark)
    months = list(filter(is_month, distinct_labels(feed, SOURCE_MONTH_COL)))
    ingest_months(warehouse, write_landing_files(feed, months), months, FIRST_RUN)
    warehouse.bronze.create_if_absent(
        to_bronze(feed.drop(SOURCE_MONTH_COL), "", "", FIRST_RUN).schema, FIRST_RUN
    )
    return warehouse.bronze.read()


def append_across_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current feed to a legacy feed table with schema evolution, and list the resulting columns.

    For each column, report which schema versions contain it, whether their types differ, and its
    non-null count when read back.
    """
    exports = ExportReader(spark, data_dir)
    legacy = rename_source_columns(exports.legacy_feed())
    current = rename_source_columns(exports.feed())
    table = create_sandbox(spark).table("trips_all_vintages", UNPARTITIONED_LAYOUT)
    table.append(legacy, FIRST_RUN)
    table.append(current, SECOND_RUN, widen=True)

    schema_diff = compare_schemas(legacy.schema, current.schema)
    column_name = F.col("column_name")
    found_in = F.when(column_name.isin(*schema_diff.missing), "legacy").when(
        column_name.isin(*schema_diff.added), "current"
    )
    return count_non_nulls(table.read()).select(
        column_name,
        found_in.otherwise("both").alias("found_in"),
        column_name.isin(*schema_diff.retyped).alias("types_differ"),
        "filled_rows",
        "table_rows",
    )


def cast_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy feed's five string columns to their silver types. Unparseable values become null."""
    typed = cast_to_silver_types(
        rename_source_columns(ExportReader(spark, data_dir).legacy_feed())
    )
    return typed.select(*TRIP_KEY, *TRIP_VALUE_COLS, SOURCE_MONTH_COL)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the legacy feed values that would become null when cast, per month and string column."""
    feed = ExportReader(spark, data_dir).legacy_feed()
    target_types = {
        name: SILVER_TYPES.get(conformed_name(name, SOURCE_ALIASES))
        for name in feed.columns
    }
    return cast_failures(
        feed,
        {name: dtype for name, dtype in target_types.items() if dtype},
        by=[SOURCE_MONTH_COL],
    )


def month_key_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month label in both feeds with its row count and whether it is a valid partition value."""
    exports = ExportReader(spark, data_dir)
    return label_conformance(
        {"trip_feed": exports.feed(), "trip_feed_legacy": exports.legacy_feed()}
    )
