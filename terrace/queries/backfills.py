"""Bronze-to-gold pipeline runs: single month, full backfill, resumed backfill and incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.months import is_month
from terrace.operators.bounded import distinct_labels, rows_per_label
from terrace.operators.gate import QualityGateError
from terrace.plans import backfill, refresh
from terrace.plans.bronze import ingest_month
from terrace.plans.gold import build_gold, read_marts
from terrace.plans.silver import promote_months
from terrace.queries.sandbox import (
    FIRST_RUN,
    SECOND_RUN,
    create_catalog_sandbox,
    write_landing_files,
    create_sandbox,
)
from terrace.sources.exports import ExportReader
from terrace.sources.literals import literal_frame
from terrace.sources.warehouse import Warehouse
from terrace.trips import MONTH_COL, MONTHLY_TRIP_KEY, SOURCE_MONTH_COL, TRIP_VALUE_COLS


def run_month_end_to_end(
    spark: SparkSession, data_dir: str, *, month: str = backfill.DEFAULT_MONTH
) -> DataFrame:
    """Process one month from source file to gold and return both marts, which are empty if the quality gate fails."""
    warehouse = create_sandbox(spark)
    with suppress(QualityGateError):
        backfill.run_month(
            warehouse,
            write_landing_files(ExportReader(spark, data_dir).feed(), [month]),
            month,
            FIRST_RUN,
        )
    return read_marts(warehouse)


def backfill_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every month in the feed and return both marts for the months that passed the quality gate."""
    feed = ExportReader(spark, data_dir).feed()
    warehouse = create_sandbox(spark)
    months = distinct_labels(feed, SOURCE_MONTH_COL)
    backfill.backfill(warehouse, write_landing_files(feed, months), months, FIRST_RUN)
    return read_marts(warehouse)


def resume_backfill_after_stop(
    spark: SparkSession, data_dir: str, *, stop_at: str = "2024-02"
) -> DataFrame:
    """Stop a backfill after loading ``stop_at`` into bronze, resume it, and report which run wrote each tier."""
    feed = ExportReader(spark, data_dir).feed()
    warehouse = create_sandbox(spark)
    months = list(filter(is_month, distinct_labels(feed, SOURCE_MONTH_COL)))
    source = write_landing_files(feed, months)
    backfill.backfill(
        warehouse,
        source,
        months,
        FIRST_RUN,
        name="history",
        stop_after=(stop_at, backfill.Tier.BRONZE),
    )

    reopened_warehouse = Warehouse(spark, warehouse.location, warehouse.namespace)
    backfill.backfill(reopened_warehouse, source, months, SECOND_RUN, name="history")
    return backfill.get_tier_status(reopened_warehouse)


def refresh_stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh months with data ingested since their last promotion, and report row counts before and after."""
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, silver=exports.silver())
    counts_before = rows_per_label(warehouse.silver.read(), MONTH_COL)
    statuses = refresh.refresh_stale_months(
        warehouse, FIRST_RUN, bronze=exports.bronze()
    )
    report_df = literal_frame(
        spark,
        [(month, status, counts_before[month]) for month, status in statuses.items()],
        f"{MONTH_COL} string, outcome string, rows_before bigint",
    )
    counts_after_df = (
        warehouse.silver.read().groupBy(MONTH_COL).agg(F.count("*").alias("rows_after"))
    )
    return report_df.join(counts_after_df, MONTH_COL, "left").fillna(0)


def promote_legacy_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the string-typed legacy feed through a copy of silver to gold, and return the silver trips.

    Bronze keeps the raw strings. Silver keeps its column types, with nulls for columns missing from the legacy feed.
    """
    exports = ExportReader(spark, data_dir)
    feed = exports.legacy_feed()
    warehouse = create_sandbox(spark, silver=exports.silver())
    months = distinct_labels(feed, SOURCE_MONTH_COL)
    backfill.backfill(warehouse, write_landing_files(feed, months), months, FIRST_RUN)
    return warehouse.silver.read().select(*MONTHLY_TRIP_KEY, *TRIP_VALUE_COLS)


def publish_to_named_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    load: str = "2023-12",
    promote: Sequence[str] = ("2023-08", "2023-12"),
) -> DataFrame:
    """Run the pipeline on existing bronze and silver catalog tables, and return row counts per table and month.

    Appends the ``load`` month to bronze, promotes the ``promote`` months, and creates gold tables from those that pass.
    """
    exports = ExportReader(spark, data_dir)
    warehouse = create_catalog_sandbox(spark, exports.bronze(), exports.silver())
    ingest_month(
        warehouse,
        write_landing_files(exports.feed(), [load]),
        load,
        FIRST_RUN,
        append=True,
    )
    promotions = promote_months(warehouse, promote, FIRST_RUN)
    build_gold(
        warehouse,
        [promotion.month for promotion in promotions if promotion.published],
        FIRST_RUN,
    )

    tables = (
        warehouse.bronze,
        warehouse.silver,
        warehouse.revenue,
        warehouse.durations,
    )
    table_dfs = (
        table.read().select(F.lit(table.name).alias("table_name"), MONTH_COL)
        for table in tables
        if table.exists()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", MONTH_COL)
        .agg(F.count("*").alias("row_count"))
    )
