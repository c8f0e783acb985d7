"""A temporary warehouse for running jobs against exported tables without modifying them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.months import is_month
from terrace.functions.values import quoted
from terrace.operators.bounded import broadcast_if_small
from terrace.operators.joins import join_null_safe
from terrace.run import Run
from terrace.sources.landing import MonthlyFiles, split_by_month
from terrace.sources.layout import DEFAULT_FOLDER
from terrace.sources.scratch import materialize, scratch_folder, scratch_root
from terrace.sources.warehouse import TableNames, Warehouse
from terrace.trips import MONTH_COL

# Sandbox runs use a fixed timestamp and fixed run IDs so that their results are comparable.
AS_OF = datetime(2024, 7, 1)
FIRST_RUN = Run("run-1", AS_OF)
SECOND_RUN = Run("run-2", AS_OF)

_FRAGMENT_ROWS = 250_000


def create_sandbox(
    spark: SparkSession,
    *,
    bronze: DataFrame | None = None,
    silver: DataFrame | None = None,
) -> Warehouse:
    """Create a warehouse in scratch storage under a unique namespace, seeded with copies of the given tiers."""
    warehouse = Warehouse(spark, scratch_root(spark), f"sandbox_{uuid.uuid4().hex}")
    if bronze is not None:
        warehouse.bronze.append(bronze, Run("copy"))
    if silver is not None:
        warehouse.silver.append(silver, Run("copy"))
    return warehouse


def create_catalog_sandbox(
    spark: SparkSession, bronze: DataFrame, silver: DataFrame
) -> Warehouse:
    """Create a namespace in the current catalog and copy bronze and silver into it as managed tables."""
    catalog = spark.catalog.currentCatalog()
    namespace = f"sandbox_{uuid.uuid4().hex}"
    sql_args = {"folder": scratch_folder(spark, "catalog")}
    spark.sql(
        f"CREATE NAMESPACE {quoted(catalog)}.{namespace} LOCATION :folder", sql_args
    )
    names = TableNames("bronze", "silver", "gold_revenue", "gold_durations")
    warehouse = Warehouse(
        spark, scratch_root(spark), namespace, catalog=catalog, names=names
    )
    for table, df in ((warehouse.bronze, bronze), (warehouse.silver, silver)):
        # Spark's catalog treats these two partition values as null and fails on a write that contains both.
        df = df.withColumn(
            MONTH_COL,
            F.when(~F.col(MONTH_COL).isin("", DEFAULT_FOLDER), F.col(MONTH_COL)),
        )
        df.writeTo(table.identifier).partitionedBy(F.col(MONTH_COL)).create()
    return warehouse


def write_landing_files(feed: DataFrame, months: Iterable[str | None]) -> MonthlyFiles:
    """Recreate the monthly landing files for ``months`` from an exported feed, skipping malformed months."""
    return split_by_month(
        feed, filter(is_month, months), scratch_folder(feed.sparkSession, "landing")
    )


def repartition_export(export: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition an exported table so that no partition, and hence no output file, mixes values of ``by``.

    Large groups are split across partitions by each row's index in its source file, which is
    deterministic across task retries.
    """
    groups = export.groupBy(*by).agg(
        F.ceil(F.count("*") / _FRAGMENT_ROWS).alias("_tasks")
    )
    partition_offset = F.sum("_tasks").over(Window.orderBy(*by)) - F.col("_tasks")
    partition_ranges = materialize(groups.withColumn("_first_task", partition_offset))
    num_partitions = partition_ranges.agg(F.sum("_tasks")).first()[0] or 1

    indexed = export.withColumn("_place", F.col("_metadata.row_index"))
    joined = join_null_safe(indexed, broadcast_if_small(partition_ranges), by)
    partition_id = F.col("_first_task") + F.col("_place") % F.col("_tasks")
    return joined.repartitionById(num_partitions, partition_id.cast("int")).select(
        *export.columns
    )
