"""Plan snapshot expiration across multiple tables. The plan is stored; nothing is deleted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.reports.snapshots import expired_snapshots, freed_files
from terrace.run import Run, run_concurrently
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT, Warehouse

EXPIRED_TABLE = "expired_snapshots"
FREED_TABLE = "freed_files"


def plan_expiry(
    warehouse: Warehouse,
    snapshots: DataFrame,
    file_listing: DataFrame,
    cutoff: datetime,
    run: Run | None = None,
) -> DataFrame:
    """Record the snapshots to expire and the files this would free, and return totals per table."""
    run = run or Run()
    expired_table = warehouse.table(EXPIRED_TABLE, UNPARTITIONED_LAYOUT)
    freed_table = warehouse.table(FREED_TABLE, UNPARTITIONED_LAYOUT)
    run_concurrently(
        warehouse.spark,
        lambda: expired_table.rebuild(expired_snapshots(snapshots, cutoff), run),
        lambda: freed_table.rebuild(freed_files(snapshots, cutoff, file_listing), run),
    )

    def tag_with_kind(df: DataFrame, kind: str, *columns: str) -> DataFrame:
        return df.select("table_name", F.lit(kind).alias("kind"), *columns)

    def count_kind(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    return (
        tag_with_kind(snapshots, "retained")
        .union(tag_with_kind(expired_table.read(), "expired"))
        .unionByName(
            tag_with_kind(freed_table.read(), "freed", "size_bytes"),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            count_kind("expired").alias("expired_snapshots"),
            (count_kind("retained") - count_kind("expired")).alias("kept_snapshots"),
            count_kind("freed").alias("freed_files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("freed_bytes"),
        )
    )
