"""Incrementally refresh silver and gold from bronze, reprocessing only stale months."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.months import is_month
from terrace.operators.bounded import collect_small
from terrace.plans.corrections import is_from_source_file
from terrace.plans.gold import build_gold
from terrace.plans.silver import promote_months
from terrace.run import LINEAGE_METADATA_KEY, Run, run_concurrently
from terrace.sources.commit_log import APPEND, COMPACT, MERGE, REPLACE
from terrace.sources.folder_table import FolderTable
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.trips import MONTH_COL


def _latest_per_month(df: DataFrame, timestamp_col: Column) -> dict[str, datetime]:
    latest_times = collect_small(df.groupBy(MONTH_COL).agg(F.max(timestamp_col)))
    return {
        month: timestamp
        for month, timestamp in latest_times
        if is_month(month) and timestamp is not None
    }


def _find_stale_months(
    upstream: Mapping[str, datetime], downstream: Mapping[str, datetime]
) -> list[str]:
    return [
        month
        for month, timestamp in upstream.items()
        if month not in downstream or timestamp > downstream[month]
    ]


def _commits_by_month(table: Table, predicate: Column) -> DataFrame:
    return (
        table.log.read()
        .filter(predicate)
        .withColumn(MONTH_COL, F.explode("partitions"))
    )


def _read_logged_lineage_times(table: Table) -> dict[str, datetime]:
    """Return the latest lineage timestamp for each month whose live writes all recorded one in the commit log."""
    commit_number = F.col("commit_number")
    month_window = Window.partitionBy(MONTH_COL)
    writes = _commits_by_month(table, ~F.col("kind").isin(COMPACT, MERGE))
    writes = writes.withColumn(
        "replaced",
        F.max(F.when(F.col("kind") != APPEND, commit_number).otherwise(0)).over(
            month_window
        ),
    )
    lineage_time = F.col("notes")[LINEAGE_METADATA_KEY].cast("timestamp_ntz")
    live_writes = writes.filter(commit_number >= F.col("replaced")).withColumn(
        "all_noted", F.bool_and(lineage_time.isNotNull()).over(month_window)
    )
    return _latest_per_month(live_writes.filter("all_noted"), lineage_time)


def _get_lineage_times(table: Table, timestamp_col: Column) -> dict[str, datetime]:
    """Return the latest ``timestamp_col`` per month, scanning only months that the commit log does not cover."""
    if not table.exists():
        return {}
    if not isinstance(table, FolderTable):
        # External writers may modify catalog tables without updating the commit log.
        return _latest_per_month(table.read(), timestamp_col)
    table.settle()
    months = set(filter(is_month, table.labels()))
    logged_times = _read_logged_lineage_times(table)
    unlogged_months = months.difference(logged_times)
    scanned_times = (
        _latest_per_month(table.read(unlogged_months), timestamp_col)
        if unlogged_months
        else {}
    )
    return {
        month: logged_times[month] for month in months.intersection(logged_times)
    } | scanned_times


def _months_awaiting_gold(warehouse: Warehouse) -> list[str]:
    """Return months that changed in silver since their last gold build, e.g. after a crash between the two steps."""
    committed_at = F.col("committed_at")
    silver_commits = _commits_by_month(
        warehouse.silver, F.col("kind").isin(REPLACE, MERGE)
    )
    gold_commits = _commits_by_month(warehouse.durations, F.col("kind") != COMPACT)
    return _find_stale_months(
        _latest_per_month(silver_commits, committed_at),
        _latest_per_month(gold_commits, committed_at),
    )


def refresh_stale_months(
    warehouse: Warehouse, run: Run | None = None, *, bronze: DataFrame | None = None
) -> dict[str, str]:
    """Refresh silver and gold for months with data ingested since their last promotion.

    Returns a status for each month in bronze or silver: ``refreshed``, ``blocked`` by the quality gate,
    or ``current``. If this library's jobs wrote both tiers and nothing is stale, no trip data is scanned.

    :param bronze: rows to use instead of the warehouse's bronze table.
    """
    run = run or Run()
    # Ignore trips inserted by corrections: their timestamps do not reflect when the month was promoted.
    loaded_at = F.col("_ingested_at")
    promoted_at = F.when(is_from_source_file(), F.col("_silver_at"))
    load_times, promotion_times, stale_gold_months = run_concurrently(
        warehouse.spark,
        lambda: (
            _get_lineage_times(warehouse.bronze, loaded_at)
            if bronze is None
            else _latest_per_month(bronze, loaded_at)
        ),
        lambda: _get_lineage_times(warehouse.silver, promoted_at),
        lambda: _months_awaiting_gold(warehouse),
    )
    promotions = promote_months(
        warehouse, _find_stale_months(load_times, promotion_times), run, bronze=bronze
    )
    build_gold(
        warehouse,
        {
            *stale_gold_months,
            *(promotion.month for promotion in promotions if promotion.published),
        },
        run,
    )

    statuses = dict.fromkeys(sorted({*load_times, *promotion_times}), "current")
    return statuses | {
        promotion.month: "refreshed" if promotion.published else "blocked"
        for promotion in promotions
    }
