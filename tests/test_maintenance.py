"""Tests for compaction, rollback, layout changes and sort order validation."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrace.operators.bounded import rows_per_label
from terrace.plans import maintenance
from terrace.sources import schemas
from terrace.sources.layout import Layout
from terrace.sources.listing import list_live_files
from terrace.sources.table import Table
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT
from terrace.trips import MONTH_COL, PICKUP_MONTH, pickup_month
from tests.builders import (
    RUN,
    collect_sorted_column,
    make_df,
    simulate_restart,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def bronze(spark, warehouse):
    """Seed bronze with three January batches of two identical rows each, and one later February batch."""
    january_batches = [
        [trip(day, _ingested_at=datetime(2024, 2, day))] * 2 for day in (1, 2, 3)
    ]
    for batch in (
        *january_batches,
        [trip(month="2024-02", _ingested_at=datetime(2024, 3, 1))],
    ):
        warehouse.bronze.append(make_df(spark, batch, schemas.BRONZE), RUN)
    return warehouse.bronze


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(bronze):
    rows_before = collect_sorted_rows(bronze.read())
    assert maintenance.compact(bronze) == ["2024-01"]
    assert collect_sorted_column(list_live_files(bronze), "partition") == [
        "2024-01",
        "2024-02",
    ]
    assert collect_sorted_rows(bronze.read()) == rows_before
    assert maintenance.compact(bronze) == []
    assert bronze.log.count() == 5


def test_compaction_interrupted_between_partitions_preserves_all_rows(
    spark, warehouse, bronze, monkeypatch
):
    bronze.append(make_df(spark, [trip(month="2024-02")], schemas.BRONZE), RUN)
    rows_before = collect_sorted_rows(bronze.read())
    original_publish = bronze.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(bronze, "publish", publish_and_crash)
    with pytest.raises(ConnectionError):
        maintenance.compact(bronze)
    reopened_table = simulate_restart(warehouse).bronze
    assert collect_sorted_rows(reopened_table.read()) == rows_before
    assert len(maintenance.compact(reopened_table)) == 1
    assert collect_sorted_rows(reopened_table.read()) == rows_before


def test_large_partition_is_compacted_into_several_files(spark, warehouse):
    table = warehouse.table("noise", UNPARTITIONED_LAYOUT)
    target_bytes = 400_000
    table.append(
        spark.range(200_000, numPartitions=30).select(F.xxhash64("id").alias("x")), RUN
    )
    maintenance.compact(table, target_bytes=target_bytes)
    file_sizes = collect_sorted_column(list_live_files(table), "length")
    assert 1 < len(file_sizes) <= math.ceil(sum(file_sizes) / (target_bytes / 2))
    assert table.read().distinct().count() == 200_000


def test_rewrites_that_lose_or_change_rows_are_not_published(bronze, monkeypatch):
    original_stage = Table.stage
    commit_before = bronze.log.latest()
    monkeypatch.setattr(
        Table,
        "stage",
        lambda table, df, partitions: original_stage(table, df.fillna(0.0), partitions),
    )
    with pytest.raises(maintenance.VerificationError):
        maintenance.compact(bronze)
    monkeypatch.setattr(
        Table,
        "stage",
        lambda table, df, **kwargs: original_stage(table, df.distinct(), **kwargs),
    )
    with pytest.raises(maintenance.VerificationError):
        maintenance.change_layout(
            bronze, bronze.read(), Layout(partition_by=("vendor_id",))
        )
    assert bronze.log.latest() == commit_before


def test_rollback_rewrites_only_affected_partitions(warehouse, bronze):
    assert maintenance.roll_back_bronze(warehouse, datetime(2024, 2, 3)) == ["2024-02"]
    assert bronze.log.latest().partitions == ["2024-02"]
    assert maintenance.roll_back_bronze(warehouse, datetime(2024, 2, 2)) == ["2024-01"]
    assert maintenance.roll_back_bronze(warehouse, datetime(2024, 2, 2)) == []
    assert rows_per_label(bronze.read(), MONTH_COL) == {"2024-01": 4}


def test_change_layout_repartitions_table_in_place(bronze):
    new_layout = Layout(partition_by=(PICKUP_MONTH,))
    assert (
        maintenance.change_layout(
            bronze, bronze.read().select("*", pickup_month()), new_layout
        )
        == 7
    )
    assert (
        bronze.definition().layout,
        rows_per_label(bronze.read(), PICKUP_MONTH),
    ) == (new_layout, {"2024-01": 7})


def test_out_of_order_rows_are_flagged_across_block_boundaries(spark, warehouse):
    table = warehouse.table("saw", UNPARTITIONED_LAYOUT)
    sorted_layout = Layout(sort_by=("x",))
    sawtooth_df = spark.range(5 * 2048, numPartitions=1).select(
        F.nullif(F.col("id") % 2048, F.lit(0)).alias("x")
    )
    unsorted_write = table.stage(sawtooth_df, partitions=None)
    table.publish(
        replace(
            unsorted_write,
            definition=replace(unsorted_write.definition, layout=sorted_layout),
        ),
        RUN,
    )
    flagged_df = maintenance.flag_out_of_order_rows(table)
    assert (flagged_df.count(), flagged_df.filter("out_of_order").count()) == (
        5 * 2048,
        4,
    )

    table.rebuild(sawtooth_df, RUN)
    assert maintenance.flag_out_of_order_rows(table).filter("out_of_order").isEmpty()
