"""Tests for merging corrections into silver and restating revenue."""

from __future__ import annotations

from datetime import datetime

import pytest

from terrace.operators.gate import QualityGateError
from terrace.plans import corrections, gold
from terrace.plans.corrections import MergeResult, merge_corrections
from terrace.plans.refresh import refresh_stale_months
from terrace.plans.restatement import restate_revenue
from terrace.plans.silver import promote_month
from terrace.reports.marts import zone_revenue
from terrace.reports.previews import correction_outcomes
from terrace.run import Run
from terrace.sources import schemas
from terrace.trips import MONTH_COL
from tests.builders import (
    RERUN,
    RUN,
    make_change,
    collect_sorted_column,
    make_df,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def changes(spark, warehouse):
    """Seed silver with four trips and return a factory for corrections DataFrames."""
    trips = [
        trip(1, tip_amount=2.0),
        trip(2, pickup_location_id=None),
        trip(3),
        trip(4, "2024-02"),
    ]
    warehouse.silver.append(make_df(spark, trips, schemas.SILVER), Run("copy"))
    return lambda *rows: make_df(spark, rows, schemas.CORRECTIONS)


@pytest.mark.usefixtures("delivery_size")
def test_merge_applies_valid_changes_and_rejects_invalid_ones(warehouse, changes):
    invalid_change = make_change(5, "void", 3)
    batch_df = changes(
        make_change(1, "upsert", 1, total_amount=20.0, fare_amount=None),
        make_change(2, "delete", 2, pickup_location_id=None, total_amount=None),
        make_change(3, "upsert", 9, total_amount=30.0),
        make_change(4, "delete", 8, month="2024-02"),
        invalid_change,
        invalid_change,
        make_change(6, "upsert", 3, month="2024-1", passenger_count=0),
    )
    assert merge_corrections(warehouse, batch_df, RUN) == MergeResult(
        1, 1, 1, months=["2024-01"], set_aside=2
    )
    assert warehouse.silver.log.latest().partitions == ["2024-01"]
    january_df = warehouse.silver.read(["2024-01"])
    assert collect_sorted_rows(
        january_df, "change_id", "total_amount", "fare_amount", "tip_amount", "_run_id"
    ) == [
        (None, 12.0, 12.0, None, "load"),
        (1, 20.0, None, 2.0, "load"),
        (3, 30.0, 12.0, None, RUN.run_id),
    ]

    assert merge_corrections(warehouse, batch_df, RERUN) == MergeResult(months=[])
    assert warehouse.silver.log.latest().run_id == RUN.run_id
    rejects = collect_sorted_rows(
        warehouse.table(corrections.REJECTS_TABLE).read(), "change_id", "reasons"
    )
    assert rejects == [(5, "kind_known"), (6, "month_well_formed,passengers_min")]


def test_late_arriving_changes_do_not_overwrite_newer_ones(warehouse, changes):
    merge_corrections(
        warehouse,
        changes(
            make_change(2, "delete", 1, day=5),
            make_change(4, "upsert", 3, total_amount=40.0),
        ),
    )
    late_batch_df = changes(
        make_change(9, "upsert", 1, day=4), make_change(3, "delete", 3)
    )
    assert merge_corrections(warehouse, late_batch_df) == MergeResult(months=[])
    assert (
        merge_corrections(
            warehouse, changes(make_change(1, "upsert", 1, day=6))
        ).inserted
        == 1
    )


def test_refresh_detects_stale_month_after_merge_and_preserves_corrections(
    spark, warehouse, changes
):
    merge_corrections(
        warehouse,
        changes(make_change(1, "upsert", 9), make_change(2, "delete", 1)),
        RUN,
    )
    reloaded_df = make_df(
        spark,
        [trip(number, _ingested_at=datetime(2024, 6, 1)) for number in (1, 5)],
        schemas.BRONZE,
    )
    assert (
        refresh_stale_months(warehouse, RERUN, bronze=reloaded_df)["2024-01"]
        == "refreshed"
    )
    assert collect_sorted_rows(
        warehouse.silver.read(["2024-01"]), "change_id", "pickup_ts"
    ) == [
        (None, trip(5)["pickup_ts"]),
        (1, trip(9)["pickup_ts"]),
    ]
    assert (
        merge_corrections(
            warehouse, changes(make_change(1, "upsert", 9), make_change(2, "delete", 1))
        )
        == MergeResult()
    )


def test_restated_mart_matches_full_rebuild(warehouse, changes):
    gold.rebuild_marts(warehouse)
    batch_df = changes(
        make_change(1, "upsert", 1, trip_distance=5.0),
        make_change(2, "delete", 2, pickup_location_id=None),
        make_change(3, "upsert", 9, month="2024-03"),
    )
    restated = collect_sorted_rows(restate_revenue(warehouse, batch_df))
    assert restated == [
        (None, "2024-01", 1, 0, 12.0, 0.0),
        (7, "2024-03", 0, 1, 0.0, 12.0),
    ]
    assert warehouse.revenue.log.latest().partitions == ["2024-01", "2024-03"]

    merge_corrections(warehouse, batch_df)
    assert restate_revenue(warehouse, changes(make_change(0, "delete", 1))).isEmpty()
    assert collect_sorted_rows(warehouse.revenue.read()) == collect_sorted_rows(
        zone_revenue(warehouse.silver.read())
    )
    assert collect_sorted_column(warehouse.revenue.read(), MONTH_COL) == [
        "2024-01",
        "2024-02",
        "2024-03",
    ]


@pytest.mark.usefixtures("delivery_size")
def test_merge_changes_only_trips_in_batch_regardless_of_batch_size(
    spark, warehouse, changes
):
    merge_corrections(warehouse, changes(make_change(1, "delete", 1)))
    warehouse.silver.replace(
        make_df(spark, [trip(1), trip(2)], schemas.SILVER), ["2024-01"], RUN, widen=True
    )
    result = merge_corrections(
        warehouse, changes(make_change(2, "upsert", 2, total_amount=20.0))
    )
    assert result == MergeResult(updated=1, months=["2024-01"])
    assert collect_sorted_column(
        warehouse.silver.read(["2024-01"]), "total_amount"
    ) == [12.0, 20.0]


@pytest.mark.usefixtures("delivery_size")
def test_promotion_preserves_corrections_in_single_commit(spark, warehouse, changes):
    merge_corrections(
        warehouse,
        changes(
            make_change(1, "delete", 1), make_change(2, "upsert", 9, total_amount=30.0)
        ),
    )
    commit_count = warehouse.silver.log.count()
    promote_month(
        warehouse,
        "2024-01",
        RUN,
        bronze=make_df(spark, [trip(1), trip(3)], schemas.BRONZE),
    )
    assert warehouse.silver.log.count() == commit_count + 1
    assert collect_sorted_column(warehouse.silver.read(["2024-01"]), "pickup_ts") == [
        trip(3)["pickup_ts"],
        trip(9)["pickup_ts"],
    ]
    with pytest.raises(QualityGateError, match="not_empty"):
        promote_month(
            warehouse, "2024-01", RUN, bronze=make_df(spark, [], schemas.BRONZE)
        )


def test_restatements_are_cumulative(warehouse, changes):
    gold.rebuild_marts(warehouse)
    assert collect_sorted_rows(
        restate_revenue(warehouse, changes(make_change(1, "delete", 1)))
    ) == [(7, "2024-01", 2, 1, 24.0, 12.0)]
    restated_df = restate_revenue(
        warehouse, changes(make_change(2, "upsert", 3, total_amount=20.0))
    )
    assert collect_sorted_rows(restated_df) == [(7, "2024-01", 1, 1, 12.0, 20.0)]


def test_preview_matches_merge_result(warehouse, changes):
    applied_change = make_change(1, "delete", 1, day=9)
    merge_corrections(warehouse, changes(applied_change))
    batch_df = changes(
        applied_change,
        make_change(2, "upsert", 1),
        *[make_change(3, "upsert", 3)] * 2,
        make_change(4, "upsert", 9),
        make_change(5, "delete", 2, pickup_location_id=None),
        make_change(6, "void"),
    )
    ledger_df = warehouse.table(corrections.LEDGER_TABLE).read()
    [preview] = correction_outcomes(
        warehouse.silver.read(), batch_df, ledger_df
    ).collect()
    assert (
        preview.delivered,
        preview.redelivered,
        preview.superseded,
        preview.without_effect,
    ) == (7, 1, 1, 1)
    expected = MergeResult(
        preview.inserted,
        preview.updated,
        preview.deleted,
        ["2024-01"],
        preview.set_aside,
    )
    assert (
        merge_corrections(warehouse, batch_df)
        == expected
        == MergeResult(1, 1, 1, ["2024-01"], 1)
    )
