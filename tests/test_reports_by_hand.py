"""Boundary tests for reports, using small synthetic inputs and hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from terrace.queries import audits, ingestion, promotion, quality, upkeep
from terrace.sources import schemas
from terrace.trips import MONTH_COL
from tests.builders import (
    NOON,
    collect_sorted_column,
    delivered,
    collect_sorted_rows,
    trip,
    write_parquet_file,
)

SCHEMAS = {
    "trip_feed": schemas.FEED,
    "trips_bronze": schemas.BRONZE,
    "trips_silver": schemas.SILVER,
    "table_snapshots": schemas.SNAPSHOTS,
    "warehouse_files": schemas.FILE_LISTING,
}
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_parquet_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return query(spark, str(tmp_path))

    return run_query


def make_snapshot(
    snapshot_id: int,
    table_name: str,
    committed_at: datetime,
    data_files: list[str | None] | None,
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "table_name": table_name,
        "committed_at": committed_at,
        "data_files": data_files,
    }


def make_file_record(
    path: str, size_bytes: int | None, modified_at: datetime = NOON
) -> dict:
    return {
        "file_path": path,
        "table_name": "listed",
        "size_bytes": size_bytes,
        "modified_at": modified_at,
    }


def test_gate_preview_checks_month_with_no_valid_rows(run):
    outcomes_df = run(
        quality.gate_preview,
        trips_bronze=[trip(), trip(month="2024-02", total_amount=0.0)],
    )
    assert outcomes_df.count() == 14
    assert collect_sorted_rows(
        outcomes_df.filter("NOT passed"), MONTH_COL, "check_name", "total_rows"
    ) == [("2024-02", "not_empty", 0)]


def test_bronze_preview_excludes_malformed_months(run):
    feed = [
        delivered(trip(month=label)) for label in ("2024-12", "2024-13", "2024-1", None)
    ]
    assert collect_sorted_column(
        run(ingestion.feed_as_bronze, trip_feed=feed), MONTH_COL
    ) == ["2024-12"]


def test_daily_volume_passes_at_exactly_half_and_twice_baseline(run):
    daily_counts = [4] * 28 + [2, 1, 0, 8, 9]
    hours = [
        24 * day + hour
        for day, trip_count in enumerate(daily_counts)
        for hour in range(trip_count)
    ]
    trips = [trip(hour, f"{NOON + timedelta(hours=hour):%Y-%m}") for hour in hours]
    daily_rows = collect_sorted_rows(
        run(quality.gate_daily_volume, trips_silver=[*trips, trip(24 * 30, "2024-03")])
    )
    assert daily_rows[27][1:] == (4, None, "unknown")
    expected = [
        (2, 4.0, "ok"),
        (1, 4.0, "low"),
        (0, 4.0, "low"),
        (8, 4.0, "ok"),
        (9, 4.0, "high"),
    ]
    assert [row[1:] for row in daily_rows[28:]] == expected


def test_drift_of_exactly_five_percent_passes(run):
    february_trips = [trip(n, "2024-02") for n in range(18)]
    february_trips += [
        trip(18, "2024-02", total_amount=math.nan, trip_distance=1.0),
        trip(19, "2024-02", trip_distance=1.0),
    ]
    drift_df = run(
        quality.gate_distribution_drift,
        trips_silver=[trip(), *february_trips, trip(month="2024-04")],
    )
    assert collect_sorted_rows(drift_df) == [
        ("2024-02", "passenger_count", 20, 1, 0.0, True),
        ("2024-02", "total_amount", 20, 1, pytest.approx(0.05), True),
        ("2024-02", "trip_distance", 20, 1, pytest.approx(0.1), False),
    ]


def test_expiry_keeps_latest_snapshot_and_files_referenced_by_retained_snapshots(run):
    cutoff = datetime(2024, 6, 1)
    snapshots = [
        make_snapshot(
            1,
            "a",
            cutoff - ONE_MICROSECOND,
            ["freed", "freed", "unlisted", "sizeless", "shared", "reused", None],
        ),
        make_snapshot(2, "a", cutoff, ["reused"]),
        make_snapshot(3, "a", cutoff + ONE_MICROSECOND, None),
        make_snapshot(5, "b", NOON, ["shared"]),
        make_snapshot(4, "b", NOON, None),
    ]
    listing = [
        make_file_record("freed", 10),
        make_file_record("sizeless", None),
        make_file_record("shared", 200),
    ]
    expiry_df = run(
        upkeep.expire_snapshots, table_snapshots=snapshots, warehouse_files=listing
    )
    assert collect_sorted_rows(expiry_df) == [("a", 1, 2, 3, 10), ("b", 1, 1, 0, 0)]


def test_unreferenced_files_are_orphans_only_after_grace_period(run):
    cutoff = datetime(2024, 6, 28)
    snapshots = [
        make_snapshot(1, "a", NOON, ["used", "gone", None]),
        make_snapshot(2, "B", NOON, ["gone"]),
    ]
    listing = [
        make_file_record("used", 1),
        make_file_record("old", 2, cutoff - ONE_MICROSECOND),
        make_file_record("new", None, cutoff),
    ]
    assert collect_sorted_rows(
        run(
            upkeep.find_orphan_files, table_snapshots=snapshots, warehouse_files=listing
        )
    ) == [
        ("gone", "B", "missing", None),
        ("new", "listed", "recent", None),
        ("old", "listed", "orphan", 2),
    ]


def test_load_lineage_breaks_timestamp_ties_by_run_id(run):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 2, 2)
    bronze = [
        *[trip(vendor_id=None, _run_id="a")] * 2,
        trip(vendor_id=None, _run_id="B"),
        trip(vendor_id=None, _run_id="0", _ingested_at=late),
        trip(total_amount=-1.0, _run_id="0", _ingested_at=late),
    ]
    silver = [trip(_run_id="0"), trip(month="2024-02", _run_id="a")]
    assert collect_sorted_rows(
        run(audits.load_lineage_report, trips_bronze=bronze, trips_silver=silver).drop(
            MONTH_COL
        )
    ) == [
        ("0", late, 3, 2, 2, 1, 1),
        ("B", early, 1, 1, 1, 1, 0),
        ("a", early, 2, 2, 1, 0, 0),
    ]


def test_redelivery_diff_compares_rows_as_multisets(run):
    unchanged_rows = [trip(0, vendor_id=None, extra=math.nan), trip(0, vendor_id=None)]
    bronze = [
        *unchanged_rows,
        trip(1),
        trip(2),
        trip(3, store_and_fwd_flag="Y"),
        trip(5, "2023-12"),
    ]
    feed = [
        *reversed(unchanged_rows),
        trip(1),
        trip(1),
        trip(3, store_and_fwd_flag="Y "),
        trip(4),
        trip(6, "2024-02"),
    ]
    diff_df = run(
        audits.redelivery_diff, trips_bronze=bronze, trip_feed=map(delivered, feed)
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            diff_df, "pickup_ts", "difference", "stored_rows", "delivered_rows"
        )
    ]
    assert actual == [
        ("changed", 1, 2),
        ("removed", 1, 0),
        ("changed", 1, 1),
        ("added", 0, 1),
    ]


def test_revenue_bridge_reconciles_ingested_and_retained_revenue(run):
    reloaded_trip = trip(total_amount=10.005, _ingested_at=datetime(2024, 3, 1))
    bronze = [
        trip(),
        reloaded_trip,
        trip(1, total_amount=-3.0),
        trip(2, total_amount=math.nan),
        trip(3, total_amount=None),
    ]
    assert collect_sorted_rows(run(promotion.revenue_bridge, trips_bronze=bronze)) == [
        ("2024-01", 19.01, -3.0, 12.0, 10.01)
    ]
