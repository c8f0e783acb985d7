"""Tests for exactly-once processing when a stream crashes between a table commit and its checkpoint."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from terrace.plans.corrections import LEDGER_TABLE, REJECTS_TABLE
from terrace.plans.partitions import with_partition_columns
from terrace.sources import schemas
from terrace.sources.commit_log import CREATE, CommitLog
from terrace.sources.listing import list_unused_files
from terrace.sources.storage import Folder
from terrace.sources.warehouse import DAILY_LAYOUT
from terrace.streaming import counters, tiers
from terrace.streaming.inbox import FileStreamSource
from terrace.trips import MONTH_COL
from tests.builders import (
    NOON,
    RUN,
    make_change,
    collect_sorted_column,
    delivered,
    make_df,
    simulate_restart,
    collect_sorted_rows,
    trip,
    write_parquet_file,
)


@pytest.fixture
def run_with_crash(warehouse, tmp_path, monkeypatch):
    """Run a job on two input files. For each file, crash right after writing to the given table, then restart.

    The first crash occurs before the write is recorded in the commit log, and the second after.
    """
    original_add = CommitLog.add

    def run_job(job, schema, batches, crash_after):
        def add_and_crash(log, commit, log_before_crash):
            should_crash = commit.kind != CREATE and log.location.endswith(
                f"/{crash_after}"
            )
            if log_before_crash or not should_crash:
                original_add(log, commit)
            if should_crash:
                raise ConnectionError("made-up crash")

        source = FileStreamSource(
            str(tmp_path / "inbox"), schema, str(tmp_path / "checkpoint")
        )
        for number, rows in enumerate(batches):
            write_parquet_file(tmp_path / f"inbox/{number}.parquet", rows, schema)
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(
                    CommitLog,
                    "add",
                    partialmethod(add_and_crash, log_before_crash=number > 0),
                )
                job(warehouse, source, "stream").awaitTermination()
            job(simulate_restart(warehouse), source, "stream").awaitTermination()

    return run_job


def test_ingest_writes_rows_exactly_once_after_crash(warehouse, run_with_crash):
    batches = [
        [delivered(trip()), delivered(trip(month=label))] for label in ("2024-1", None)
    ]
    run_with_crash(
        tiers.ingest_to_bronze, schemas.FEED, batches, crash_after="trips_bronze"
    )
    files_read = [
        uri.rsplit("/", 1)[1]
        for uri in collect_sorted_column(warehouse.bronze.read(), "_source_uri")
    ]
    assert files_read == ["0.parquet", "1.parquet"]
    assert collect_sorted_column(
        warehouse.table(tiers.MALFORMED_TABLE).read(), MONTH_COL
    ) == [None, "2024-1"]


def test_ingest_recovers_partially_published_batch(warehouse, tmp_path, monkeypatch):
    source = FileStreamSource(
        str(tmp_path / "inbox"), schemas.FEED, str(tmp_path / "checkpoint")
    )
    write_parquet_file(
        tmp_path / "inbox/a.parquet",
        [delivered(trip()), delivered(trip(month="2024-02"))],
        schemas.FEED,
    )
    original_move = Folder.move
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="could not move"
    ):
        patch.setattr(
            Folder,
            "move",
            lambda folder, src, dst: "=2024-02" not in dst
            and original_move(folder, src, dst),
        )
        tiers.ingest_to_bronze(warehouse, source, "stream").awaitTermination()
    tiers.ingest_to_bronze(warehouse, source, "stream").awaitTermination()
    assert collect_sorted_column(warehouse.bronze.read(), MONTH_COL) == [
        "2024-01",
        "2024-02",
    ]
    assert (
        list_unused_files(warehouse.bronze).isEmpty()
        and warehouse.bronze.log.latest().table_rows == 2
    )


def test_ingest_processes_late_file_with_old_modification_time(warehouse, tmp_path):
    source = FileStreamSource(
        str(tmp_path / "inbox"), schemas.FEED, str(tmp_path / "checkpoint")
    )
    for name, modified_at in (
        ("prompt", datetime(2024, 6, 1)),
        ("late", datetime(2024, 2, 1)),
    ):
        path = tmp_path / f"inbox/{name}.parquet"
        write_parquet_file(path, [delivered(trip())], schemas.FEED)
        os.utime(path, (modified_at.timestamp(),) * 2)
        tiers.ingest_to_bronze(warehouse, source, "stream").awaitTermination()
    assert warehouse.bronze.read().count() == 2


@pytest.mark.usefixtures("delivery_size")
def test_live_silver_keeps_latest_valid_records_after_crash(warehouse, run_with_crash):
    newer = datetime(2024, 3, 1)
    older = datetime(2024, 1, 1)
    batches = [
        [trip(1), trip(2), trip(3, "2024-02"), trip(4, total_amount=0.0)],
        [
            trip(1, total_amount=5.0, _ingested_at=newer),
            trip(2, total_amount=99.0, _ingested_at=older),
            trip(pickup_ts=None),
        ],
    ]
    run_with_crash(
        tiers.promote_to_live_silver,
        schemas.BRONZE,
        batches,
        crash_after=tiers.LIVE_SILVER_TABLE,
    )
    live_table = warehouse.table(tiers.LIVE_SILVER_TABLE)
    assert collect_sorted_column(live_table.read(), "total_amount") == [5.0, 12.0, 12.0]
    assert collect_sorted_column(
        live_table.log.read().filter("kind = 'merge'"), "partitions"
    ) == [["2024-01"]]
    assert tiers.count_dropped_invalid_rows(warehouse) == 2


@pytest.mark.parametrize("crash_after", [LEDGER_TABLE, "trips_silver"])
def test_corrections_are_applied_exactly_once_after_crash(
    spark, warehouse, run_with_crash, crash_after
):
    warehouse.silver.append(make_df(spark, [trip(1), trip(2)], schemas.SILVER), RUN)
    batches = [
        [make_change(5, "delete", 1, day=9), make_change(6, None)],
        [
            make_change(1, "upsert", 1, day=2),
            make_change(2, "upsert", 2, total_amount=20.0),
            make_change(6, None),
        ],
    ]
    run_with_crash(tiers.apply_corrections, schemas.CORRECTIONS, batches, crash_after)
    assert collect_sorted_rows(
        warehouse.silver.read(), "change_id", "total_amount"
    ) == [(2, 20.0)]
    assert collect_sorted_column(
        warehouse.table(REJECTS_TABLE).read(), "change_id"
    ) == [6]


def test_zone_revenue_is_rounded_after_summing_all_batches(warehouse, run_with_crash):
    batches = [[trip(number, total_amount=10.004)] for number in (1, 2)]
    run_with_crash(
        counters.maintain_zone_revenue,
        schemas.SILVER,
        batches,
        crash_after=counters.LIVE_REVENUE_TABLE,
    )
    assert collect_sorted_rows(warehouse.table(counters.LIVE_REVENUE_TABLE).read()) == [
        (7, "2024-01", 2, 20.01, 10.0, 3.0)
    ]


def test_load_status_is_evaluated_across_all_batches(warehouse, run_with_crash):
    batches = [
        [trip(vendor_id=None)],
        [*[trip()] * 19, trip(24 * 365 * 900, _run_id="ahead")],
    ]
    run_with_crash(
        counters.watch_loads,
        schemas.BRONZE,
        batches,
        crash_after=counters.LOAD_STATUS_TABLE,
    )
    status = collect_sorted_rows(
        warehouse.table(counters.LOAD_STATUS_TABLE).read().drop(MONTH_COL)
    )
    assert status == [("ahead", 1, 1, 0, 0, 1, False), ("load", 20, 20, 1, 0, 0, True)]


@pytest.mark.usefixtures("delivery_size")
@pytest.mark.parametrize(
    "crash_after", [counters.HOURLY_TABLE, counters.SEEN_TRIPS_TABLE]
)
def test_hourly_activity_counts_late_trips_after_future_dated_trip(
    warehouse, run_with_crash, crash_after
):
    future_trip = trip(24 * 365 * 60)
    batches = [
        [trip(), trip(), future_trip],
        [trip(month="2024-02"), trip(vendor_id=None)],
    ]
    run_with_crash(
        counters.count_hourly_activity,
        schemas.FEED,
        [map(delivered, rows) for rows in batches],
        crash_after,
    )
    hourly_counts = collect_sorted_rows(
        counters.read_hourly_activity(warehouse), "hour_start", "trip_count"
    )
    assert hourly_counts == [(NOON, 2), (future_trip["pickup_ts"], 1)]


DAYS, TRIPS_PER_DAY = 12, 10


def make_rows_for_day(make_row, day: int) -> list[dict]:
    """Build one row per trip for the given day in January."""
    return [make_row(24 * day + hour) for hour in range(TRIPS_PER_DAY)]


def upsert(number: int) -> dict:
    return make_change(number, "upsert", number)


def feed_row(number: int) -> dict:
    return delivered(trip(number))


@pytest.mark.parametrize(
    ("job", "schema", "table", "make", "late"),
    [
        (
            tiers.promote_to_live_silver,
            schemas.BRONZE,
            tiers.LIVE_SILVER_TABLE,
            trip,
            trip(1, total_amount=99.0),
        ),
        (
            tiers.apply_corrections,
            schemas.CORRECTIONS,
            "trips_silver",
            upsert,
            make_change(999, "delete"),
        ),
        (
            counters.count_hourly_activity,
            schemas.FEED,
            counters.HOURLY_TABLE,
            feed_row,
            feed_row(11),
        ),
    ],
    ids=["live silver", "corrections", "hourly activity"],
)
def test_time_ordered_batches_have_low_write_amplification(
    spark, warehouse, tmp_path, job, schema, table, make, late
):
    silver_df = make_df(
        spark,
        [row for day in range(DAYS) for row in make_rows_for_day(trip, day)],
        schemas.SILVER,
    )
    warehouse.table("trips_silver", DAILY_LAYOUT).append(
        with_partition_columns(silver_df, DAILY_LAYOUT), RUN
    )
    for day in range(DAYS):
        path = tmp_path / f"inbox/{day:02d}.parquet"
        write_parquet_file(
            path, make_rows_for_day(make, day) + [late] * (day in (5, 9)), schema
        )
        os.utime(path, (NOON.timestamp() + day,) * 2)

    source = FileStreamSource(
        str(tmp_path / "inbox"), schema, str(tmp_path / "checkpoint"), files_per_batch=1
    )
    job(warehouse, source, "stream").awaitTermination()
    rows_per_commit = collect_sorted_column(
        warehouse.table(table).log.read().filter("run_id = 'stream'"), "added_rows"
    )
    assert (
        len(rows_per_commit) >= DAYS
        and DAYS * TRIPS_PER_DAY <= sum(rows_per_commit) <= (DAYS + 1) * TRIPS_PER_DAY
    )
