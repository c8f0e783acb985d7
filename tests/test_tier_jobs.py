"""Integration tests for the bronze, silver and gold jobs, run individually and end to end against a real warehouse."""

from __future__ import annotations

from datetime import datetime

import pytest

from terrace.functions.months import MalformedMonthError, month_range
from terrace.operators.gate import QualityGateError
from terrace.operators.schema import SchemaMismatchError
from terrace.plans import data_tests, gold, maintenance, silver
from terrace.plans.backfill import (
    Tier,
    TierRowCounts,
    backfill,
    run_month,
    get_tier_status,
)
from terrace.plans.bronze import ingest_month, ingest_months
from terrace.plans.duration_summaries import (
    quarterly_durations,
    store_duration_summaries,
)
from terrace.plans.refresh import refresh_stale_months
from terrace.sources import schemas
from terrace.sources.commit_log import CommitLog
from terrace.sources.landing import MonthlyFiles
from terrace.sources.listing import list_live_files
from terrace.sources.table import Table
from terrace.trips import MONTH_COL
from tests.awkward_exports import LEGACY_SCHEMA
from tests.builders import (
    NOON,
    RERUN,
    RUN,
    collect_sorted_column,
    delivered,
    make_df,
    write_monthly_files,
    make_warehouse,
    simulate_restart,
    collect_sorted_rows,
    trip,
    write_parquet_file,
)

JANUARY, FEBRUARY, MARCH = MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture
def source(spark, tmp_path):
    """January has a duplicate and an invalid row, February fails two quality checks, and March is clean."""
    return write_monthly_files(
        tmp_path / "landing",
        {
            JANUARY: [
                trip(1),
                trip(1),
                trip(2, total_amount=7.25, pickup_location_id=None),
                trip(3, trip_distance=0.0),
            ],
            FEBRUARY: [trip(4, vendor_id=None), trip(5, total_amount=0.005)],
            MARCH: [trip(6)],
        },
    )


def test_malformed_month_is_rejected_before_reading_data(warehouse):
    missing_source = MonthlyFiles("/no/such/place/{month}")
    jobs = [
        lambda month: ingest_month(warehouse, missing_source, month),
        lambda month: silver.promote_month(warehouse, month),
        lambda month: gold.build_gold(warehouse, [month]),
        lambda month: run_month(warehouse, missing_source, month),
    ]
    for job in jobs:
        with pytest.raises(MalformedMonthError):
            job("2024-1")


def test_location_template_requires_month_placeholder():
    with pytest.raises(ValueError, match="lacks"):
        MonthlyFiles("/landing/trips.parquet")


def test_ingest_adds_lineage_columns_and_overwrites_unless_append_is_set(
    warehouse, source
):
    assert ingest_month(warehouse, source, MARCH, RUN).rows == 1
    lineage = collect_sorted_rows(
        warehouse.bronze.read(), "_source_uri", "_run_id", "_ingested_at", MONTH_COL
    )
    assert lineage == [(source.location(MARCH), RUN.run_id, RUN.clock, MARCH)]

    for _ in range(2):
        ingest_month(warehouse, source, MARCH, append=True)
    assert len(set(collect_sorted_column(warehouse.bronze.read(), "_run_id"))) == 3
    ingest_month(warehouse, source, MARCH, RERUN)
    assert collect_sorted_column(warehouse.bronze.read(), "_run_id") == [RERUN.run_id]


def test_mixed_schema_versions_require_type_widening_to_reach_silver(
    warehouse, source, tmp_path
):
    legacy = {
        "VendorID": " 2",
        "PassengerCount": "1.0",
        "TripDistance": ".5",
        "TotalAmount": "9",
        "TipAmount": 1.0,
    }
    write_parquet_file(
        tmp_path / "landing/trips_2022-12.parquet",
        [{**delivered(trip()), **legacy}],
        LEGACY_SCHEMA,
    )
    with pytest.raises(SchemaMismatchError):
        ingest_months(warehouse, source, ["2022-12", MARCH], RUN)

    result = ingest_months(warehouse, source, ["2022-12", MARCH], RUN, widen=True)
    assert result.collisions == {"tip_amount": ["TipAmount", "tip_amount"]}
    silver.promote_months(warehouse, run=RUN)
    promoted = collect_sorted_rows(
        warehouse.silver.read(), "vendor_id", "passenger_count", "total_amount"
    )
    assert promoted == [(1, 2, 12.0), (2, 1, 9.0)]


def test_silver_preserves_column_types_when_bronze_is_widened_to_string(
    spark, warehouse
):
    warehouse.silver.append(make_df(spark, [trip(tip_amount=1.5)], schemas.SILVER), RUN)
    str_schema = schemas.BRONZE.replace("tip_amount double", "tip_amount string")
    silver.promote_month(
        warehouse,
        MARCH,
        RUN,
        bronze=make_df(spark, [trip(month=MARCH, tip_amount="2.5")], str_schema),
    )
    assert collect_sorted_column(warehouse.silver.read(), "tip_amount") == [1.5, 2.5]


def test_promotion_reports_dropped_rows_and_is_idempotent(warehouse, source):
    ingest_month(warehouse, source, JANUARY, RUN)
    for run in (RUN, RERUN):
        promotion = silver.promote_month(warehouse, JANUARY, run)
        assert (promotion.kept_rows, promotion.dropped_rows, promotion.dropped_pct) == (
            2,
            2,
            50.0,
        )
        assert (
            collect_sorted_column(warehouse.silver.read(), "_silver_run_id")
            == [run.run_id] * 2
        )


def test_blocked_month_preserves_existing_rows_and_reports_all_violations(
    spark, warehouse, source
):
    warehouse.silver.append(
        make_df(spark, [trip(9, FEBRUARY), trip(9, MARCH)], schemas.SILVER), RUN
    )
    ingest_month(warehouse, source, FEBRUARY, RUN)
    with pytest.raises(QualityGateError) as exc_info:
        silver.promote_month(warehouse, FEBRUARY, RUN)
    assert [v.check for v in exc_info.value.violations] == [
        "null_rate(vendor_id)",
        "value_range(total_amount)",
    ]
    with pytest.raises(QualityGateError, match="not_empty"):
        silver.promote_month(warehouse, MARCH, RERUN)

    assert warehouse.silver.log.count() == 1
    assert collect_sorted_rows(warehouse.violations.read(), MONTH_COL, "run_id") == [
        (FEBRUARY, "first")
    ] * 2 + [(MARCH, "second")]


def test_quarantine_rerun_overwrites_both_tables(spark, warehouse, source):
    ingest_month(warehouse, source, JANUARY, RUN)
    assert silver.quarantine_invalid_rows(warehouse) == {
        silver.VALID_TABLE: 3,
        silver.QUARANTINE_TABLE: 1,
    }
    silver.quarantine_invalid_rows(
        warehouse, bronze=make_df(spark, [trip(month=MARCH)], schemas.BRONZE)
    )
    assert collect_sorted_column(
        warehouse.table(silver.VALID_TABLE).read(), MONTH_COL
    ) == [MARCH]
    assert warehouse.table(silver.QUARANTINE_TABLE).read().isEmpty()


def test_run_month_builds_gold_only_when_quality_gate_passes(warehouse, source):
    with pytest.raises(QualityGateError):
        run_month(warehouse, source, FEBRUARY, RUN)
    assert warehouse.table_names() == ["gate_violations", "trips_bronze"]

    assert run_month(warehouse, source, run=RUN) == TierRowCounts(
        bronze=4, silver=2, gold=gold.MartRowCounts(2, 2)
    )
    assert collect_sorted_rows(gold.read_marts(warehouse)) == [
        (None, JANUARY, 1, 7.25, 7.25, 3.0, 10.0, 10.0, 10.0),
        (7, JANUARY, 1, 12.0, 12.0, 3.0, 10.0, 10.0, 10.0),
    ]


def test_rebuild_drops_groups_missing_from_silver_and_replaces_staging_view(
    spark, warehouse
):
    gold.rebuild_marts(
        warehouse,
        silver=make_df(
            spark, [trip(month=MARCH, pickup_location_id=1)], schemas.SILVER
        ),
    )
    trips = [trip(dropoff_ts=NOON.replace(minute=minutes)) for minutes in (15, 21)]
    gold.rebuild_marts(warehouse, silver=make_df(spark, trips, schemas.SILVER))
    assert collect_sorted_rows(warehouse.durations.read()) == [
        (7, JANUARY, 2, 15.0, 21.0, 21.0)
    ]
    assert collect_sorted_rows(warehouse.revenue.read()) == [
        (7, JANUARY, 2, 24.0, 12.0, 3.0)
    ]
    assert collect_sorted_column(
        spark.table(gold.STAGING_VIEW), "duration_minutes"
    ) == [15.0, 21.0]


def test_rebuild_uses_its_own_input_when_staging_view_is_replaced_concurrently(
    spark, warehouse, monkeypatch
):
    input_df, other_df = (
        make_df(spark, [trip(month=month)], schemas.SILVER)
        for month in (JANUARY, MARCH)
    )
    create_view = type(input_df).createOrReplaceTempView
    monkeypatch.setattr(
        type(input_df),
        "createOrReplaceTempView",
        lambda _, name: create_view(other_df, name),
    )
    gold.rebuild_marts(warehouse, silver=input_df)
    assert collect_sorted_column(warehouse.revenue.read(), MONTH_COL) == [JANUARY]


def test_all_data_tests_run_and_report_failing_rows(spark, warehouse):
    warehouse.silver.append(
        make_df(
            spark, [trip(total_amount=-1.0), trip(pickup_location_id=1)], schemas.SILVER
        ),
        RUN,
    )
    gold.rebuild_marts(warehouse)
    assert collect_sorted_column(
        spark.table(f"{warehouse.namespace}.{gold.STAGING_VIEW}"), "duration_minutes"
    ) == [10.0, 10.0]
    invalid_percentiles_df = warehouse.durations.read().replace(
        10.0, 99.0, subset=["p50_minutes"]
    )
    warehouse.durations.rebuild(invalid_percentiles_df, RERUN)

    report = data_tests.run_mart_tests(warehouse)
    assert report.results.count() == 11
    assert list(map(str, report.error().violations)) == [
        "zone_duration_percentiles.percentile_order: 2 failing row(s)",
        "zone_revenue.revenue_nonnegative: 1 failing row(s)",
    ]
    assert collect_sorted_column(
        report.failing_rows("zone_revenue", "revenue_nonnegative"), "pickup_location_id"
    ) == [7]


def test_backfill_matches_monthly_runs_and_is_idempotent(
    spark, warehouse, source, tmp_path
):
    report = backfill(
        warehouse, source, [MARCH, "2024-2", None, *MONTHS], RERUN, months_per_wave=2
    )
    assert (report.gold, report.blocked, report.malformed) == (
        [JANUARY, MARCH],
        [FEBRUARY],
        ["2024-2", None],
    )
    assert backfill(warehouse, source, MONTHS, RUN).bronze == MONTHS

    baseline = make_warehouse(spark, tmp_path / "stepwise")
    run_month(baseline, source, JANUARY, RUN)
    run_month(baseline, source, MARCH, RUN)
    with pytest.raises(QualityGateError):
        run_month(baseline, source, FEBRUARY, RUN)
    for tier in ("bronze", "silver", "revenue", "durations"):
        assert collect_sorted_rows(
            getattr(warehouse, tier).read()
        ) == collect_sorted_rows(getattr(baseline, tier).read())


@pytest.mark.parametrize("commits_before_crash", range(5))
def test_backfill_resumes_after_a_crash_at_any_commit(
    warehouse, source, monkeypatch, commits_before_crash
):
    original_add, commits = CommitLog.add, []

    def add_until_crash(log, commit):
        if len(commits) == commits_before_crash:
            raise ConnectionError("made-up crash")
        original_add(log, commit)
        commits.append(commit)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "add", add_until_crash)
        backfill(warehouse, source, MONTHS, RUN, name="history")

    reopened = simulate_restart(warehouse)
    assert backfill(reopened, source, MONTHS, RERUN, name="history").blocked == [
        FEBRUARY
    ]
    expected_run_ids = [[RUN.run_id]] * commits_before_crash + [[RERUN.run_id]] * (
        5 - commits_before_crash
    )
    if commits_before_crash == 4:
        # Gold is incomplete until both marts are committed, so the rerun rebuilds both.
        expected_run_ids[3] = [RUN.run_id, RERUN.run_id]
    tables_in_commit_order = (
        reopened.bronze,
        reopened.violations,
        reopened.silver,
        reopened.revenue,
        reopened.durations,
    )
    assert [
        collect_sorted_column(table.log.read(), "run_id")
        for table in tables_in_commit_order
    ] == expected_run_ids
    counts = collect_sorted_rows(
        get_tier_status(reopened), MONTH_COL, "bronze_rows", "silver_rows", "gold_trips"
    )
    assert counts == [(JANUARY, 4, 2, 2), (FEBRUARY, 2, 0, 0), (MARCH, 1, 1, 1)]


def test_stop_after_defers_remaining_tiers_and_months_to_next_run(warehouse, source):
    first = backfill(warehouse, source, MONTHS, RUN, stop_after=(FEBRUARY, Tier.BRONZE))
    assert (first.bronze, first.silver, first.gold, first.blocked) == (
        [JANUARY, FEBRUARY],
        [JANUARY],
        [JANUARY],
        [],
    )
    second = backfill(
        simulate_restart(warehouse), source, MONTHS, RERUN, name=RUN.run_id
    )
    assert (second.bronze, second.silver, second.gold, second.blocked) == (
        [MARCH],
        [MARCH],
        [MARCH],
        [FEBRUARY],
    )


def test_large_and_small_months_are_promoted_together(warehouse, source, monkeypatch):
    monkeypatch.setattr(silver, "LARGE_MONTH_ROWS", 3)
    ingest_months(warehouse, source, MONTHS, RUN)
    assert [
        promotion.kept_rows for promotion in silver.promote_months(warehouse, run=RUN)
    ] == [2, 2, 1]
    assert collect_sorted_column(warehouse.silver.read(), MONTH_COL) == [
        JANUARY,
        JANUARY,
        MARCH,
    ]
    assert collect_sorted_column(list_live_files(warehouse.silver), "partition") == [
        JANUARY,
        MARCH,
    ]


def test_long_month_range_is_promoted_in_batches(spark, warehouse):
    months = month_range("2023-01", "2024-02")
    bronze_df = make_df(spark, [trip(month=month) for month in months], schemas.BRONZE)
    assert [
        promotion.month
        for promotion in silver.promote_months(warehouse, run=RUN, bronze=bronze_df)
    ] == months
    assert collect_sorted_rows(
        warehouse.silver.log.read(), "table_rows", "added_rows"
    ) == [(12, 12), (14, 2)]


def test_refresh_builds_missing_gold_after_interrupted_run(warehouse, source):
    ingest_month(warehouse, source, MARCH, RUN)
    silver.promote_month(warehouse, MARCH, RUN)
    for _ in range(2):
        assert refresh_stale_months(warehouse, RERUN) == {MARCH: "current"}
    assert (
        collect_sorted_column(gold.read_marts(warehouse), MONTH_COL),
        warehouse.revenue.log.count(),
    ) == ([MARCH], 1)


def test_refresh_reprocesses_only_months_with_a_newer_load(warehouse, source, tmp_path):
    ingest_months(warehouse, source, MONTHS, RUN)
    assert refresh_stale_months(warehouse, RUN) == {
        JANUARY: "refreshed",
        FEBRUARY: "blocked",
        MARCH: "refreshed",
    }

    ingest_month(
        warehouse,
        write_monthly_files(tmp_path / "late", {MARCH: [trip(7)]}),
        MARCH,
        RERUN,
        append=True,
    )
    assert refresh_stale_months(warehouse, RERUN) == {
        JANUARY: "current",
        FEBRUARY: "blocked",
        MARCH: "refreshed",
    }
    for table in (warehouse.silver, warehouse.revenue, warehouse.durations):
        assert table.log.latest().partitions == [MARCH]
    assert collect_sorted_column(warehouse.revenue.read([MARCH]), "trip_count") == [2]


def test_refresh_without_stale_months_skips_table_reads_even_after_compaction(
    spark, warehouse, source, monkeypatch
):
    monkeypatch.setattr(
        silver,
        "to_silver",
        lambda *args, original=silver.to_silver: original(*args).repartition(2),
    )
    backfill(warehouse, source, [JANUARY], RUN)
    assert maintenance.compact(warehouse.silver) == [JANUARY]
    monkeypatch.setattr(Table, "read", lambda *_: pytest.fail("a table was read"))
    assert refresh_stale_months(warehouse, RERUN) == {JANUARY: "current"}
    assert warehouse.revenue.log.count() == 1


def test_to_silver_cleans_trips_without_lineage_and_assigns_given_month(spark):
    schema = (
        schemas.BRONZE.partition("_source_uri")[0].replace("_ntz", "")
        + f"{MONTH_COL} string, remark string"
    )
    trips = [
        trip(remark="first"),
        trip(month=MARCH, total_amount=20.0, remark="dearer"),
        trip(1, total_amount=0.0),
    ]
    cleaned_df = silver.to_silver(make_df(spark, trips, schema), RUN, FEBRUARY)
    assert collect_sorted_rows(cleaned_df, MONTH_COL, "remark", "_silver_run_id") == [
        (FEBRUARY, "dearer", RUN.run_id)
    ]
    assert collect_sorted_rows(
        silver.to_silver(cleaned_df, RUN, FEBRUARY)
    ) == collect_sorted_rows(cleaned_df)


def test_one_month_of_duration_summaries_can_be_overwritten(spark, warehouse):
    store_duration_summaries(
        warehouse, silver=make_df(spark, [trip(), trip(month=MARCH)], schemas.SILVER)
    )
    longer_trips = [
        trip(month=MARCH, vendor_id=vendor, dropoff_ts=datetime(2024, 1, 10, 13))
        for vendor in (1, 2)
    ]
    assert (
        store_duration_summaries(
            warehouse, [MARCH], silver=make_df(spark, longer_trips, schemas.SILVER)
        )
        == 1
    )
    assert collect_sorted_rows(quarterly_durations(warehouse)) == [
        (7, "2024-Q1", 3, 60.0, 60.0, 60.0)
    ]
