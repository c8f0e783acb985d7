"""Compare each SQL-expressible query with its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from terrace.queries import (
    audits,
    audits_sql,
    backfills,
    backfills_sql,
    corrections,
    corrections_sql,
    expectations,
    expectations_sql,
    ingestion,
    ingestion_sql,
    marts,
    marts_sql,
    promotion,
    promotion_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import assert_tables_equal

REFERENCE_SQL_BY_QUERY = {
    ingestion.conformed_feed: ingestion_sql.CONFORMED_FEED,
    ingestion.reingest_month: ingestion_sql.LOADS_AFTER_REINGEST,
    ingestion.append_across_vintages: ingestion_sql.COLUMNS_ACROSS_SCHEMA_VERSIONS,
    ingestion.cast_declared_types: ingestion_sql.TYPED_LEGACY_FEED,
    ingestion.cast_failure_report: ingestion_sql.CAST_FAILURES,
    ingestion.month_key_conformance: ingestion_sql.MONTH_LABELS,
    promotion.bronze_month: promotion_sql.BRONZE_MONTH,
    promotion.valid_bronze_rows: promotion_sql.VALID_BRONZE_ROWS,
    promotion.bronze_as_silver: promotion_sql.BRONZE_AS_SILVER,
    promotion.clean_trips_for_month: promotion_sql.FEED_AS_ONE_SILVER_MONTH,
    promotion.promote_month_to_silver: promotion_sql.SILVER_AFTER_PROMOTION,
    promotion.promote_all_months: promotion_sql.PROMOTION_OUTCOMES,
    promotion.reject_accounting: promotion_sql.ROW_COUNT_RECONCILIATION,
    promotion.reject_reasons: promotion_sql.FAILURES_BY_RULE,
    promotion.revenue_bridge: promotion_sql.REVENUE_BRIDGE,
    promotion.quarantine_invalid_rows: promotion_sql.QUARANTINED_ROWS,
    promotion.dedup_keep_latest: promotion_sql.LATEST_RECORDS,
    backfills.run_month_end_to_end: backfills_sql.MARTS_OF_ONE_MONTH,
    backfills.backfill_all_months: backfills_sql.MARTS_OF_ALL_MONTHS,
    backfills.resume_backfill_after_stop: backfills_sql.TIERS_AFTER_RESUME,
    backfills.refresh_stale_months: backfills_sql.REFRESH_OUTCOMES,
    backfills.promote_legacy_vintage: backfills_sql.SILVER_WITH_LEGACY_FEED,
    backfills.publish_to_named_catalog: backfills_sql.CATALOG_ROWS_BY_MONTH,
    marts.staging_trips_view: marts_sql.STAGING_TRIPS,
    marts.zone_revenue: marts_sql.ZONE_REVENUE,
    marts.zone_duration_percentiles_exact: marts_sql.ZONE_DURATIONS,
    marts.build_gold_month: marts_sql.MARTS_OF_JULY_AND_AUGUST,
    marts.rebuild_marts: marts_sql.MARTS_OF_ALL_SILVER,
    marts.route_summary: marts_sql.ROUTE_SUMMARY,
    marts.district_revenue_rollup: marts_sql.DISTRICT_ROLLUP,
    marts.top_zones_by_revenue: marts_sql.TOP_ZONES,
    marts.zone_revenue_month_over_month: marts_sql.MONTH_OVER_MONTH,
    marts.zone_hourly_profile: marts_sql.HOURLY_PROFILE,
    marts.zone_rolling_revenue: marts_sql.ROLLING_REVENUE,
    quality.gate_preview: quality_sql.CLEANED_CHECK_OUTCOMES,
    quality.gate_violation_report: quality_sql.BRONZE_VIOLATIONS,
    quality.gate_configured_checks: quality_sql.DECLARED_CHECK_OUTCOMES,
    quality.gate_custom_checks: quality_sql.CUSTOM_CHECK_OUTCOMES,
    quality.gate_month_coverage: quality_sql.MONTH_COVERAGE,
    quality.gate_zone_references: quality_sql.UNKNOWN_ZONES,
    quality.gate_daily_volume: quality_sql.DAILY_VOLUME,
    quality.gate_distribution_drift: quality_sql.DISTRIBUTION_DRIFT,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.run_mart_tests: quality_sql.DATA_TEST_RESULTS,
    quality.assert_revenue_nonnegative: quality_sql.NEGATIVE_REVENUE,
    quality.approx_heavy_routes: quality_sql.HEAVY_ROUTES,
    audits.duplicate_conflicts: audits_sql.CONFLICTING_DUPLICATES,
    audits.cross_month_duplicates: audits_sql.DUPLICATES_ACROSS_MONTHS,
    audits.near_duplicate_clusters: audits_sql.RESENT_TRIP_CLUSTERS,
    audits.redelivery_diff: audits_sql.REDELIVERY_CHANGES,
    audits.tier_reconcile: audits_sql.TIER_RECONCILIATION,
    audits.mart_reconcile: audits_sql.MART_RECONCILIATION,
    audits.load_lineage_report: audits_sql.LOAD_LINEAGE,
    audits.late_rows_report: audits_sql.LATENESS,
    corrections.correction_outcomes: corrections_sql.CORRECTION_OUTCOMES,
    corrections.merge_trip_corrections: corrections_sql.CORRECTED_TRIPS,
    corrections.repromote_keeps_corrections: corrections_sql.CORRECTED_TRIPS_AFTER_PROMOTION,
    corrections.revenue_restatement: corrections_sql.RESTATED_METRICS,
    upkeep.append_sorted: upkeep_sql.SORTED_TABLE_SUMMARY,
    upkeep.commit_audit: upkeep_sql.COMMIT_LOG,
    upkeep.rollback_bronze: upkeep_sql.MONTHS_AFTER_ROLLBACK,
    upkeep.repartition_by_pickup_month: upkeep_sql.PICKUP_MONTH_SUMMARY,
    upkeep.snapshot_counts: upkeep_sql.SNAPSHOT_COUNTS,
    upkeep.snapshot_ancestry: upkeep_sql.SNAPSHOT_ANCESTRY,
    upkeep.expire_snapshots: upkeep_sql.EXPIRY_SUMMARY,
    upkeep.find_orphan_files: upkeep_sql.UNMATCHED_FILES,
    streams.stream_promote_to_silver: streams_sql.LIVE_SILVER,
    streams.stream_hourly_zone_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_load_gate: streams_sql.LOAD_STATUS,
    streams.stream_apply_corrections: corrections_sql.CORRECTED_TRIPS,
    streams.stream_zone_revenue: marts_sql.ZONE_REVENUE,
    ingestion.feed_as_bronze: ingestion_sql.FEED_WITH_LINEAGE,
    ingestion.ingest_month_to_bronze: ingestion_sql.INGESTED_MONTH,
    ingestion.ingest_legacy_vintage: ingestion_sql.INGESTED_LEGACY_FEED,
    streams.stream_ingest_to_bronze: streams_sql.STREAMED_BRONZE,
    upkeep.compact_bronze: upkeep_sql.ROWS_AFTER_COMPACTION,
    expectations.trip_duration_model: expectations_sql.SEPTEMBER_DURATIONS,
}

# Columns the reference SQL cannot compute. They are only checked for nulls.
UNSPECIFIED_COLUMNS = {
    ingestion.feed_as_bronze: ["_source_uri"],
    ingestion.ingest_month_to_bronze: ["_source_uri"],
    ingestion.ingest_legacy_vintage: ["_source_uri"],
    streams.stream_ingest_to_bronze: ["_source_uri", "_ingested_at"],
    upkeep.compact_bronze: ["files_before", "files_after"],
    expectations.trip_duration_model: ["predicted_minutes"],
}

# Columns that depend on how deduplication breaks ties. They may be null.
TIE_DEPENDENT_COLUMNS = {
    backfills.promote_legacy_vintage: ["passenger_count", "fare_amount"]
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, duckdb_session, query):
    result = results[query].result()
    unspecified_columns = UNSPECIFIED_COLUMNS.get(query, [])
    assert all(result[name].null_count == 0 for name in unspecified_columns)
    actual = result.drop_columns(
        unspecified_columns + TIE_DEPENDENT_COLUMNS.get(query, [])
    )
    assert_tables_equal(
        actual, duckdb_session.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    )
