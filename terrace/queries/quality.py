"""Quality gates, monitors and data tests for each layer, and statistics for setting their thresholds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.months import month_range
from terrace.operators.bounded import collect_small, distinct_labels
from terrace.operators.declared_checks import run_declared_checks
from terrace.operators.gate import (
    QualityGateError,
    enforce_checks,
    errors_by_group,
    evaluate_checks,
)
from terrace.operators.profile import profile_columns
from terrace.plans import data_tests
from terrace.plans.gold import rebuild_marts
from terrace.plans.silver import to_silver
from terrace.queries.sandbox import AS_OF, FIRST_RUN, create_sandbox
from terrace.reports import estimates, monitors
from terrace.reports.marts import zone_revenue
from terrace.sources.exports import ExportReader
from terrace.sources.scratch import materialize
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    SOURCE_MONTH_COL,
    TRIP_VALUE_COLS,
    ZONE_MONTH_KEY,
    filter_by_months,
    build_silver_checks,
)

logger = logging.getLogger(__name__)


def gate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven silver checks on each month's cleaned trips, without writing anything.

    A month with no valid rows is still evaluated and fails the non-empty check.
    """
    bronze = (
        ExportReader(spark, data_dir)
        .bronze()
        .select(*MONTHLY_TRIP_KEY, "_ingested_at", *TRIP_VALUE_COLS)
    )
    months = distinct_labels(bronze, MONTH_COL)
    return evaluate_checks(
        to_silver(bronze, FIRST_RUN),
        build_silver_checks(AS_OF),
        by=MONTH_COL,
        expected=months,
    )


def gate_violation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2023-05",
    last_month: str = "2023-12",
) -> DataFrame:
    """Return all violations of the seven silver checks in unfiltered bronze months, including missing months.

    All checks run first; then one error per failing month is logged.
    """
    months = month_range(first_month, last_month)
    bronze = filter_by_months(ExportReader(spark, data_dir).bronze(), months)
    check_results = materialize(
        evaluate_checks(
            bronze, build_silver_checks(AS_OF), by=MONTH_COL, expected=months
        )
    )
    for error in errors_by_group(collect_small(check_results), MONTH_COL).values():
        logger.warning("%s", error)
    return check_results.filter(~F.col("passed")).select(
        MONTH_COL, "check_name", "detail"
    )


def gate_configured_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured check on each bronze month. Malformed check definitions are reported as ``invalid``."""
    exports = ExportReader(spark, data_dir)
    return run_declared_checks(
        exports.bronze(), exports.declared_checks(), MONTH_COL, AS_OF
    )


def gate_custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each bronze month for charges that do not sum to the total, duplicate trips and repeated loads."""
    check_results = evaluate_checks(
        ExportReader(spark, data_dir).bronze(), monitors.delivery_checks(), by=MONTH_COL
    )
    return check_results.select(
        MONTH_COL, "check_name", F.col("bad_rows").alias("violations"), "passed"
    )


def gate_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar month in both feeds, bronze and silver, to detect missing months."""
    exports = ExportReader(spark, data_dir)
    return monitors.month_coverage(
        {
            "trip_feed": exports.feed().select(SOURCE_MONTH_COL),
            "trip_feed_legacy": exports.legacy_feed().select(SOURCE_MONTH_COL),
            "trips_bronze": exports.bronze().select(MONTH_COL),
            "trips_silver": exports.silver().select(MONTH_COL),
        }
    )


def gate_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze zone IDs missing from the zone lookup table. An empty result means the check passes."""
    exports = ExportReader(spark, data_dir)
    return monitors.unknown_zones(exports.bronze(), exports.zones())


def gate_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts with the same weekday in the prior four weeks, to detect outages and double loads."""
    return monitors.daily_volume(ExportReader(spark, data_dir).silver())


def gate_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in amounts, distances and passenger counts."""
    columns = ("total_amount", "trip_distance", "passenger_count")
    return monitors.distribution_drift(ExportReader(spark, data_dir).silver(), columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, NaN and distinct counts and min/max values for every trip column per bronze month."""
    bronze = ExportReader(spark, data_dir).bronze()
    return profile_columns(
        bronze,
        [name for name in bronze.columns if not name.startswith("_")],
        by=[MONTH_COL],
    )


def run_mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts and return the results of all eleven data tests on them and on silver. Failures are logged."""
    silver = ExportReader(spark, data_dir).silver()
    warehouse = create_sandbox(spark)
    rebuild_marts(warehouse, FIRST_RUN, silver=silver)
    report = data_tests.run_mart_tests(warehouse, silver=silver)
    if error := report.error():
        logger.warning("%s", error)
    return report.results


def assert_revenue_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-months with negative unfiltered revenue, refunds included. Log a failure if any exist."""
    revenue = zone_revenue(ExportReader(spark, data_dir).bronze()).select(
        *ZONE_MONTH_KEY, "trip_count", "total_revenue"
    )
    check = data_tests.revenue_nonnegative()
    violations = materialize(revenue.filter(check.offends))
    try:
        enforce_checks(violations, [check])
    except QualityGateError as error:
        logger.warning("%s", error)
    return violations


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and the duplicate rate per bronze month and overall, to detect double loads."""
    return estimates.distinct_trip_estimates(ExportReader(spark, data_dir).bronze())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent zone pairs in silver, to identify hot keys for capacity and layout planning."""
    return estimates.heavy_routes(ExportReader(spark, data_dir).silver())


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose range-check bounds covering the middle 99% of silver, and count the bronze rows they would flag."""
    exports = ExportReader(spark, data_dir)
    columns = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    return estimates.propose_range_bounds(exports.silver(), exports.bronze(), columns)


def clipped_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper amount limit per zone by repeating three-sigma clipping until no outliers remain."""
    return estimates.clipped_amount_limits(ExportReader(spark, data_dir).silver())
