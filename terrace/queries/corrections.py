"""Queries for late-arriving corrections to silver and their impact on published revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.corrections import read_corrected_trips, merge_corrections
from terrace.plans.restatement import restate_revenue
from terrace.plans.silver import promote_months
from terrace.queries.sandbox import FIRST_RUN, SECOND_RUN, create_sandbox
from terrace.reports import previews
from terrace.reports.marts import zone_revenue
from terrace.sources.exports import ExportReader


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered corrections by month and merge outcome, without writing anything."""
    exports = ExportReader(spark, data_dir)
    return previews.correction_outcomes(exports.silver(), exports.corrections())


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into a copy of silver and return each trip with its last applied change ID."""
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, silver=exports.silver())
    merge_corrections(warehouse, exports.corrections(), FIRST_RUN)
    return read_corrected_trips(warehouse)


def repromote_keeps_corrections(
    spark: SparkSession, data_dir: str, *, month: str = "2023-08"
) -> DataFrame:
    """Merge corrections into a copy of silver, re-promote one month from bronze, and return the trips.

    The month's changes are replayed from the ledger, so a reload does not restore deleted trips or
    revert corrected amounts.
    """
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark, silver=exports.silver())
    merge_corrections(warehouse, exports.corrections(), FIRST_RUN)
    promote_months(warehouse, [month], SECOND_RUN, bronze=exports.bronze())
    return read_corrected_trips(warehouse)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue mart, apply the corrections to it, and return the metrics that changed."""
    exports = ExportReader(spark, data_dir)
    warehouse = create_sandbox(spark)
    warehouse.revenue.rebuild(zone_revenue(exports.silver()), FIRST_RUN)
    return restate_revenue(
        warehouse, exports.corrections(), SECOND_RUN, silver=exports.silver()
    )
