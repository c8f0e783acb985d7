"""Reports on bronze rows rejected during cleaning and the reasons for rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terrace.operators.rules import reconcile_row_counts, count_failures_by_rule
from terrace.trips import MONTH_COL, TRIP_KEY, build_trip_rules, cast_to_silver_types


def row_accounts(bronze: DataFrame) -> DataFrame:
    """Reconcile each month's bronze row count into invalid, duplicate and promoted rows."""
    typed_df = cast_to_silver_types(bronze)
    return reconcile_row_counts(
        typed_df, build_trip_rules(typed_df), TRIP_KEY, by=[MONTH_COL]
    )


def reasons_by_vendor(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule, and those that fail only that rule, per month and vendor."""
    return count_failures_by_rule(
        bronze, build_trip_rules(bronze), by=[MONTH_COL, "vendor_id"]
    )
