"""Validation and deduplication of trip corrections (change records)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.months import well_formed
from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.rules import Rules, filter_valid_rows
from terrace.trips import MONTH_COL, MONTHLY_TRIP_KEY, TRIP_VALUE_COLS, build_trip_rules

UPSERT, DELETE = "upsert", "delete"

# The latest change to a trip by event time takes precedence, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches delete records."""
    return F.col("change_kind") == DELETE


def build_change_rules(changes: DataFrame) -> Rules:
    """Build rules requiring a well-formed month and either a delete or an upsert of a valid trip."""
    is_not_upsert = ~F.col("change_kind").eqNullSafe(UPSERT)
    return {
        "month_well_formed": well_formed(F.col(MONTH_COL)),
        "kind_known": F.col("change_kind").isin(UPSERT, DELETE),
        **{
            name: is_not_upsert | condition
            for name, condition in build_trip_rules(changes).items()
        },
    }


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass :func:`build_change_rules`, dropping free-text columns."""
    valid_changes = filter_valid_rows(changes, build_change_rules(changes))
    return valid_changes.select(
        *MONTHLY_TRIP_KEY, *CHANGE_ORDER, "change_kind", *TRIP_VALUE_COLS
    )


def get_latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change for each trip."""
    return deduplicate_by_key(valid_changes, MONTHLY_TRIP_KEY, CHANGE_ORDER)
