"""The trip data model: columns, natural key and validation rules."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.clock import elapsed_minutes_sql, elapsed_tenths_sql
from terrace.functions.months import month_label, month_number_of
from terrace.functions.values import isin_null_safe, is_positive
from terrace.operators import gate
from terrace.operators.conform import cast_columns, conform_columns, typed_columns
from terrace.operators.rules import Rules, filter_valid_rows

# The partition month comes from the source file and may differ from the pickup month.
MONTH_COL = "_partition_month"
SOURCE_MONTH_COL = "source_month"
PICKUP_MONTH = "pickup_month"
PICKUP_DAY = "pickup_day"
ZONE_COL = "pickup_location_id"
ROUTE_KEY = (ZONE_COL, "dropoff_location_id")

# The grain of the gold marts, and the key of a bronze load.
ZONE_MONTH_KEY = (ZONE_COL, MONTH_COL)
LOAD_KEY = (MONTH_COL, "_run_id")

# Source-to-warehouse mapping for the columns that are renamed, in file order.
SOURCE_ALIASES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# The natural key of a trip, since trips have no ID. Key comparisons are null-safe.
TRIP_KEY = (
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pickup_location_id",
    "dropoff_location_id",
)
MONTHLY_TRIP_KEY = (MONTH_COL, *TRIP_KEY)

# Value columns that corrections update and that are compared between duplicates of a trip.
TRIP_VALUE_COLS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# Deduplication keeps the latest ingested record, breaking ties by highest total, then longest distance.
DEDUP_ORDER = ("_ingested_at", "total_amount", "trip_distance")

# Column types enforced in silver, regardless of the source types.
SILVER_TYPES = {
    "vendor_id": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}

# Thresholds for the validation rules and the silver quality gate.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 8
MIN_AMOUNT = 0.01
MAX_NULL_VENDOR_RATE = 0.05

DURATION_MINUTES_SQL = elapsed_minutes_sql("pickup_ts", "dropoff_ts")


def filter_by_months(
    trips: DataFrame, months: Collection[str | None] | None
) -> DataFrame:
    """Filter to the given partition months, or return all rows if ``months`` is ``None``."""
    return (
        trips
        if months is None
        else trips.filter(isin_null_safe(F.col(MONTH_COL), months))
    )


def rename_source_columns(raw_df: DataFrame) -> DataFrame:
    """Rename source columns to their warehouse names, leaving values and types unchanged."""
    return conform_columns(raw_df, SOURCE_ALIASES)


def cast_to_silver_types(trips: DataFrame) -> DataFrame:
    """Cast to :data:`SILVER_TYPES`. Integer casts truncate, and values that cannot be cast become null."""
    return cast_columns(trips, SILVER_TYPES)


def build_trip_rules(trips: DataFrame) -> Rules:
    """Build the seven trip validation rules, evaluated on values cast to their silver types."""
    typed_cols = typed_columns(trips, SILVER_TYPES)
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    return {
        "pickup_present": pickup.isNotNull(),
        "dropoff_present": dropoff.isNotNull(),
        "pickup_before_dropoff": pickup < dropoff,
        "passengers_min": typed_cols["passenger_count"] >= MIN_PASSENGERS,
        "passengers_max": typed_cols["passenger_count"] <= MAX_PASSENGERS,
        "distance_positive": is_positive(typed_cols["trip_distance"]),
        "total_positive": is_positive(typed_cols["total_amount"]),
    }


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Cast to silver types and return the rows that pass every rule in :func:`build_trip_rules`."""
    typed_df = cast_to_silver_types(trips)
    return filter_valid_rows(typed_df, build_trip_rules(typed_df))


def build_silver_checks(as_of: datetime) -> list[gate.Check]:
    """Build the data quality checks that a month's cleaned trips must pass before being published."""
    return [
        gate.not_empty(),
        gate.null_rate("vendor_id", MAX_NULL_VENDOR_RATE),
        gate.null_rate("pickup_ts"),
        gate.value_range("total_amount", MIN_AMOUNT),
        gate.value_range("passenger_count", MIN_PASSENGERS, MAX_PASSENGERS),
        gate.value_range("trip_distance", MIN_AMOUNT),
        gate.no_future_timestamps("pickup_ts", as_of),
    ]


def duration_tenths() -> Column:
    """Return the trip duration in whole tenths of a minute."""
    return F.expr(elapsed_tenths_sql("pickup_ts", "dropoff_ts"))


def duration_minutes() -> Column:
    """Return the trip duration in minutes, to one decimal place."""
    return F.expr(DURATION_MINUTES_SQL)


def pickup_month() -> Column:
    """Return the month of the pickup timestamp, independent of the source file's month."""
    return month_label(month_number_of(F.col("pickup_ts"))).alias(PICKUP_MONTH)


def pickup_day() -> Column:
    """Return the pickup date as a path-safe partition value, or null outside the years 1 to 9999."""
    day = F.col("pickup_ts").cast("date")
    return F.when(F.year(day).between(1, 9999), day.cast("string")).alias(PICKUP_DAY)
