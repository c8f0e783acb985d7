"""DuckDB SQL reference queries for the final states of :mod:`terrace.queries.streams` with no batch equivalent."""

from terrace.queries.sql_fragments import (
    AS_OF,
    CLEANED_BRONZE,
    FEED,
    KEY,
    VALID,
    is_month,
    cast_integer_columns,
)

STREAMED_BRONZE = f"SELECT *, 'run-1' AS _run_id FROM {FEED} WHERE {is_month()}"

LIVE_SILVER = f"""
    SELECT _partition_month, {KEY}, _ingested_at, total_amount, trip_distance, passenger_count, fare_amount
    FROM {CLEANED_BRONZE}
"""

HOURLY_ACTIVITY = f"""
    SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, count(DISTINCT row({KEY})) AS trip_count
    FROM {cast_integer_columns(FEED)} WHERE {VALID} GROUP BY 1, 2
"""

LOAD_STATUS = f"""
    SELECT _partition_month, _run_id, count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
        count(*) FILTER (is_valid AND vendor_id IS NULL) AS null_vendor_rows,
        count(*) FILTER (is_valid AND (total_amount < 0.01 OR trip_distance < 0.01)) AS tiny_rows,
        count(*) FILTER (is_valid AND pickup_ts > {AS_OF}) AS future_rows,
        valid_rows > 0 AND 20 * null_vendor_rows <= valid_rows AND tiny_rows = 0 AND future_rows = 0 AS passed
    FROM (SELECT *, {VALID} AS is_valid FROM {cast_integer_columns("trips_bronze")}) GROUP BY 1, 2
"""
