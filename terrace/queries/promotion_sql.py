"""DuckDB SQL reference queries for :mod:`terrace.queries.promotion`."""

from terrace.queries.sql_fragments import (
    AS_OF,
    CLEANED_BRONZE,
    FEED,
    KEY,
    TIEBREAK_COLUMNS,
    VALID,
    VALID_BRONZE,
    clean_trips_sql,
    descending,
    is_month,
    to_cents,
    cast_integer_columns,
    gate_results_sql,
)

_RULES = {
    "pickup_present": "pickup_ts IS NOT NULL",
    "dropoff_present": "dropoff_ts IS NOT NULL",
    "pickup_before_dropoff": "pickup_ts < dropoff_ts",
    "passengers_min": "try_cast(trunc(passenger_count) AS INTEGER) >= 1",
    "passengers_max": "try_cast(trunc(passenger_count) AS INTEGER) <= 8",
    "distance_positive": "trip_distance > 0",
    "total_positive": "total_amount > 0",
}
_FAILED_RULE_NAMES = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END" for name, rule in _RULES.items()
)
_BRONZE_WITH_REASONS = (
    f"(SELECT *, concat_ws(',', {_FAILED_RULE_NAMES}) AS reasons FROM trips_bronze)"
)

BRONZE_MONTH = "SELECT * FROM trips_bronze WHERE _partition_month = '2023-08'"

VALID_BRONZE_ROWS = f"SELECT * FROM {VALID_BRONZE}"

BRONZE_AS_SILVER = (
    f"SELECT *, 'run-1' AS _silver_run_id, {AS_OF} AS _silver_at FROM {CLEANED_BRONZE}"
)

_FEED_AS_JUNE = f"(SELECT * REPLACE ('2024-06' AS _partition_month) FROM {FEED})"

FEED_AS_ONE_SILVER_MONTH = f"""
    SELECT *, 'run-1' AS _silver_run_id, {AS_OF} AS _silver_at FROM {clean_trips_sql(_FEED_AS_JUNE, descending(TIEBREAK_COLUMNS))}
"""

SILVER_AFTER_PROMOTION = f"""
    WITH promoted AS (
        SELECT _partition_month FROM {gate_results_sql(CLEANED_BRONZE)} WHERE passed AND _partition_month = '2023-08')
    SELECT * FROM trips_silver ANTI JOIN promoted USING (_partition_month)
    UNION ALL
    SELECT * FROM ({BRONZE_AS_SILVER}) SEMI JOIN promoted USING (_partition_month)
"""

PROMOTION_OUTCOMES = f"""
    SELECT _partition_month, bronze_rows, coalesce(kept, 0) AS kept_rows, coalesce(passed, false) AS published,
        CASE WHEN passed THEN kept ELSE coalesce(old_rows, 0) END AS silver_rows
    FROM (SELECT _partition_month, count(*) AS bronze_rows FROM trips_bronze WHERE {is_month()} GROUP BY 1)
    LEFT JOIN {gate_results_sql(CLEANED_BRONZE)} USING (_partition_month)
    LEFT JOIN (SELECT _partition_month, count(*) AS old_rows FROM trips_silver GROUP BY 1) USING (_partition_month)
"""

ROW_COUNT_RECONCILIATION = f"""
    SELECT _partition_month, rows_in, invalid_rows, rows_in - invalid_rows - rows_out AS duplicate_rows, rows_out,
        100 * (rows_in - rows_out) / rows_in AS dropped_pct
    FROM (
        SELECT _partition_month, count(*) AS rows_in, count(*) FILTER (NOT {VALID}) AS invalid_rows,
            count(DISTINCT row({KEY})) FILTER ({VALID}) AS rows_out
        FROM {cast_integer_columns("trips_bronze")} GROUP BY 1)
"""

FAILURES_BY_RULE = f"""
    SELECT _partition_month, vendor_id, rule_name, count(*) AS checked_rows,
        count(*) FILTER (list_contains(string_split(reasons, ','), rule_name)) AS failed_rows,
        count(*) FILTER (reasons = rule_name) AS only_reason_rows
    FROM (SELECT *, unnest({list(_RULES)}) AS rule_name FROM {_BRONZE_WITH_REASONS})
    GROUP BY 1, 2, 3
"""

REVENUE_BRIDGE = f"""
    WITH judged AS (
        SELECT _partition_month, CASE WHEN isfinite(total_amount) THEN total_amount ELSE 0 END AS amount,
            {VALID} AS is_valid,
            row_number() OVER (
                PARTITION BY _partition_month, {KEY}, is_valid
                ORDER BY {descending("_ingested_at, total_amount")}) AS place
        FROM {cast_integer_columns("trips_bronze")})
    SELECT _partition_month, {to_cents("amount")} AS delivered_revenue,
        {to_cents("if(is_valid, 0, amount)")} AS invalid_revenue,
        {to_cents("if(is_valid AND place > 1, amount, 0)")} AS duplicate_revenue,
        {to_cents("if(is_valid AND place = 1, amount, 0)")} AS kept_revenue
    FROM judged GROUP BY 1
"""

QUARANTINED_ROWS = f"SELECT * FROM {_BRONZE_WITH_REASONS} WHERE reasons <> ''"

_SURVIVOR_COLUMNS = (
    "_ingested_at, total_amount, trip_distance, passenger_count, fare_amount, _run_id"
)

LATEST_RECORDS = f"""
    SELECT _partition_month, {KEY}, {_SURVIVOR_COLUMNS}, count(*) OVER (PARTITION BY _partition_month, {KEY}) AS copies
    FROM trips_bronze
    QUALIFY row_number() OVER (PARTITION BY _partition_month, {KEY} ORDER BY {descending(_SURVIVOR_COLUMNS)}) = 1
"""
