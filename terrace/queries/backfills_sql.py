"""DuckDB SQL reference queries for :mod:`terrace.queries.backfills`."""

from terrace.queries.ingestion_sql import TYPED_LEGACY_FEED
from terrace.queries.sql_fragments import (
    AS_OF,
    CLEANED_BRONZE,
    CLEANED_FEED,
    FEED,
    KEY,
    combined_marts_sql,
    clean_trips_sql,
    descending,
    is_month,
    gate_results_sql,
)

_PASSING_MONTHS = f"(SELECT * FROM {gate_results_sql(CLEANED_FEED)} WHERE passed)"

MARTS_OF_ALL_MONTHS = combined_marts_sql(
    f"{CLEANED_FEED} SEMI JOIN {_PASSING_MONTHS} USING (_partition_month)"
)

MARTS_OF_ONE_MONTH = (
    f"SELECT * FROM ({MARTS_OF_ALL_MONTHS}) WHERE _partition_month = '2024-01'"
)

TIERS_AFTER_RESUME = f"""
    SELECT _partition_month, bronze_rows, coalesce(kept, 0) AS silver_rows, coalesce(kept, 0) AS gold_trips,
        CASE WHEN _partition_month <= '2024-02' THEN 'run-1' ELSE 'run-2' END AS bronze_run_id,
        CASE WHEN passed AND _partition_month < '2024-02' THEN 'run-1' WHEN passed THEN 'run-2' END AS silver_run_id
    FROM (SELECT _partition_month, count(*) AS bronze_rows FROM {FEED} WHERE {is_month()} GROUP BY 1)
    LEFT JOIN {_PASSING_MONTHS} USING (_partition_month)
"""

REFRESH_OUTCOMES = f"""
    SELECT _partition_month,
        CASE WHEN loaded IS NULL OR loaded <= promoted THEN 'current'
            WHEN passed THEN 'refreshed' ELSE 'blocked' END AS outcome,
        coalesce(old_rows, 0) AS rows_before,
        CASE WHEN outcome = 'refreshed' THEN kept ELSE rows_before END AS rows_after
    FROM (SELECT _partition_month, max(_ingested_at) AS loaded FROM trips_bronze GROUP BY 1)
    LEFT JOIN {gate_results_sql(CLEANED_BRONZE)} USING (_partition_month)
    FULL JOIN (SELECT _partition_month, max(_silver_at) AS promoted, count(*) AS old_rows FROM trips_silver GROUP BY 1)
        USING (_partition_month)
    WHERE {is_month()}
"""

_LEGACY_MONTHS = (
    f"(SELECT * RENAME (source_month AS _partition_month) FROM ({TYPED_LEGACY_FEED}))"
)

# Passenger count and fare are excluded: they may differ between duplicates that tie on total and distance.
SILVER_WITH_LEGACY_FEED = f"""
    WITH kept AS (FROM {clean_trips_sql(_LEGACY_MONTHS, descending("total_amount, trip_distance"))} WHERE {is_month()}),
    promoted AS (FROM {gate_results_sql("kept")} WHERE passed)
    SELECT _partition_month, {KEY}, trip_distance, total_amount FROM kept SEMI JOIN promoted USING (_partition_month)
    UNION ALL
    SELECT _partition_month, {KEY}, trip_distance, total_amount
    FROM trips_silver ANTI JOIN promoted USING (_partition_month)
"""

CATALOG_ROWS_BY_MONTH = f"""
    WITH bronze AS (
        FROM trips_bronze UNION ALL BY NAME
        SELECT *, {AS_OF} AS _ingested_at FROM {FEED} WHERE _partition_month = '2023-12'),
    kept AS (FROM {clean_trips_sql("bronze", descending("_ingested_at, total_amount, trip_distance"))}),
    promoted AS (FROM {gate_results_sql("kept")} WHERE passed AND _partition_month IN ('2023-08', '2023-12')),
    fresh AS (FROM kept SEMI JOIN promoted USING (_partition_month))
    SELECT table_name, nullif(nullif(_partition_month, ''), '__HIVE_DEFAULT_PARTITION__') AS _partition_month,
        count(*) AS row_count
    FROM (
        SELECT 'bronze' AS table_name, _partition_month FROM bronze
        UNION ALL SELECT 'silver', _partition_month FROM fresh
        UNION ALL SELECT 'silver', _partition_month FROM trips_silver ANTI JOIN promoted USING (_partition_month)
        UNION ALL SELECT unnest(['gold_revenue', 'gold_durations']), _partition_month
        FROM (SELECT DISTINCT _partition_month, pickup_location_id FROM fresh))
    GROUP BY 1, 2
"""
