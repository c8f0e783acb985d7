"""DuckDB SQL reference queries for :mod:`terrace.queries.quality`."""

from terrace.queries.sql_fragments import (
    AS_OF,
    CLEANED_BRONZE,
    KEY,
    combined_marts_sql,
    first_day,
    is_month,
    to_cents,
)

_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
_NUMERIC_COLUMNS = [
    *"vendor_id passenger_count trip_distance rate_code_id pickup_location_id dropoff_location_id".split(),
    *("payment_type", "total_amount", *_CHARGES),
]
_TIMESTAMP_COLUMNS = ["pickup_ts", "dropoff_ts", "_ingested_at"]
_STRING_COLUMNS = ["store_and_fwd_flag", "_source_uri", "_run_id", "_partition_month"]

# Unpivot bronze to one row per source row and column.
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT _partition_month, '{name}' AS column_name, {name} IS NULL AS missing,
        {name if name in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS number,
        {name if name in _TIMESTAMP_COLUMNS else "NULL"}::TIMESTAMP AS moment FROM trips_bronze"""
    for name in (*_NUMERIC_COLUMNS, *_TIMESTAMP_COLUMNS, *_STRING_COLUMNS)
)

_SILVER_CHECKS = {
    "not_empty": ("false", "total_rows = 0", "'DataFrame has zero rows'"),
    "null_rate(vendor_id)": (
        "vendor_id IS NULL",
        "20 * bad_rows > total_rows",
        "format(null_rate, '5.00')",
    ),
    "null_rate(pickup_ts)": (
        "pickup_ts IS NULL",
        "bad_rows > 0",
        "format(null_rate, '0.00')",
    ),
    "value_range(total_amount)": (
        "total_amount < 0.01",
        "bad_rows > 0",
        "bad_rows || ' row(s) outside [0.01, +∞]'",
    ),
    "value_range(passenger_count)": (
        "passenger_count NOT BETWEEN 1 AND 8",
        "bad_rows > 0",
        "bad_rows || ' row(s) outside [1, 8]'",
    ),
    "value_range(trip_distance)": (
        "trip_distance < 0.01",
        "bad_rows > 0",
        "bad_rows || ' row(s) outside [0.01, +∞]'",
    ),
    "no_future_timestamps(pickup_ts)": (
        f"pickup_ts > {AS_OF}",
        "bad_rows > 0",
        "bad_rows || ' row(s) in the future'",
    ),
}


def _silver_check_outcomes(trips_sql: str) -> str:
    return f"WITH trips AS ({trips_sql}) " + " UNION ALL ".join(
        f"""SELECT _partition_month, '{name}' AS check_name, total_rows, bad_rows, NOT ({fail_condition}) AS passed,
            CASE WHEN {fail_condition} THEN {detail} END AS detail
        FROM (
            SELECT _partition_month, count(_run_id) AS total_rows, count(_run_id) FILTER ({bad_row_filter}) AS bad_rows,
                printf('%.2f%% null (threshold {{}}%%, %d/%d rows)',
                    (20000 * bad_rows + total_rows) // (2 * greatest(total_rows, 1)) / 100,
                    bad_rows, total_rows) AS null_rate
            FROM trips GROUP BY 1)"""
        for name, (bad_row_filter, fail_condition, detail) in _SILVER_CHECKS.items()
    )


CLEANED_CHECK_OUTCOMES = _silver_check_outcomes(
    f"FROM (SELECT DISTINCT _partition_month FROM trips_bronze) LEFT JOIN {CLEANED_BRONZE} USING (_partition_month)"
)

_MAY_TO_DECEMBER = """
    FROM (SELECT printf('2023-%02d', range) AS _partition_month FROM range(5, 13))
    LEFT JOIN trips_bronze USING (_partition_month)
"""

BRONZE_VIOLATIONS = f"""
    SELECT _partition_month, check_name, detail FROM ({_silver_check_outcomes(_MAY_TO_DECEMBER)}) WHERE NOT passed
"""

DECLARED_CHECK_OUTCOMES = f"""
    WITH offenders AS (
        SELECT check_id, _partition_month, count(*) FILTER (CASE check_kind
            WHEN 'null_rate' THEN missing WHEN 'value_range' THEN number < lo OR number > hi
            ELSE moment > {AS_OF} END) AS found
        FROM quality_checks JOIN ({_UNPIVOTED_VALUES}) USING (column_name)
        WHERE check_kind = 'null_rate' OR (check_kind = 'value_range' AND column_name IN {_NUMERIC_COLUMNS})
            OR (check_kind = 'no_future_timestamps' AND column_name IN {_TIMESTAMP_COLUMNS})
        GROUP BY 1, 2),
    months AS (
        SELECT _partition_month, count(*) AS total_rows, unnest((SELECT list(check_id) FROM quality_checks)) AS check_id
        FROM trips_bronze GROUP BY 1)
    SELECT check_id, _partition_month, total_rows, CASE WHEN check_kind = 'not_empty' THEN 0 ELSE found END AS bad_rows,
        CASE WHEN bad_rows IS NULL THEN 'invalid'
            WHEN bad_rows / total_rows > CASE WHEN check_kind = 'null_rate' THEN coalesce(max_rate, 0) ELSE 0 END
            THEN 'fail' ELSE 'pass' END AS status
    FROM months JOIN quality_checks USING (check_id) LEFT JOIN offenders USING (check_id, _partition_month)
"""

_SUM_OF_CHARGES = " + ".join(f"coalesce({name}, 0)" for name in _CHARGES)

CUSTOM_CHECK_OUTCOMES = f"""
    SELECT *, violations = 0 AS passed
    FROM (
        SELECT _partition_month,
            count(*) FILTER (round(abs(total_amount - ({_SUM_OF_CHARGES})), 8) > 0.005) AS charges_add_up,
            count(*) - count(DISTINCT row({KEY})) AS unique_trip_key,
            count(DISTINCT _run_id) - 1 AS single_load
        FROM trips_bronze GROUP BY 1)
    UNPIVOT (violations FOR check_name IN (charges_add_up, unique_trip_key, single_load))
"""

MONTH_COVERAGE = f"""
    WITH counts AS (
        SELECT table_name, month_label, count(*) AS n
        FROM (
            SELECT 'trip_feed' AS table_name, source_month AS month_label FROM trip_feed
            UNION ALL SELECT 'trip_feed_legacy', source_month FROM trip_feed_legacy
            UNION ALL SELECT 'trips_bronze', _partition_month FROM trips_bronze
            UNION ALL SELECT 'trips_silver', _partition_month FROM trips_silver)
        WHERE {is_month("month_label")} GROUP BY 1, 2),
    calendar AS (
        SELECT table_name, strftime(unnest(generate_series(
            {first_day("min(month_label)")}, {first_day("max(month_label)")}, INTERVAL 1 MONTH)),
            '%Y-%m') AS month_label
        FROM counts GROUP BY 1)
    SELECT table_name, month_label, coalesce(n, 0) AS row_count, n IS NOT NULL AS passed
    FROM calendar LEFT JOIN counts USING (table_name, month_label)
"""

UNKNOWN_ZONES = """
    SELECT column_name, _partition_month, location_id, count(*) AS row_count, count(*) / max(month_rows) AS month_share
    FROM (SELECT *, count(*) OVER (PARTITION BY _partition_month) AS month_rows FROM trips_bronze)
        UNPIVOT (location_id FOR column_name IN (pickup_location_id, dropoff_location_id))
    WHERE location_id NOT IN (SELECT location_id FROM zone_lookup)
    GROUP BY 1, 2, 3
"""

DAILY_VOLUME = """
    WITH counts AS (
        SELECT pickup_ts::DATE AS pickup_date, count(*) AS n
        FROM trips_silver WHERE strftime(pickup_ts, '%Y-%m') = _partition_month GROUP BY 1),
    calendar AS (
        SELECT pickup_date, coalesce(n, 0) AS trip_count
        FROM (
            SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
            FROM counts)
        LEFT JOIN counts USING (pickup_date))
    SELECT *,
        (lag(trip_count, 7) OVER w + lag(trip_count, 14) OVER w + lag(trip_count, 21) OVER w
            + lag(trip_count, 28) OVER w) / 4 AS baseline,
        CASE WHEN baseline IS NULL THEN 'unknown' WHEN 2 * trip_count < baseline THEN 'low'
            WHEN trip_count > 2 * baseline THEN 'high' ELSE 'ok' END AS status
    FROM calendar WINDOW w AS (ORDER BY pickup_date)
"""

DISTRIBUTION_DRIFT = f"""
    WITH cells AS (
        SELECT {first_day()} AS first_day, column_name, x
        FROM trips_silver UNPIVOT (x FOR column_name IN (total_amount, trip_distance, passenger_count))
        WHERE {is_month()}),
    pairs AS (
        SELECT *, 1 AS is_own FROM cells
        UNION ALL SELECT first_day + INTERVAL 1 MONTH, column_name, x, 0 FROM cells),
    shares AS (
        SELECT first_day, column_name, sum(is_own) OVER whole AS n, sum(1 - is_own) OVER whole AS m,
            sum(is_own) OVER up_to AS i, sum(1 - is_own) OVER up_to AS j
        FROM pairs
        WINDOW whole AS (PARTITION BY first_day, column_name),
            up_to AS (PARTITION BY first_day, column_name ORDER BY x))
    SELECT strftime(first_day, '%Y-%m') AS _partition_month, column_name, n::BIGINT AS month_rows,
        m::BIGINT AS previous_rows, max(abs(i * m - j * n)) / (n * m) AS largest_gap,
        20 * max(abs(i * m - j * n)) <= n * m AS passed
    FROM shares WHERE n > 0 AND m > 0 GROUP BY first_day, column_name, n, m
"""


def _column_profile_sql(name: str) -> str:
    numeric_expr = f"{name if name in _NUMERIC_COLUMNS else 'NULL'}::DOUBLE"
    return f"""
        SELECT _partition_month, '{name}' AS column_name, count(*) - count({name}) AS null_rows,
            null_rows / count(*) AS null_rate, count(*) FILTER (isnan({numeric_expr})) AS nan_rows,
            count(DISTINCT {name}) AS distinct_values,
            min({numeric_expr}) FILTER (NOT isnan({numeric_expr})) AS min_value,
            max({numeric_expr}) FILTER (NOT isnan({numeric_expr})) AS max_value
        FROM trips_bronze GROUP BY 1"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name)
    for name in (*_NUMERIC_COLUMNS, *_TIMESTAMP_COLUMNS, *_STRING_COLUMNS)
    if name[0] != "_"
)

_MART_COLUMN_TESTS = {
    "not_null_pickup_location_id": "pickup_location_id IS NULL",
    "not_null_partition_month": "_partition_month IS NULL",
    "not_null_trip_count": "trip_count IS NULL",
}
_DATA_TESTS = {
    "silver": {
        "not_null_pickup_ts": "pickup_ts IS NULL",
        "not_null_dropoff_ts": "dropoff_ts IS NULL",
        "not_null_partition_month": "_partition_month IS NULL",
    },
    "zone_revenue": {**_MART_COLUMN_TESTS, "revenue_nonnegative": "total_revenue < 0"},
    "zone_duration_percentiles": {
        **_MART_COLUMN_TESTS,
        "percentile_order": "p75_minutes NOT BETWEEN p50_minutes AND p95_minutes",
    },
}

DATA_TEST_RESULTS = f"""
    WITH silver AS (FROM trips_silver), zone_revenue AS ({combined_marts_sql("trips_silver")}),
        zone_duration_percentiles AS (FROM zone_revenue)
""" + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{name}' AS test_name, count(*) AS tested_rows,
        count(*) FILTER ({bad_row_filter}) AS failing_rows, failing_rows = 0 AS passed FROM {relation}"""
    for relation, tests in _DATA_TESTS.items()
    for name, bad_row_filter in tests.items()
)

NEGATIVE_REVENUE = f"""
    SELECT pickup_location_id, _partition_month, count(*) AS trip_count, {to_cents("total_amount")} AS total_revenue
    FROM trips_bronze GROUP BY 1, 2 HAVING total_revenue < 0
"""

EXACT_DISTINCT_TRIPS = f"""
    SELECT _partition_month, count(*) AS row_count, count(DISTINCT row({KEY})) AS distinct_trips
    FROM trips_bronze GROUP BY ROLLUP (_partition_month)
"""

HEAVY_ROUTES = """
    SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
        (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM trips_silver WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY estimated_trips >= total_trips * 0.0015::DOUBLE
"""
