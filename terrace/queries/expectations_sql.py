"""DuckDB SQL queries for the model training and evaluation data of :mod:`terrace.queries.expectations`."""

from terrace.queries.sql_fragments import KEY, DURATION_TENTHS

PLAUSIBLE_METERED_TRIPS = f"""
    SELECT _partition_month, fare_amount, trip_distance, {DURATION_TENTHS} / 10 AS minutes
    FROM trips_silver
    WHERE rate_code_id = 1 AND fare_amount BETWEEN 0.01 AND 250 AND trip_distance BETWEEN 0.01 AND 100
        AND {DURATION_TENTHS} BETWEEN 10 AND 1800
"""

SEPTEMBER_DURATIONS = f"""
    SELECT {KEY}, {DURATION_TENTHS} / 10 AS actual_minutes FROM trips_silver WHERE _partition_month = '2023-09'
"""

MEDIAN_TRAINING_MINUTES = f"SELECT median({DURATION_TENTHS}) / 10 FROM trips_silver WHERE _partition_month < '2023-09'"

ROUTE_LEGS = f"""
    SELECT pickup_location_id, dropoff_location_id, list_sort(list({DURATION_TENTHS}))[(count(*) + 1) // 2] AS tenths
    FROM trips_silver WHERE pickup_location_id <> dropoff_location_id AND {DURATION_TENTHS} > 0
    GROUP BY 1, 2 HAVING count(*) >= 3
"""

# last_week_trips is the seasonal naive baseline, which repeats the last observed week.
ACTUAL_DEMAND = """
    WITH daily AS (
        SELECT pickup_location_id, pickup_ts::DATE AS pickup_date, count(*) AS trips
        FROM trips_silver WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
    wanted AS (
        SELECT DISTINCT pickup_location_id, unnest(range(14))::INTEGER AS ahead
        FROM daily WHERE pickup_date < DATE '2023-09-17')
    SELECT wanted.pickup_location_id, DATE '2023-09-17' + ahead AS pickup_date,
        coalesce(actual.trips, 0) AS actual_trips, coalesce(known.trips, 0) AS last_week_trips
    FROM wanted
    LEFT JOIN daily actual
        ON actual.pickup_location_id = wanted.pickup_location_id AND actual.pickup_date = DATE '2023-09-17' + ahead
    LEFT JOIN daily known
        ON known.pickup_location_id = wanted.pickup_location_id AND known.pickup_date = DATE '2023-09-10' + ahead % 7
"""
