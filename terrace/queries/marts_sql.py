"""DuckDB SQL reference queries for :mod:`terrace.queries.marts`."""

from terrace.queries.sql_fragments import (
    DURATION_METRICS,
    METRIC_COLUMNS,
    KEY,
    REVENUE_METRICS,
    DURATION_TENTHS,
    combined_marts_sql,
    first_day,
    is_month,
    null_safe_join_condition,
    to_cents,
)

_REVENUE = to_cents("total_amount")

STAGING_TRIPS = f"SELECT {KEY}, {METRIC_COLUMNS}, _partition_month, {DURATION_TENTHS} / 10 AS duration_minutes FROM trips_silver"

ZONE_REVENUE = f"SELECT pickup_location_id, _partition_month, {REVENUE_METRICS} FROM trips_silver GROUP BY 1, 2"

ZONE_DURATIONS = f"""
    SELECT pickup_location_id, _partition_month, count(*) AS trip_count, {DURATION_METRICS}
    FROM trips_silver GROUP BY 1, 2
"""

MARTS_OF_JULY_AND_AUGUST = combined_marts_sql(
    "trips_silver WHERE _partition_month IN ('2023-07', '2023-08')"
)

MARTS_OF_ALL_SILVER = combined_marts_sql("trips_silver")

ROUTE_SUMMARY = f"""
    SELECT pickup_location_id, dropoff_location_id, _partition_month, {REVENUE_METRICS}, {DURATION_METRICS}
    FROM trips_silver GROUP BY 1, 2, 3
"""

DISTRICT_ROLLUP = f"""
    WITH trips AS (SELECT * FROM trips_silver LEFT JOIN zone_lookup ON pickup_location_id = location_id)
    SELECT 'district_month' AS grain, district, _partition_month, {REVENUE_METRICS} FROM trips GROUP BY 2, 3
    UNION ALL SELECT 'district', district, NULL, {REVENUE_METRICS} FROM trips GROUP BY 2
    UNION ALL SELECT 'month', NULL, _partition_month, {REVENUE_METRICS} FROM trips GROUP BY 3
    UNION ALL SELECT 'total', NULL, NULL, {REVENUE_METRICS} FROM trips
"""

TOP_ZONES = f"""
    SELECT _partition_month,
        row_number() OVER (PARTITION BY _partition_month ORDER BY total_revenue DESC, pickup_location_id)::INTEGER
            AS revenue_rank,
        pickup_location_id, zone_name, trip_count, total_revenue,
        total_revenue / nullif(month_revenue, 0) AS revenue_share
    FROM ({ZONE_REVENUE})
    JOIN (SELECT _partition_month, {_REVENUE} AS month_revenue FROM trips_silver GROUP BY 1) USING (_partition_month)
    LEFT JOIN zone_lookup ON pickup_location_id = location_id
    WHERE pickup_location_id IS NOT NULL
    QUALIFY revenue_rank <= 10
"""

MONTH_OVER_MONTH = f"""
    WITH monthly AS (SELECT *, {first_day()} AS first_day FROM ({ZONE_REVENUE}) WHERE {is_month()})
    SELECT this.pickup_location_id, this._partition_month, this.total_revenue,
        earlier.total_revenue AS previous_revenue,
        round(this.total_revenue - earlier.total_revenue, 2) / nullif(earlier.total_revenue, 0) AS growth,
        {to_cents("this.total_revenue", over="OVER year_so_far")} AS year_to_date
    FROM monthly this
    LEFT JOIN monthly earlier
        ON {null_safe_join_condition("this", "earlier", "pickup_location_id")} AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
    WINDOW year_so_far AS (PARTITION BY this.pickup_location_id, year(this.first_day) ORDER BY this.first_day)
"""

HOURLY_PROFILE = f"""
    SELECT pickup_location_id, isodow(pickup_ts)::INTEGER AS pickup_weekday, hour(pickup_ts)::INTEGER AS pickup_hour,
        count(*) AS trip_count, {_REVENUE} AS total_revenue, sum({DURATION_TENTHS})::BIGINT / count(*) / 10 AS avg_minutes,
        count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS zone_share
    FROM trips_silver GROUP BY 1, 2, 3
"""

ROLLING_REVENUE = f"""
    WITH trips AS (
        SELECT pickup_location_id, pickup_ts::DATE AS pickup_date, total_amount FROM trips_silver
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY _partition_month DESC) = 1)
    SELECT DISTINCT pickup_location_id, pickup_date,
        count(*) OVER one_day AS trip_count, {to_cents("total_amount", over="OVER one_day")} AS total_revenue,
        count(*) OVER seven_days AS trips_7d, {to_cents("total_amount", over="OVER seven_days")} AS revenue_7d
    FROM trips
    WINDOW one_day AS (PARTITION BY pickup_location_id, pickup_date),
        seven_days AS (PARTITION BY pickup_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

_PERCENTILE_BOUNDS = ", ".join(
    f"""minutes[greatest((n * {percentile} + 99) // 100 - (n + 99) // 100, 1)] AS p{percentile}_least,
        minutes[least((n * {percentile} + 99) // 100 + (n + 99) // 100, n)] AS p{percentile}_most"""
    for percentile in (50, 75, 95)
)

# Lower and upper duration bounds allowing a 1% rank error around each exact percentile.
QUARTERLY_DURATION_BOUNDS = f"""
    SELECT pickup_location_id, quarter_label, n AS trip_count, {_PERCENTILE_BOUNDS}
    FROM (
        SELECT pickup_location_id, _partition_month[:4] || '-Q' || quarter({first_day()}) AS quarter_label,
            count(*) AS n, list_sort(list({DURATION_TENTHS} / 10)) AS minutes
        FROM trips_silver WHERE {is_month()} GROUP BY 1, 2)
"""
