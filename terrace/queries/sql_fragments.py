"""DuckDB SQL fragments shared by the ``_sql`` reference modules, independent of the Spark code."""

from __future__ import annotations

KEY = "vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id"
METRIC_COLUMNS = "passenger_count, trip_distance, fare_amount, total_amount"
AS_OF = "TIMESTAMP '2024-07-01'"

VALID = """coalesce(pickup_ts < dropoff_ts AND passenger_count BETWEEN 1 AND 8
    AND trip_distance > 0 AND total_amount > 0, false)"""

FEED = """(
    SELECT * RENAME (VendorID AS vendor_id, tpep_pickup_datetime AS pickup_ts,
        tpep_dropoff_datetime AS dropoff_ts, RatecodeID AS rate_code_id,
        PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
        Airport_fee AS airport_fee, source_month AS _partition_month)
    FROM trip_feed)"""

# The quality gate, as an aggregate predicate over one month's cleaned trips.
PASSES_GATE = f"""(count(*) > 0 AND 20 * (count(*) - count(vendor_id)) <= count(*)
    AND min(total_amount) >= 0.01 AND min(trip_distance) >= 0.01 AND max(pickup_ts) <= {AS_OF})"""

DURATION_TENTHS = (
    "round((floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts))) / 6)::BIGINT"
)


def is_month(month_expr: str = "_partition_month") -> str:
    """Return a predicate that checks whether ``month_expr`` is a valid YYYY-MM month."""
    return f"coalesce(regexp_full_match({month_expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def first_day(month_expr: str = "_partition_month") -> str:
    """Return SQL for the first day of a valid YYYY-MM month."""
    return f"try_cast({month_expr} || '-01' AS DATE)"


def null_safe_join_condition(left: str, right: str, columns: str) -> str:
    """Return a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def to_cents(amount: str, divisor: str = "1", over: str = "") -> str:
    """Return SQL for the exact sum of ``amount`` divided by ``divisor``, rounded half-up to cents. NaN propagates."""
    scaled_sum = f"sum(replace(try_cast(({amount})::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '.', '')::HUGEINT) {over}"
    scaled_divisor = f"({divisor})::HUGEINT * {10**16}"
    non_finite_sum = f"sum(CASE WHEN NOT isfinite({amount}) THEN {amount} END) {over}"
    return f"coalesce({non_finite_sum}, (sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {scaled_divisor}) // (2 * {scaled_divisor})))::BIGINT / 100)"


def cast_integer_columns(trips: str) -> str:
    """Return a subquery over ``trips`` that casts ``vendor_id`` and ``passenger_count`` to integers."""
    return f"""(SELECT * REPLACE (try_cast(vendor_id AS INTEGER) AS vendor_id,
        try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count) FROM {trips})"""


def clean_trips_sql(trips: str, order_by: str) -> str:
    """Return a subquery that deduplicates valid trips per month, keeping the first row by ``order_by``."""
    return f"""(SELECT * FROM {cast_integer_columns(trips)} WHERE {VALID}
        QUALIFY row_number() OVER (PARTITION BY _partition_month, {KEY} ORDER BY {order_by}) = 1)"""


def descending(columns: str) -> str:
    """Return an ORDER BY list that sorts ``columns`` in descending order with nulls last."""
    return ", ".join(f"{name.strip()} DESC NULLS LAST" for name in columns.split(","))


REVENUE_METRICS = f"""count(*) AS trip_count, {to_cents("total_amount")} AS total_revenue,
    {to_cents("total_amount", "count(*)")} AS avg_revenue,
    {to_cents("trip_distance", "count(*)")} AS avg_distance_miles"""

DURATION_METRICS = ", ".join(
    f"list_sort(list({DURATION_TENTHS}))[(count(*) * {percentile} + 99) // 100] / 10 AS p{percentile}_minutes"
    for percentile in (50, 75, 95)
)

VALID_BRONZE = f"(SELECT * FROM {cast_integer_columns('trips_bronze')} WHERE {VALID})"

CLEANED_FEED = clean_trips_sql(
    f"(SELECT * FROM {FEED} WHERE {is_month()})",
    descending("total_amount, trip_distance"),
)

# All trip columns used to break ties between duplicates from the same load, in priority order.
TIEBREAK_COLUMNS = """total_amount, trip_distance, passenger_count, rate_code_id, store_and_fwd_flag, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee"""

CLEANED_BRONZE = clean_trips_sql(
    "trips_bronze",
    descending(f"_ingested_at, {TIEBREAK_COLUMNS}, _source_uri, _run_id"),
)


def gate_results_sql(cleaned_trips: str) -> str:
    """Return SQL for the row count (``kept``) and quality gate result (``passed``) per month with cleaned trips."""
    return f"(SELECT _partition_month, count(*) AS kept, {PASSES_GATE} AS passed FROM {cleaned_trips} GROUP BY 1)"


def combined_marts_sql(trips: str) -> str:
    """Return a query for the metrics of both gold marts per zone and month."""
    return f"""SELECT pickup_location_id, _partition_month, {REVENUE_METRICS}, {DURATION_METRICS}
        FROM {trips} GROUP BY 1, 2"""
