"""DuckDB SQL reference queries for :mod:`terrace.queries.ingestion`. Source file paths are excluded."""

from terrace.queries.sql_fragments import AS_OF, FEED, is_month, to_cents

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _as_int(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({_trimmed(expr)}, '{_NUMBER_PATTERN}')
        THEN try_cast(trunc(try_cast({_trimmed(expr)} AS DOUBLE)) AS INTEGER) END"""


def _as_double(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match(lower({_trimmed(expr)}), '{_NUMBER_PATTERN}(e[+-]?[0-9]+)?|[+-]?(nan|inf|infinity)')
        THEN try_cast({_trimmed(expr)} AS DOUBLE) END"""


_LEGACY_FEED = """(
    SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
        PassengerCount AS passenger_count, TripDistance AS trip_distance, RateCodeID AS rate_code_i_d,
        storeAndFwdFlag AS store_and_fwd_flag, PULocationID AS pickup_location_id,
        DOLocationID AS dropoff_location_id, FareAmount AS fare_amount,
        coalesce(TipAmount, tip_amount) AS tip_amount, Tolls_Amount AS tolls__amount,
        TotalAmount AS total_amount, MeterNote AS meter_note, source_month
    FROM trip_feed_legacy)"""

CONFORMED_FEED = f"SELECT * RENAME (_partition_month AS source_month) FROM {FEED}"

FEED_WITH_LINEAGE = f"SELECT *, 'run-1' AS _run_id, {AS_OF} AS _ingested_at FROM {FEED} WHERE {is_month()}"

INGESTED_MONTH = f"{FEED_WITH_LINEAGE} AND _partition_month = '2024-01'"

LOADS_AFTER_REINGEST = f"""
    SELECT _partition_month, _run_id, count(*) AS row_count, {to_cents("total_amount")} AS amount_sum
    FROM (
        SELECT _partition_month, _run_id, total_amount FROM trips_bronze WHERE _partition_month <> '2023-12'
        UNION ALL
        SELECT source_month, 'run-2', total_amount FROM trip_feed WHERE source_month = '2023-12')
    GROUP BY 1, 2
"""

INGESTED_LEGACY_FEED = f"""
    SELECT * RENAME (source_month AS _partition_month), 'run-1' AS _run_id, {AS_OF} AS _ingested_at
    FROM {_LEGACY_FEED} WHERE {is_month("source_month")}
"""

_COLUMN_STATS = (
    r"{'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*)))} AS '\0'"
)

COLUMNS_ACROSS_SCHEMA_VERSIONS = f"""
    WITH legacy AS (
        UNPIVOT (SELECT {_COLUMN_STATS} FROM {_LEGACY_FEED})
        ON COLUMNS(*) INTO NAME column_name VALUE old),
    recent AS (
        UNPIVOT (SELECT {_COLUMN_STATS} FROM ({CONFORMED_FEED}))
        ON COLUMNS(*) INTO NAME column_name VALUE new)
    SELECT column_name,
        CASE WHEN new IS NULL THEN 'legacy' WHEN old IS NULL THEN 'current' ELSE 'both' END AS found_in,
        coalesce(old.type <> new.type, false) AS types_differ,
        coalesce(old.filled, 0) + coalesce(new.filled, 0) AS filled_rows,
        (SELECT count(*) FROM trip_feed_legacy) + (SELECT count(*) FROM trip_feed) AS table_rows
    FROM legacy FULL JOIN recent USING (column_name)
"""

TYPED_LEGACY_FEED = f"""
    SELECT {_as_int("vendor_id")} AS vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id,
        {_as_int("passenger_count")} AS passenger_count, {_as_double("trip_distance")} AS trip_distance,
        {_as_double("fare_amount")} AS fare_amount, {_as_double("total_amount")} AS total_amount, source_month
    FROM {_LEGACY_FEED}
"""

CAST_FAILURES = f"""
    WITH cells AS (
        SELECT source_month, column_name, cell, coalesce({_trimmed("cell")}, '') = '' AS missing,
            CASE WHEN column_name IN ('VendorID', 'PassengerCount') THEN {_as_int("cell")}
                ELSE {_as_double("cell")} END IS NOT NULL AS readable,
            count(*) OVER (PARTITION BY source_month, column_name, cell) AS frequency
        FROM trip_feed_legacy UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (VendorID, PassengerCount, TripDistance, FareAmount, TotalAmount)))
    SELECT source_month, column_name, count(*) FILTER (missing) AS missing_rows,
        count(*) FILTER (readable) AS readable_rows,
        count(*) FILTER (NOT missing AND NOT readable) AS unreadable_rows,
        first(cell ORDER BY frequency DESC, cell) FILTER (NOT missing AND NOT readable) AS commonest_unreadable
    FROM cells GROUP BY 1, 2
"""

MONTH_LABELS = f"""
    SELECT feed_name, source_month, count(*) AS row_count, {is_month("source_month")} AS well_formed
    FROM (
        SELECT 'trip_feed' AS feed_name, source_month FROM trip_feed
        UNION ALL SELECT 'trip_feed_legacy', source_month FROM trip_feed_legacy)
    GROUP BY 1, 2
"""
