"""DuckDB SQL reference queries for :mod:`terrace.queries.audits`."""

from terrace.queries.sql_fragments import (
    FEED,
    METRIC_COLUMNS,
    KEY,
    VALID_BRONZE,
    first_day,
    is_month,
    null_safe_join_condition,
)

_MONTHLY_KEY = f"_partition_month, {KEY}"
_IN_BOTH_TIERS = """_partition_month IN (
    SELECT _partition_month FROM trips_bronze INTERSECT SELECT _partition_month FROM trips_silver)"""

CONFLICTING_DUPLICATES = f"""
    SELECT {_MONTHLY_KEY}, count(*) AS copies, count(DISTINCT row({METRIC_COLUMNS})) AS versions,
        count(DISTINCT _run_id) AS loads, min(total_amount) AS min_total, max(total_amount) AS max_total
    FROM {VALID_BRONZE} GROUP BY {_MONTHLY_KEY} HAVING versions > 1
"""

DUPLICATES_ACROSS_MONTHS = f"""
    SELECT later.*, first_month, first_total
    FROM (SELECT {_MONTHLY_KEY}, total_amount FROM trips_silver) later
    JOIN (
        SELECT {KEY}, min(_partition_month) AS first_month, arg_min(total_amount, _partition_month) AS first_total
        FROM trips_silver GROUP BY {KEY}) earliest ON {null_safe_join_condition("later", "earliest", KEY)}
    WHERE _partition_month <> first_month
"""

RESENT_TRIP_CLUSTERS = f"""
    WITH RECURSIVE trips AS (
        SELECT {KEY}, count(*) AS row_count, row_number() OVER (ORDER BY pickup_ts, dropoff_ts, {KEY}) AS id
        FROM trips_bronze WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL GROUP BY {KEY}),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS neighbour
        FROM trips a JOIN trips b ON {null_safe_join_condition("a", "b", "vendor_id, pickup_location_id, dropoff_location_id")}
        WHERE a.id <> b.id AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 5000000
            AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 5000000),
    reachable AS (
        SELECT id, id AS member FROM links
        UNION SELECT reachable.id, neighbour FROM reachable JOIN links ON links.id = member)
    SELECT trips.* EXCLUDE (id), cluster_size, earliest.pickup_ts AS first_pickup_ts,
        earliest.dropoff_ts AS first_dropoff_ts
    FROM trips
    JOIN (SELECT id, count(*) AS cluster_size, min(member) AS first_id FROM reachable GROUP BY id) USING (id)
    JOIN trips earliest ON earliest.id = first_id
"""

REDELIVERY_CHANGES = f"""
    WITH delivered AS (FROM {FEED} WHERE _partition_month IN (SELECT _partition_month FROM trips_bronze)),
    held AS (
        SELECT * EXCLUDE (_source_uri, _run_id, _ingested_at) FROM trips_bronze
        WHERE _partition_month IN (SELECT source_month FROM trip_feed)),
    unmatched AS ((FROM delivered EXCEPT ALL FROM held) UNION ALL (FROM held EXCEPT ALL FROM delivered)),
    counts AS (
        SELECT {_MONTHLY_KEY}, count(*) FILTER (is_held) AS stored_rows, count(*) FILTER (NOT is_held) AS delivered_rows
        FROM (SELECT *, true AS is_held FROM held UNION ALL SELECT *, false FROM delivered) GROUP BY {_MONTHLY_KEY})
    SELECT {_MONTHLY_KEY},
        CASE WHEN stored_rows = 0 THEN 'added' WHEN delivered_rows = 0 THEN 'removed' ELSE 'changed' END AS difference,
        stored_rows, delivered_rows
    FROM counts SEMI JOIN unmatched ON {null_safe_join_condition("counts", "unmatched", _MONTHLY_KEY)}
"""

TIER_RECONCILIATION = f"""
    WITH bronze_keys AS (SELECT {_MONTHLY_KEY} FROM {VALID_BRONZE}),
    silver_keys AS (SELECT {_MONTHLY_KEY} FROM trips_silver),
    outcomes AS (
        SELECT _partition_month, 'equal' AS outcome FROM (
            SELECT {_MONTHLY_KEY}, {METRIC_COLUMNS} FROM {VALID_BRONZE}
            INTERSECT SELECT {_MONTHLY_KEY}, {METRIC_COLUMNS} FROM trips_silver)
        UNION ALL SELECT _partition_month, 'both' FROM (FROM bronze_keys INTERSECT FROM silver_keys)
        UNION ALL SELECT _partition_month, 'bronze' FROM (FROM bronze_keys EXCEPT FROM silver_keys)
        UNION ALL SELECT _partition_month, 'silver' FROM (FROM silver_keys EXCEPT FROM bronze_keys))
    SELECT _partition_month, count(*) FILTER (outcome = 'equal') AS matching,
        count(*) FILTER (outcome = 'both') - matching AS differing,
        count(*) FILTER (outcome = 'bronze') AS only_bronze, count(*) FILTER (outcome = 'silver') AS only_silver
    FROM outcomes WHERE {_IN_BOTH_TIERS} GROUP BY 1
"""

MART_RECONCILIATION = f"""
    SELECT pickup_location_id, _partition_month, nullif(count(*) FILTER (in_silver), 0) AS revenue_trips,
        nullif(count(*) FILTER (NOT in_silver), 0) AS duration_trips,
        CASE WHEN revenue_trips = duration_trips THEN 'equal' WHEN revenue_trips <> duration_trips THEN 'different'
            WHEN revenue_trips IS NULL THEN 'only_duration' ELSE 'only_revenue' END AS status
    FROM (
        SELECT {_MONTHLY_KEY}, true AS in_silver FROM trips_silver
        UNION ALL SELECT DISTINCT {_MONTHLY_KEY}, false FROM {VALID_BRONZE})
    WHERE {_IN_BOTH_TIERS} GROUP BY 1, 2
"""

LOAD_LINEAGE = f"""
    WITH loads AS (
        SELECT _partition_month, _run_id, min(_ingested_at) AS ingested_at,
            row_number() OVER (PARTITION BY _partition_month ORDER BY min(_ingested_at), _run_id) AS load_number,
            count(*) AS row_count, count(DISTINCT row({KEY})) AS trip_keys
        FROM trips_bronze GROUP BY 1, 2),
    firsts AS (
        SELECT _partition_month, min(load_number) AS load_number
        FROM trips_bronze JOIN loads USING (_partition_month, _run_id) GROUP BY {_MONTHLY_KEY})
    SELECT *,
        (SELECT count(*) FROM firsts WHERE {null_safe_join_condition("firsts", "loads", "_partition_month, load_number")}) AS new_keys,
        (SELECT count(*) FROM trips_silver WHERE {null_safe_join_condition("trips_silver", "loads", "_partition_month, _run_id")})
            AS silver_rows
    FROM loads
"""

LATENESS = f"""
    SELECT _partition_month, vendor_id, datediff('month', pickup_ts, {first_day()})::INTEGER AS months_late,
        count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY _partition_month, vendor_id) AS vendor_share
    FROM trips_bronze WHERE {is_month()} GROUP BY 1, 2, 3
"""
