"""DuckDB SQL reference queries for :mod:`terrace.queries.upkeep`, excluding file counts."""

from terrace.queries.sql_fragments import is_month, to_cents

_LATEST_FIRST = "committed_at DESC, snapshot_id DESC"

SORTED_TABLE_SUMMARY = """
    SELECT pickup_location_id, _partition_month, count(*) AS row_count, min(pickup_ts) AS first_pickup,
        max(pickup_ts) AS last_pickup, 0::BIGINT AS out_of_order_rows
    FROM trips_bronze GROUP BY 1, 2
"""

COMMIT_LOG = f"""
    WITH commits AS (
        SELECT row_number() OVER (ORDER BY min(_ingested_at), _partition_month, _run_id) AS commit_number,
            _partition_month, _run_id, count(*) AS added_rows,
            lag(count(*), 1, 0) OVER (PARTITION BY _partition_month ORDER BY min(_ingested_at), _run_id) AS removed_rows
        FROM trips_bronze WHERE {is_month()} GROUP BY 2, 3)
    SELECT *, (sum(added_rows - removed_rows) OVER (ORDER BY commit_number))::BIGINT AS table_rows FROM commits
"""

MONTHS_AFTER_ROLLBACK = """
    SELECT _partition_month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
        max(_ingested_at) FILTER (stays) AS last_ingested_at, NOT bool_and(stays) AS changed
    FROM (SELECT *, _ingested_at <= TIMESTAMP '2023-10-10' AS stays FROM trips_bronze) GROUP BY 1
"""

PICKUP_MONTH_SUMMARY = f"""
    SELECT pickup_month, count(*) AS row_count, count(*) FILTER (pickup_month <> _partition_month) AS moved_rows,
        count(DISTINCT _partition_month) AS delivery_months, {to_cents("total_amount")} AS total_revenue
    FROM (SELECT *, strftime(pickup_ts, '%Y-%m') AS pickup_month FROM trips_silver) GROUP BY 1
"""

ROWS_AFTER_COMPACTION = """
    SELECT _partition_month, count(*) AS row_count, count(DISTINCT trips_bronze) AS distinct_rows
    FROM trips_bronze GROUP BY 1
"""

SNAPSHOT_COUNTS = f"""
    SELECT table_name, count(*) AS snapshot_count, count(*) FILTER (commit_kind = 'append') AS append_count,
        count(*) FILTER (commit_kind = 'overwrite') AS overwrite_count,
        coalesce(sum(added_rows), 0)::BIGINT AS added_rows, coalesce(sum(removed_rows), 0)::BIGINT AS removed_rows,
        min(committed_at) AS first_commit, max(committed_at) AS last_commit,
        first(snapshot_id ORDER BY {_LATEST_FIRST}) AS latest_snapshot_id
    FROM table_snapshots GROUP BY 1
"""

SNAPSHOT_ANCESTRY = f"""
    WITH RECURSIVE walk AS (
        (SELECT table_name, snapshot_id, parent_id, [snapshot_id] AS visited FROM table_snapshots
            QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY {_LATEST_FIRST}) = 1)
        UNION ALL
        SELECT parent.table_name, parent.snapshot_id, parent.parent_id, list_append(visited, parent.snapshot_id)
        FROM walk JOIN table_snapshots parent
            ON parent.snapshot_id = walk.parent_id AND parent.table_name = walk.table_name
        WHERE NOT list_contains(visited, parent.snapshot_id))
    SELECT snapshot_id, table_name, len(visited) - 1 AS steps_from_head, visited IS NOT NULL AS on_current_line
    FROM table_snapshots LEFT JOIN walk USING (snapshot_id, table_name)
"""

EXPIRY_SUMMARY = f"""
    WITH judged AS (
        SELECT *, committed_at < TIMESTAMP '2024-06-01'
            AND row_number() OVER (PARTITION BY table_name ORDER BY {_LATEST_FIRST}) > 1 AS expired
        FROM table_snapshots),
    uses AS (SELECT table_name, expired, unnest(data_files) AS file_path FROM judged),
    freed AS (
        SELECT table_name, count(*) AS files, sum(size_bytes) AS bytes
        FROM (SELECT DISTINCT table_name, file_path FROM uses WHERE expired AND file_path IS NOT NULL)
        ANTI JOIN (SELECT file_path FROM uses WHERE NOT expired) USING (file_path)
        LEFT JOIN (SELECT file_path, size_bytes FROM warehouse_files) USING (file_path)
        GROUP BY 1)
    SELECT table_name, count(*) FILTER (expired) AS expired_snapshots, count(*) FILTER (NOT expired) AS kept_snapshots,
        coalesce(max(files), 0) AS freed_files, coalesce(max(bytes), 0)::BIGINT AS freed_bytes
    FROM judged LEFT JOIN freed USING (table_name) GROUP BY 1
"""

UNMATCHED_FILES = """
    WITH uses AS (SELECT table_name, unnest(data_files) AS file_path FROM table_snapshots)
    SELECT file_path, table_name,
        CASE WHEN modified_at < TIMESTAMP '2024-06-28' THEN 'orphan' ELSE 'recent' END AS status, size_bytes
    FROM warehouse_files ANTI JOIN uses USING (file_path)
    UNION ALL
    SELECT file_path, min(table_name), 'missing', NULL
    FROM uses ANTI JOIN warehouse_files USING (file_path) WHERE file_path IS NOT NULL GROUP BY 1
"""
