"""DuckDB SQL reference queries for :mod:`terrace.queries.corrections`."""

from terrace.queries.sql_fragments import (
    CLEANED_BRONZE,
    METRIC_COLUMNS,
    KEY,
    VALID,
    is_month,
    null_safe_join_condition,
    to_cents,
    gate_results_sql,
)

_MONTHLY_KEY = f"_partition_month, {KEY}"
_OUTCOMES = (
    "redelivered",
    "set_aside",
    "superseded",
    "inserted",
    "updated",
    "deleted",
    "without_effect",
)
_IS_VALID_CHANGE = f"coalesce({is_month()} AND (change_kind = 'delete' OR (change_kind = 'upsert' AND {VALID})), false)"

CORRECTION_OUTCOMES = f"""
    WITH judged AS (
        SELECT *, {_IS_VALID_CHANGE} AS counts, row_number() OVER (PARTITION BY change_id) AS delivery,
            rank() OVER (PARTITION BY {_MONTHLY_KEY}, counts ORDER BY changed_at DESC, change_id DESC) AS place
        FROM trip_corrections),
    outcomes AS (
        SELECT judged._partition_month, CASE
            WHEN delivery > 1 THEN 'redelivered'
            WHEN NOT counts THEN 'set_aside'
            WHEN place > 1 THEN 'superseded'
            WHEN change_kind = 'delete' THEN if(_silver_at IS NULL, 'without_effect', 'deleted')
            WHEN _silver_at IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
        FROM judged LEFT JOIN trips_silver ON {null_safe_join_condition("judged", "trips_silver", _MONTHLY_KEY)})
    SELECT _partition_month, count(*) AS delivered,
        {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in _OUTCOMES)}
    FROM outcomes GROUP BY 1
"""


def _corrected_trips_sql(silver: str) -> str:
    return f"""
    WITH winners AS (
        FROM trip_corrections WHERE {_IS_VALID_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY {_MONTHLY_KEY} ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT {_MONTHLY_KEY}, {METRIC_COLUMNS}, change_id FROM winners WHERE change_kind = 'upsert'
    UNION ALL
    SELECT {_MONTHLY_KEY}, {METRIC_COLUMNS}, NULL
    FROM {silver} trips ANTI JOIN winners ON {null_safe_join_condition("trips", "winners", _MONTHLY_KEY)}
    """


CORRECTED_TRIPS = _corrected_trips_sql("trips_silver")

CORRECTED_TRIPS_AFTER_PROMOTION = f"""
    WITH fresh AS (FROM ({_corrected_trips_sql(CLEANED_BRONZE)}) SEMI JOIN {CLEANED_BRONZE} USING (_partition_month)),
    promoted AS (FROM {gate_results_sql("fresh")} WHERE passed AND _partition_month = '2023-08')
    SELECT * FROM fresh SEMI JOIN promoted USING (_partition_month)
    UNION ALL
    SELECT * FROM ({CORRECTED_TRIPS}) ANTI JOIN promoted USING (_partition_month)
"""

RESTATED_METRICS = f"""
    SELECT pickup_location_id, _partition_month,
        count(old_total) AS trips_before, count(new_total) AS trips_after,
        coalesce({to_cents("old_total")}, 0) AS revenue_before, coalesce({to_cents("new_total")}, 0) AS revenue_after
    FROM (
        SELECT pickup_location_id, _partition_month, total_amount AS old_total, NULL AS new_total FROM trips_silver
        UNION ALL SELECT pickup_location_id, _partition_month, NULL, total_amount FROM ({CORRECTED_TRIPS}))
    GROUP BY 1, 2 HAVING trips_before <> trips_after OR revenue_before <> revenue_after
"""
