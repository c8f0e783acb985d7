"""Merge late-arriving corrections into silver: update, insert and delete trips by their natural key."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.operators.bounded import collect_small, rows_per_label
from terrace.operators.changes import EFFECT_COLUMN, KEPT, apply_changes, to_snapshot
from terrace.operators.joins import plan_merge_batches, split_by_keys
from terrace.operators.rules import filter_rejected_rows
from terrace.plans.partitions import (
    repartition_for_layout,
    get_trip_partitions,
    with_partition_columns,
)
from terrace.run import Run, run_concurrently
from terrace.sources.commit_log import MERGE
from terrace.sources.scratch import materialize
from terrace.sources.table import Table
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT, Warehouse
from terrace.trip_changes import (
    build_change_rules,
    filter_valid_changes,
    is_delete,
    get_latest_changes,
)
from terrace.trips import MONTH_COL, MONTHLY_TRIP_KEY, TRIP_VALUE_COLS, filter_by_months

logger = logging.getLogger(__name__)

LEDGER_TABLE = "corrections_ledger"
REJECTS_TABLE = "corrections_rejected"

# The _source_uri of trips inserted by a correction rather than loaded from a source file.
CORRECTION_SOURCE = "terrace:correction"


@dataclass(frozen=True)
class MergeResult:
    """Metrics for a merge into silver: row counts, affected months and the number of newly quarantined changes."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    months: list[str] = field(default_factory=list)
    set_aside: int = 0

    def __add__(self, other: MergeResult) -> MergeResult:
        return MergeResult(
            **{name: value + getattr(other, name) for name, value in vars(self).items()}
        )


def is_from_source_file() -> Column:
    """Return a column that is true for trips loaded from a source file and false for those inserted by a correction."""
    return ~F.col("_source_uri").eqNullSafe(CORRECTION_SOURCE)


def with_corrections(
    silver_df: DataFrame, latest_changes: DataFrame, run: Run
) -> DataFrame:
    """Apply :func:`terrace.operators.changes.apply_changes` to trips. Inserted trips get their lineage from ``run``."""
    run_id = F.lit(run.run_id)
    run_timestamp = timestamp_ntz_literal(run.clock)
    return apply_changes(
        silver_df,
        latest_changes,
        MONTHLY_TRIP_KEY,
        sets=(*TRIP_VALUE_COLS, "change_id"),
        deletes=is_delete(),
        defaults={
            "_source_uri": F.lit(CORRECTION_SOURCE),
            "_run_id": run_id,
            "_ingested_at": run_timestamp,
            "_silver_run_id": run_id,
            "_silver_at": run_timestamp,
        },
    )


def _quarantine_invalid_changes(
    warehouse: Warehouse, changes: DataFrame, run: Run
) -> int:
    """Append invalid changes and their rejection reasons to the rejects table, skipping duplicates."""
    rejects_table = warehouse.table(REJECTS_TABLE, UNPARTITIONED_LAYOUT)
    rejected_df = filter_rejected_rows(changes, build_change_rules(changes)).distinct()
    if rejects_table.exists():
        rejected_df = rejected_df.join(rejects_table.read(), "change_id", "left_anti")
    return rejects_table.append(rejected_df, run).added_rows


def resolve_latest_changes(
    valid_changes: DataFrame, ledger: DataFrame | None
) -> DataFrame:
    """Return the latest change for each trip in ``valid_changes``, flagged ``known`` if it is already in the ledger."""
    incoming_changes = materialize(
        get_latest_changes(valid_changes).withColumn("known", F.lit(False))
    )
    if ledger is None:
        return incoming_changes
    previous_changes = split_by_keys(
        ledger, incoming_changes, MONTHLY_TRIP_KEY, incoming_changes.count()
    ).touched
    return materialize(
        get_latest_changes(
            incoming_changes.unionByName(
                previous_changes.withColumn("known", F.lit(True))
            )
        )
    )


def append_to_ledger(warehouse: Warehouse, changes: DataFrame, run: Run) -> DataFrame:
    """Append changes that supersede all previous ones, including deletes. Return the latest change per affected trip."""
    valid_changes = filter_valid_changes(changes)
    ledger = warehouse.table(LEDGER_TABLE)
    latest_changes = resolve_latest_changes(
        valid_changes,
        (
            ledger.read(rows_per_label(valid_changes, MONTH_COL))
            if ledger.exists()
            else None
        ),
    )
    ledger.append(
        latest_changes.filter(~F.col("known")).drop("known"), run, rebalance=True
    )
    return latest_changes


def apply_latest_changes(
    trips: DataFrame, latest_changes: DataFrame, run: Run
) -> DataFrame:
    """Apply ``latest_changes`` to ``trips``, merging only the affected keys. Eagerly counts the changes."""
    split = split_by_keys(
        trips, latest_changes, MONTHLY_TRIP_KEY, latest_changes.count()
    )
    merged_df = to_snapshot(with_corrections(split.touched, latest_changes, run))
    return merged_df.unionByName(split.untouched, allowMissingColumns=True)


def apply_ledger_corrections(
    warehouse: Warehouse, trips: DataFrame, months: Collection[str], run: Run
) -> DataFrame:
    """Apply all corrections recorded in the ledger for ``months`` to ``trips``."""
    ledger = warehouse.table(LEDGER_TABLE)
    if not ledger.exists() or set(months).isdisjoint(ledger.labels()):
        return trips
    return apply_latest_changes(
        trips, materialize(get_latest_changes(ledger.read(months))), run
    )


def _merge_batch(
    silver: Table, latest_changes: DataFrame, change_count: int, run: Run
) -> MergeResult:
    """Merge one batch of changes, rewriting only the partitions that contain changed rows."""
    layout = silver.layout()
    candidates = silver.read(get_trip_partitions(latest_changes, layout))
    merged_df = with_corrections(
        split_by_keys(
            candidates, latest_changes, MONTHLY_TRIP_KEY, change_count
        ).touched,
        latest_changes,
        run,
    )
    changed_df = materialize(
        with_partition_columns(merged_df.filter(F.col(EFFECT_COLUMN) != KEPT), layout)
    )
    counts = Counter(dict(collect_small(changed_df.groupBy(EFFECT_COLUMN).count())))
    if not counts:
        return MergeResult()
    changed_partitions = get_trip_partitions(changed_df, layout)
    unchanged_df = split_by_keys(
        silver.read(changed_partitions), changed_df, MONTHLY_TRIP_KEY, counts.total()
    ).untouched
    output_df = repartition_for_layout(to_snapshot(changed_df), layout).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    return MergeResult(
        **counts,
        months=silver.replace(
            output_df, changed_partitions, run, widen=True, kind=MERGE
        ).partitions,
    )


def _merge_latest_changes(
    silver: Table, latest_changes: DataFrame, run: Run
) -> MergeResult:
    silver.settle()
    result = MergeResult()
    for batch in filter(
        None, plan_merge_batches(rows_per_label(latest_changes, MONTH_COL))
    ):
        result += _merge_batch(
            silver, filter_by_months(latest_changes, batch), batch.total(), run
        )
    return result


def merge_corrections(
    warehouse: Warehouse, changes: DataFrame, run: Run | None = None
) -> MergeResult:
    """Merge incoming changes into silver, adding the ``change_id`` column.

    A ledger tracks the latest change per trip, so a late-arriving older change never overrides a
    newer one, including a delete. Every step is idempotent, so it is safe to replay changes or
    retry after a partial failure. Only partitions with changed rows are rewritten: months, or days
    if silver is partitioned by month and day.
    """
    run = run or Run()
    quarantined_count, result = run_concurrently(
        warehouse.spark,
        lambda: _quarantine_invalid_changes(warehouse, changes, run),
        lambda: _merge_latest_changes(
            warehouse.silver, append_to_ledger(warehouse, changes, run), run
        ),
    )
    result = replace(result, set_aside=quarantined_count)
    logger.info("run %s merged corrections: %s", run.run_id, result)
    return result


def read_corrected_trips(warehouse: Warehouse) -> DataFrame:
    """Read the key and value columns of every silver trip, with the ``change_id`` that set them, if any."""
    silver_df = warehouse.silver.read()
    change_id = (
        F.col("change_id")
        if "change_id" in silver_df.columns
        else F.lit(None).cast("bigint")
    )
    return silver_df.select(
        *MONTHLY_TRIP_KEY, *TRIP_VALUE_COLS, change_id.alias("change_id")
    )
