"""Silver: cast bronze rows, drop invalid and duplicate trips, and publish months that pass the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.functions.months import is_month, require_month, require_months
from terrace.operators.bounded import collect_small, rows_per_label
from terrace.operators.conform import cast_columns
from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.gate import (
    Check,
    QualityGateError,
    errors_by_group,
    evaluate_checks,
)
from terrace.operators.rules import filter_rejected_rows, filter_valid_rows
from terrace.operators.schema import compare_schemas
from terrace.plans.corrections import is_from_source_file, apply_ledger_corrections
from terrace.plans.partitions import repartition_for_layout, with_partition_columns
from terrace.run import MONTHS_PER_BATCH, Run, run_concurrently
from terrace.sources.literals import literal_frame
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    DEDUP_ORDER,
    filter_by_months,
    build_silver_checks,
    build_trip_rules,
    filter_valid_trips,
)

logger = logging.getLogger(__name__)

VALID_TABLE = "trips_valid"
QUARANTINE_TABLE = "trips_quarantine"

# A month with at least this many rows produces adequately sized files on its own.
LARGE_MONTH_ROWS = 1_000_000


@dataclass(frozen=True)
class PromotionResult:
    """Result of promoting one month. ``error`` holds the violations if it failed the quality gate."""

    month: str
    bronze_rows: int
    kept_rows: int
    error: QualityGateError | None

    @property
    def published(self) -> bool:
        """Whether the cleaned rows passed the quality gate and overwrote the stored month."""
        return self.error is None

    @property
    def dropped_rows(self) -> int:
        """Number of bronze rows that were invalid, duplicates, or deleted by a correction."""
        return self.bronze_rows - self.kept_rows

    @property
    def dropped_pct(self) -> float:
        """``dropped_rows`` as a percentage of bronze rows, or 0 if there are none."""
        return 100 * self.dropped_rows / max(self.bronze_rows, 1)


def with_silver_lineage(trips: DataFrame, run: Run) -> DataFrame:
    """Add lineage columns with the promotion run's ID and timestamp."""
    return trips.withColumns(
        {
            "_silver_run_id": F.lit(run.run_id),
            "_silver_at": timestamp_ntz_literal(run.clock),
        }
    )


def to_silver(trips: DataFrame, run: Run, month: str | None = None) -> DataFrame:
    """Validate trips and then deduplicate per month, so an invalid duplicate never displaces a valid row.

    Bronze lineage columns are optional, and extra columns are passed through.

    :param month: month to assign to all trips, overriding any existing value.
    """
    if month is not None:
        trips = trips.withColumn(MONTH_COL, F.lit(require_month(month)))
    order_cols = [name for name in DEDUP_ORDER if name in trips.columns]
    return with_silver_lineage(
        deduplicate_by_key(filter_valid_trips(trips), MONTHLY_TRIP_KEY, order_cols), run
    )


def _build_silver_rows(
    warehouse: Warehouse, bronze: DataFrame, bronze_counts: Mapping[str, int], run: Run
) -> DataFrame:
    """Clean and correct the given months, distributing rows so tasks do not write a small file per partition.

    Deduplication spreads a month across all tasks, so each large month is shuffled separately.
    Small months share one shuffle and are then repartitioned. If silver is partitioned more finely
    than by month, all months are repartitioned.
    """
    layout = warehouse.silver.layout()

    def transform_months(months: list[str]) -> DataFrame:
        df = apply_ledger_corrections(
            warehouse, to_silver(filter_by_months(bronze, months), run), months, run
        )
        df = with_partition_columns(df, layout)
        return (
            repartition_for_layout(df, layout)
            if len(months) * len(layout.partition_by) > 1
            else df
        )

    large_month_groups = [
        [month]
        for month, row_count in bronze_counts.items()
        if row_count >= LARGE_MONTH_ROWS
    ]
    small_months = [
        month
        for month, row_count in bronze_counts.items()
        if row_count < LARGE_MONTH_ROWS
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(transform_months, filter(None, [small_months, *large_month_groups])),
    )


def _promotion_checks(run: Run) -> list[Check]:
    """Build the silver checks. The non-empty check counts only source trips, so corrections alone cannot pass it."""
    not_empty_check, *other_checks = build_silver_checks(run.clock)
    return [
        replace(
            not_empty_check,
            count=F.count_if(is_from_source_file()),
            fails=lambda source_count, _: source_count == 0,
        ),
        *other_checks,
    ]


def _cast_to_stored_types(cleaned_df: DataFrame, silver: Table) -> DataFrame:
    """Cast to silver's existing column types, even if bronze was widened to string. New columns pass through."""
    if not silver.exists():
        return cleaned_df
    stored_schema = silver.definition().schema
    retyped_cols = compare_schemas(stored_schema, cleaned_df.schema).retyped
    return cast_columns(
        cleaned_df,
        {name: stored_schema[name].dataType.simpleString() for name in retyped_cols},
    )


def _promote_batch(
    warehouse: Warehouse, bronze: DataFrame, bronze_counts: dict[str, int], run: Run
) -> list[PromotionResult]:
    """Stage a batch of cleaned months once, run quality checks on the staged files, and publish months that pass."""
    silver = warehouse.silver
    months = list(bronze_counts)
    cleaned_df = _build_silver_rows(warehouse, bronze, bronze_counts, run)
    staged = silver.stage(_cast_to_stored_types(cleaned_df, silver), months, widen=True)

    empty_months = [month for month in months if month not in staged.written.labels]
    checks = _promotion_checks(run)
    check_results = collect_small(
        evaluate_checks(staged.read(), checks, by=MONTH_COL, expected=empty_months)
    )
    errors = errors_by_group(check_results, MONTH_COL)
    if errors:
        _record_violations(warehouse, errors, run)
    if passed_months := [month for month in months if month not in errors]:
        silver.publish(staged.only(passed_months), run.noting_lineage())

    kept_counts = {
        result[MONTH_COL]: result.bad_rows
        for result in check_results
        if result.check_name == checks[0].name
    }
    return [
        PromotionResult(
            month, bronze_counts[month], kept_counts[month], errors.get(month)
        )
        for month in months
    ]


def promote_months(
    warehouse: Warehouse,
    months: Iterable[str] | None = None,
    run: Run | None = None,
    *,
    bronze: DataFrame | None = None,
) -> list[PromotionResult]:
    """Promote ``months`` (default: all well-formed months in bronze), validating each independently.

    Existing corrections are applied before the quality gate, so deleted trips never reappear.
    A month that passes is overwritten with exactly the validated rows. A month that fails keeps
    its existing rows, and its violations are recorded.

    :param bronze: rows to promote instead of the warehouse's bronze table.
    """
    months = None if months is None else require_months(months)
    if months == []:
        return []
    run = run or Run()
    bronze = (
        warehouse.bronze.read(months)
        if bronze is None
        else filter_by_months(bronze, months)
    )
    bronze_counts = rows_per_label(bronze, MONTH_COL)

    promotions = []
    for batch in batched(
        months or sorted(filter(is_month, bronze_counts)), MONTHS_PER_BATCH
    ):
        for promotion in _promote_batch(
            warehouse, bronze, {month: bronze_counts[month] for month in batch}, run
        ):
            _log_promotion(promotion, run)
            promotions.append(promotion)
    return promotions


def promote_month(
    warehouse: Warehouse,
    month: str,
    run: Run | None = None,
    *,
    bronze: DataFrame | None = None,
) -> PromotionResult:
    """Promote one month. If it fails the quality gate, publish nothing and raise :class:`QualityGateError`."""
    [promotion] = promote_months(warehouse, [month], run, bronze=bronze)
    if promotion.error:
        raise promotion.error
    return promotion


def _log_promotion(promotion: PromotionResult, run: Run) -> None:
    month = promotion.month
    logger.info(
        "%s: %d rows (%.1f%%) are invalid or repeated",
        month,
        promotion.dropped_rows,
        promotion.dropped_pct,
    )
    if promotion.published:
        logger.info(
            "%s: run %s wrote %d rows to silver", month, run.run_id, promotion.kept_rows
        )
    else:
        logger.warning("%s", promotion.error)


def _record_violations(
    warehouse: Warehouse, errors: dict[str, QualityGateError], run: Run
) -> None:
    violations = [
        (month, *violation)
        for month, error in errors.items()
        for violation in error.violations
    ]
    violations_df = literal_frame(
        warehouse.spark,
        violations,
        f"{MONTH_COL} string, check_name string, detail string",
    ).coalesce(1)
    audit_df = violations_df.withColumns(
        {"run_id": F.lit(run.run_id), "checked_at": timestamp_ntz_literal(run.clock)}
    )
    warehouse.violations.append(audit_df, run)


def quarantine_invalid_rows(
    warehouse: Warehouse, run: Run | None = None, *, bronze: DataFrame | None = None
) -> dict[str, int]:
    """Split bronze into a valid table and a quarantine table with rejection reasons, rebuilding both.

    Bronze column types and duplicates are preserved. Returns the number of rows written to each table.
    """
    run = run or Run()
    bronze = warehouse.bronze.read() if bronze is None else bronze
    rules = build_trip_rules(bronze)
    valid_table = warehouse.table(VALID_TABLE)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)
    staged_valid, staged_rejected = run_concurrently(
        warehouse.spark,
        lambda: valid_table.stage(filter_valid_rows(bronze, rules), partitions=None),
        lambda: quarantine_table.stage(
            filter_rejected_rows(bronze, rules), partitions=None, rebalance=True
        ),
    )
    row_counts = {
        VALID_TABLE: valid_table.publish(staged_valid, run).added_rows,
        QUARANTINE_TABLE: quarantine_table.publish(staged_rejected, run).added_rows,
    }
    logger.info("run %s split bronze into %s", run.run_id, row_counts)
    return row_counts
