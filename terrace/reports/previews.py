"""Dry-run reports that preview a job's results without writing any data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.money import money_sum
from terrace.functions.values import is_finite
from terrace.operators.bounded import rows_per_label
from terrace.operators.changes import DELETED, EFFECT_COLUMN, INSERTED, UPDATED
from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.joins import join_null_safe, split_by_keys
from terrace.operators.rules import is_valid
from terrace.plans.corrections import resolve_latest_changes, with_corrections
from terrace.run import Run
from terrace.trip_changes import build_change_rules, filter_valid_changes
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    DEDUP_ORDER,
    filter_by_months,
    build_trip_rules,
    filter_valid_trips,
)


def revenue_bridge(bronze: DataFrame) -> DataFrame:
    """Reconcile each month's delivered revenue into invalid, duplicate and promoted amounts.

    Null and non-finite totals count as zero. Each metric is rounded to cents independently.
    """
    amount = F.when(is_finite(F.col("total_amount")), F.col("total_amount")).otherwise(
        0.0
    )
    validation_status = F.when(is_valid(build_trip_rules(bronze)), "valid").otherwise(
        "invalid"
    )
    valid_df = filter_valid_trips(bronze).select(*MONTHLY_TRIP_KEY, *DEDUP_ORDER)
    deduplicated_df = deduplicate_by_key(valid_df, MONTHLY_TRIP_KEY, DEDUP_ORDER)
    amounts_df = bronze.select(
        MONTH_COL, validation_status.alias("kind"), amount.alias("amount")
    ).union(deduplicated_df.select(MONTH_COL, F.lit("kept"), amount))

    return amounts_df.groupBy(MONTH_COL).agg(
        money_sum("if(kind = 'kept', 0, amount)").alias("delivered_revenue"),
        money_sum("if(kind = 'invalid', amount, 0)").alias("invalid_revenue"),
        money_sum(
            "CASE kind WHEN 'valid' THEN amount WHEN 'kept' THEN -amount ELSE 0 END"
        ).alias("duplicate_revenue"),
        money_sum("if(kind = 'kept', amount, 0)").alias("kept_revenue"),
    )


def correction_outcomes(
    silver_df: DataFrame, changes_df: DataFrame, ledger_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows in a batch of corrections by month and outcome.

    Each row is a duplicate (``redelivered``), invalid (``set_aside``), ``superseded`` by a later change,
    or the latest change for its trip. Latest changes count as ``inserted``, ``updated``, ``deleted`` or
    ``without_effect``. Outcomes come from the merge logic itself, so an upsert with unchanged values
    counts as an update because it sets the trip's ``change_id``.

    :param ledger_df: previously merged changes.
    """
    # Rows with the same change_id are identical, so a redelivery never adds a group.
    change_counts_df = changes_df.groupBy(
        MONTH_COL, "change_id", is_valid(build_change_rules(changes_df)).alias("counts")
    ).count()
    received_counts_df = change_counts_df.groupBy(MONTH_COL).agg(
        F.sum("count").alias("delivered"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        F.count_if(~F.col("counts")).alias("set_aside"),
        F.count_if("counts").alias("counting"),
    )

    latest_df = resolve_latest_changes(filter_valid_changes(changes_df), ledger_df)
    month_counts = rows_per_label(latest_df, MONTH_COL)
    affected_df = split_by_keys(
        filter_by_months(silver_df, month_counts),
        latest_df,
        MONTHLY_TRIP_KEY,
        month_counts.total(),
    ).touched
    merged_df = with_corrections(affected_df, latest_df, Run()).select(
        MONTH_COL, EFFECT_COLUMN
    )
    batch_latest_df = latest_df.join(change_counts_df, "change_id", "left_semi").select(
        MONTH_COL, F.lit("winning")
    )
    count_exprs = (
        F.count_if(F.col(EFFECT_COLUMN) == name).alias(name)
        for name in ("winning", INSERTED, UPDATED, DELETED)
    )
    effect_counts_df = (
        merged_df.union(batch_latest_df).groupBy(MONTH_COL).agg(*count_exprs)
    )

    monthly_df = join_null_safe(
        received_counts_df, effect_counts_df, [MONTH_COL], "left"
    ).fillna(0)
    return monthly_df.select(
        MONTH_COL,
        "delivered",
        "redelivered",
        "set_aside",
        (F.col("counting") - F.col("winning")).alias("superseded"),
        "inserted",
        "updated",
        "deleted",
        (
            F.col("winning") - F.col("inserted") - F.col("updated") - F.col("deleted")
        ).alias("without_effect"),
    )
