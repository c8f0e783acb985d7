"""Apply upserts and deletes to rows by their natural key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.joins import join_null_safe

EFFECT_COLUMN = "_effect"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    *,
    sets: Sequence[str],
    deletes: Column,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``target``. Keys must be unique on both sides, so the join cannot be skewed.

    A change deletes its row when ``deletes`` is true. Otherwise it upserts the ``sets`` columns,
    including nulls. Other columns are unchanged on update; on insert they come from ``defaults`` or
    are null. Any ``sets`` columns missing from ``target`` are added.

    The result still includes deleted rows, and ``_effect`` records each row's change type. Use
    :func:`to_snapshot` to get the updated table.
    """
    missing_columns = {
        n: F.lit(None).cast(changes.schema[n].dataType)
        for n in sets
        if n not in target.columns
    }
    target = target.withColumns(missing_columns)
    source = changes.select(
        *key, F.struct(*sets).alias("_new"), deletes.eqNullSafe(True).alias("_deletes")
    )
    merged = join_null_safe(
        target.withColumn("_stored", F.lit(True)), source, key, "full"
    )

    is_new = F.col("_stored").isNull()
    new_values = F.col("_new")
    is_upsert = ~F.col("_deletes")
    effect = (
        F.when(F.col("_deletes"), DELETED)
        .when(is_new, INSERTED)
        .when(is_upsert & ~new_values.eqNullSafe(F.struct(*sets)), UPDATED)
        .otherwise(KEPT)
    )
    values = {
        name: F.when(is_new, value).otherwise(F.col(name))
        for name, value in (defaults or {}).items()
    }
    values |= {
        name: F.when(is_upsert, new_values[name]).otherwise(F.col(name))
        for name in sets
    }
    return (
        merged.filter(~is_new | is_upsert)
        .withColumns({EFFECT_COLUMN: effect, **values})
        .select(*target.columns, EFFECT_COLUMN)
    )


def to_snapshot(merged: DataFrame) -> DataFrame:
    """Drop deleted rows and the ``_effect`` column from the result of :func:`apply_changes`."""
    return merged.filter(F.col(EFFECT_COLUMN) != DELETED).drop(EFFECT_COLUMN)
