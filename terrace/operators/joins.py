"""Null-safe joins on natural keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import row_hash
from terrace.operators.bounded import MAX_BROADCAST_ROWS


class KeySplit(NamedTuple):
    """Target rows, split by whether their key matches an incoming row."""

    touched: DataFrame
    untouched: DataFrame


def order_timestamps_first(frame: DataFrame, key: Sequence[str]) -> list[str]:
    """Put timestamp key columns first, since Spark sorts fastest on a high-cardinality leading column."""
    types = dict(frame.dtypes)
    return sorted(key, key=lambda name: not types[name].startswith("timestamp"))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, but with null-safe key equality."""
    right_aliases = {
        name: f"_right_{name}" for name in order_timestamps_first(left, key)
    }
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def plan_merge_batches(incoming_rows: Counter[str | None]) -> list[Counter[str | None]]:
    """Pack incoming partitions by row count into merge batches sized for the broadcast in :func:`split_by_keys`.

    Typically most rows fall in the latest month, with a few in each of many older months. The older months
    are then merged in one batch without a shuffle. Empty input produces one empty batch.
    """
    batches: list[Counter[str | None]] = [Counter()]
    for partition, row_count in reversed(incoming_rows.most_common()):
        if batches[-1] and batches[-1].total() + row_count > MAX_BROADCAST_ROWS:
            batches.append(Counter())
        batches[-1][partition] = row_count
    return batches


def split_by_keys(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], incoming_rows: int
) -> KeySplit:
    """Split ``target`` rows by whether their key appears in ``incoming``, which should have unique keys.

    The split is exact at any size. ``incoming_rows`` only determines whether the keys are broadcast, which
    avoids shuffling ``target``.
    """
    # Cast to the target types, because equal numbers of different types hash differently.
    keys = incoming.select(
        *(
            F.col(name).try_cast(target.schema[name].dataType).alias(name)
            for name in key
        )
    )
    keys = keys.select(row_hash(key).alias("_key_hash"), F.struct(*key).alias("_key"))
    keys = keys.hint("broadcast" if incoming_rows <= MAX_BROADCAST_ROWS else "merge")
    # Comparing the full key as a range keeps the hash as the only equi-join key while ruling out collisions.
    condition = (row_hash(key) == F.col("_key_hash")) & F.struct(*key).between(
        F.col("_key"), F.col("_key")
    )
    return KeySplit(
        target.join(keys, condition, "left_semi"),
        target.join(keys, condition, "left_anti"),
    )
