"""Deduplicate rows by natural key, or count exact duplicates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import quoted, row_hash
from terrace.operators.joins import order_timestamps_first

# A task needs about 400 MB to compare this many full trip records.
ROWS_PER_TASK = 500_000

# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    prefer: Sequence[str] = (),
    *,
    count_as: str | None = None,
    allow_partial_key: bool = False,
) -> DataFrame:
    """Keep the row with the highest ``prefer`` values for each ``key``, comparing columns in order.

    Key comparison is null-safe. In ``prefer`` columns, null sorts lowest and NaN highest. The other
    columns break ties, so the result is deterministic regardless of input order or task retries.
    Map-side aggregation reduces duplicates before the shuffle, so heavily skewed keys are safe.

    :param count_as: name of an extra output column holding the row count for each key.
    :param allow_partial_key: use the available key columns instead of raising when some are missing.
    """
    key_columns = [name for name in key if name in df.columns]
    if not key_columns or (len(key_columns) < len(key) and not allow_partial_key):
        raise ValueError(f"the key {list(key)} is not among the columns {df.columns}")

    sort_columns = [
        name
        for name in dict.fromkeys([*prefer, *df.columns])
        if name not in key_columns
    ]
    deduplicated = df.groupBy(
        *map(quoted, order_timestamps_first(df, key_columns))
    ).agg(
        F.max(F.struct(*map(quoted, sort_columns))).alias("_best"),
        F.count("*").alias("_copies"),
    )
    count_columns = [F.col("_copies").alias(count_as)] if count_as else []
    return deduplicated.select("*", "_best.*").select(
        *map(quoted, df.columns), *count_columns
    )


def count_duplicates(
    df: DataFrame, count_as: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return distinct rows with their exact counts in ``count_as``. Null equals null and NaN equals NaN.

    A plain ``groupBy`` holds all of a file's distinct rows in the task that reads it, using over 20x the
    file size. Instead, rows are first repartitioned to about ``rows_per_task`` per task. Only rows that may
    be frequent enough to cause skew are aggregated before the shuffle. ``df`` is counted and then scanned
    three times, so it should be a stored table.
    """
    columns = [quoted(name) for name in df.columns]
    digest = row_hash(df.columns)
    num_partitions = math.ceil(df.count() / rows_per_task) or 1
    [frequent_digests] = (
        df.select(digest.alias("digest"))
        .freqItems(["digest"], max(1 / num_partitions, _MIN_SUPPORT))
        .first()
    )
    is_hot = digest.isin(frequent_digests)

    def count_rows(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*columns).agg(F.count("*").alias(count_as))

    return count_rows(df.filter(~is_hot).repartition(num_partitions, *columns)).union(
        count_rows(df.filter(is_hot))
    )
