"""Compare two tables by key. Null equals null and NaN equals NaN.

The tables are unioned and aggregated rather than joined, so duplicate keys cause no fan-out and
duplicate rows are aggregated map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.bounded import collect_small


def filter_to_shared_partitions(
    left: DataFrame, right: DataFrame, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Filter both DataFrames to the partition values they have in common.

    The values are collected first so that all other partitions are pruned from the comparison.
    """
    shared_df = (
        left.select(partition_col)
        .distinct()
        .intersect(right.select(partition_col).distinct())
    )
    shared_values = [value for (value,) in collect_small(shared_df)]
    return left.filter(F.col(partition_col).isin(shared_values)), right.filter(
        F.col(partition_col).isin(shared_values)
    )


def compare_rows_by_key(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compare rows on ``value_cols`` for each key found on either side.

    ``left_rows`` and ``right_rows`` are the row counts. ``identical`` is true if every distinct row
    occurs equally often on both sides, and ``overlapping`` if at least one occurs on both.
    """

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*key_cols, *value_cols, F.lit(is_left).alias("_is_left"))

    left_count = F.col("_left")
    right_count = F.col("_right")
    return (
        tag_side(left, True)
        .union(tag_side(right, False))
        .groupBy(*key_cols, *value_cols)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum(left_count).alias("left_rows"),
            F.sum(right_count).alias("right_rows"),
            F.bool_and(left_count == right_count).alias("identical"),
            F.bool_or((left_count > 0) & (right_count > 0)).alias("overlapping"),
        )
    )
