"""Order statistics computed from value counts.

Rows are first counted per group and value using map-side partial aggregation. Ranks are then
computed over distinct values only, so a skewed group costs no more than any other. Unless noted,
these functions take *counts*: a DataFrame with the grouping columns, ``value`` and ``count``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 256


def _with_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative count (``_through``) and group total (``_all``), excluding null values."""
    group_window = Window.partitionBy(*by).orderBy("value")
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("count")))
    return counts.withColumns(
        {
            "_through": non_null_count.over(
                group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_all": non_null_count.over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _value_at_quantile(level: float) -> Column:
    fraction = Fraction(level).limit_denominator()
    meets_target_rank = (
        F.col("_through") * fraction.denominator >= F.col("_all") * fraction.numerator
    )
    return F.min(F.when(meets_target_rank, F.col("value")))


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate value counts into one row of exact quantiles per group.

    Each row has the group's ``count`` n, the value at ascending rank ceil(p * n) for each named
    level p (without interpolation), and any ``extra_aggs``. Null values are included in ``count``
    but excluded from ranking.
    """
    quantiles = [
        _value_at_quantile(level).alias(name) for name, level in levels.items()
    ]
    return (
        _with_ranks(counts, by)
        .groupBy(*by)
        .agg(F.sum("count").alias("count"), *quantiles, *extra_aggs)
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: Column, levels: Mapping[str, float]
) -> DataFrame:
    """Count rows by a low-cardinality ``value``, such as tenths of a minute, and apply :func:`quantiles_from_counts`."""
    return quantiles_from_counts(
        df.groupBy(*by, value.alias("value")).count(), by, levels
    )


def high_cardinality_quantiles(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Like :func:`quantiles_from_counts`, but scales to any number of distinct doubles. Values must be non-null."""
    ranked = running_totals(counts, by, "value", ["count"])
    groups = ranked.withColumnsRenamed(
        {"count_through": "_through", "count_all": "_all"}
    ).groupBy(*by)
    return groups.agg(
        F.sum("count").alias("count"),
        *(_value_at_quantile(level).alias(name) for name, level in levels.items()),
    )


def build_equi_depth_histogram(
    counts: DataFrame, by: Sequence[str], num_bins: int
) -> DataFrame:
    """Aggregate non-null value counts into an equi-depth histogram of at most ``num_bins`` rows per group.

    Each bin is represented by its maximum, and its smaller values make up less than ``1 / num_bins``
    of the group. Histograms of several groups can be merged with a union: the resulting quantiles
    are never underestimated, and their rank error is less than ``1 / num_bins`` of the total count.
    """
    preceding_count = F.col("_through") - F.col("count")
    bin_number = F.call_function("div", preceding_count * num_bins, F.col("_all"))
    binned = _with_ranks(counts.filter(F.col("value").isNotNull()), by).groupBy(
        *by, bin_number.alias("_bin")
    )
    return binned.agg(
        F.max("value").alias("value"), F.sum("count").alias("count")
    ).drop("_bin")


def running_totals(
    df: DataFrame, by: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Compute running totals of ``weights`` per group, ordered by a double column that is unique within the group.

    Adds ``<weight>_through`` (including the current row) and ``<weight>_all`` (the group total). To
    avoid sorting a large group in one task, values are split into narrow ordered buckets. Each bucket
    is summed independently and then offset by the total of the preceding buckets.
    """
    value = F.col(order_col)
    bucket = F.signum(value) * F.rint(F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    # Adding zero normalizes -0.0 to 0.0. NaN gets its own bucket, which sorts after infinity.
    bucketed_df = df.withColumn("_band", bucket + 0.0)

    group_window = Window.partitionBy(*by).orderBy("_band")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed_df.groupBy(*by, "_band")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            *by,
            "_band",
            *(
                F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0)).alias(
                    f"{name}_through"
                )
                for name in weights
            ),
            *(F.sum(name).over(all_buckets).alias(f"{name}_all") for name in weights),
        )
    )
    bucket_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_cols = {
        f"{name}_through": F.col(f"{name}_through") + F.sum(name).over(bucket_window)
        for name in weights
    }
    return (
        bucketed_df.join(offsets, [*by, "_band"])
        .withColumns(cumulative_cols)
        .drop("_band")
    )
