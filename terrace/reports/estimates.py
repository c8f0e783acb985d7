"""Low-cost statistics for planning: distinct trip counts, heavy-hitter routes, and bounds for range checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import is_finite, row_hash
from terrace.operators.bounded import collect_small
from terrace.operators.clipping import clip_outliers
from terrace.operators.quantiles import high_cardinality_quantiles
from terrace.sources.scratch import materialize
from terrace.trips import MONTH_COL, ROUTE_KEY, TRIP_KEY, ZONE_COL

# 2**14 HyperLogLog registers give a standard error of 0.8% with a 16 kB sketch.
_HLL_BITS = 14


def distinct_trip_estimates(trips: DataFrame) -> DataFrame:
    """Estimate the distinct trip count and duplicate rate per month, plus a grand total row with a null month.

    Only one small sketch per task and month is shuffled. The grand total is the union of the monthly sketches.
    """
    sketch = F.hll_sketch_agg(row_hash(TRIP_KEY), _HLL_BITS).alias("sketch")
    monthly = trips.groupBy(MONTH_COL).agg(F.count("*").alias("rows"), sketch)
    overall = monthly.agg(
        F.lit(None), F.coalesce(F.sum("rows"), F.lit(0)), F.hll_union_agg("sketch")
    )
    row_count = F.col("rows")
    distinct_count = F.least(F.hll_sketch_estimate("sketch"), row_count)
    return monthly.union(overall).select(
        MONTH_COL,
        row_count.alias("row_count"),
        distinct_count.alias("distinct_trips"),
        F.coalesce(1 - F.try_divide(distinct_count, row_count), F.lit(0.0)).alias(
            "duplicate_rate"
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips with a non-null route.

    Zone pairs have bounded cardinality, so partial aggregation limits the shuffle size as a
    sketch would, and the counts are exact.
    """
    route_counts = (
        trips.dropna(subset=list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
    )
    total_trips = route_counts.agg(F.sum("estimated_trips")).scalar()
    return route_counts.withColumn("total_trips", total_trips).filter(
        F.col("estimated_trips") >= F.col("total_trips") * min_share
    )


def propose_range_bounds(
    history: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    tail_fraction: float = 0.005,
) -> DataFrame:
    """Derive quantile bounds for each column from ``history`` and count the ``incoming`` rows outside them.

    The bounds trim ``tail_fraction`` of the finite values from each tail and are computed from value counts.
    Sketches accurate enough for such extreme quantiles would be large and would all be merged in a single task.
    """
    values = history.unpivot(
        [],
        [F.col(name).cast("double").alias(name) for name in columns],
        "column_name",
        "value",
    )
    value_counts = materialize(
        values.filter(is_finite(F.col("value"))).groupBy("column_name", "value").count()
    )
    quantiles = high_cardinality_quantiles(
        value_counts, ["column_name"], {"lo": tail_fraction, "hi": 1 - tail_fraction}
    )
    stats_by_column = {name: stats for name, *stats in collect_small(quantiles)}

    reports = []
    for name in columns:
        history_count, *bounds = stats_by_column.get(name, (0, None, None))
        lo, hi = (F.lit(bound).cast("double") for bound in bounds)
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(history_count).cast("bigint").alias("history_values"),
                lo.alias("lo"),
                hi.alias("hi"),
                F.count_if(F.col(name) < lo).alias("below_rows"),
                F.count_if(F.col(name) > hi).alias("above_rows"),
            )
        )
    return incoming.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def clipped_amount_limits(trips: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute an outlier-robust upper limit for ``total_amount`` per pickup zone using sigma clipping."""
    amounts = (
        trips.filter(is_finite(F.col("total_amount")))
        .select(ZONE_COL, "total_amount")
        .toDF("group", "value")
    )
    return clip_outliers(amounts, num_stddevs).select(
        F.col("group").alias(ZONE_COL),
        "kept_rows",
        "discarded_rows",
        F.col("steps").alias("rounds"),
        F.col("mean").alias("mean_amount"),
        F.col("deviation").alias("std_amount"),
        (F.col("mean") + num_stddevs * F.col("deviation")).alias("upper_limit"),
    )
