"""Data quality monitors beyond single-column checks: month labels, coverage, zones, volume and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.months import (
    month_label,
    month_number,
    month_number_of,
    well_formed,
)
from terrace.operators.gate import Check, row_check, unique
from terrace.operators.quantiles import running_totals
from terrace.sources.scratch import materialize
from terrace.trips import MONTH_COL, ROUTE_KEY, SOURCE_MONTH_COL, TRIP_KEY

# The charges that make up a trip's total.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Half a cent, plus an epsilon for floating-point summation error.
_CHARGE_TOLERANCE = 0.005 + 1e-9
_BASELINE_WEEKS = 4


def delivery_checks() -> list[Check]:
    """Build the custom checks for a bronze month: charges sum to the total, unique trip keys and a single run ID."""
    total_charges = sum(F.coalesce(name, F.lit(0.0)) for name in CHARGES)
    return [
        row_check(
            "charges_add_up",
            F.abs(F.col("total_amount") - total_charges) > _CHARGE_TOLERANCE,
        ),
        unique(TRIP_KEY, name="unique_trip_key"),
        Check(
            "single_load",
            F.greatest(F.count_distinct("_run_id") - 1, F.lit(0)),
            counts_distinct=True,
        ),
    ]


def _label_counts(labels_by_table: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.toDF("label").withColumn("name", F.lit(name))
        for name, df in labels_by_table.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("name", "label")
        .agg(F.count("*").alias("row_count"))
    )


def label_conformance(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and ``source_month``, and flag whether each label is a valid partition value."""
    counts_df = _label_counts(
        {name: feed_df.select(SOURCE_MONTH_COL) for name, feed_df in feeds.items()}
    )
    renamed_df = counts_df.toDF("feed_name", SOURCE_MONTH_COL, "row_count")
    return renamed_df.withColumn("well_formed", well_formed(F.col(SOURCE_MONTH_COL)))


def month_coverage(labels_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per calendar month from each table's first month to its last. Missing months fail with zero rows.

    :param labels_by_table: maps each table name to a single-column DataFrame of its rows' month labels.
    """
    month_index = F.col("number")
    next_month_index = F.lead(month_index).over(
        Window.partitionBy("name").orderBy(month_index)
    )
    months_df = (
        _label_counts(labels_by_table)
        .withColumn("number", month_number(F.col("label")))
        .withColumn("last_covered", F.coalesce(next_month_index - 1, month_index))
        .withColumn("covered", F.explode(F.sequence(month_index, "last_covered")))
    )
    is_present = F.col("covered") == month_index
    return months_df.select(
        F.col("name").alias("table_name"),
        month_label(F.col("covered")).alias("month_label"),
        F.when(is_present, F.col("row_count")).otherwise(0).alias("row_count"),
        is_present.alias("passed"),
    )


def unknown_zones(trips: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Find pickup and dropoff zone IDs missing from ``zones_df``, with their share of each month's rows."""
    zone_refs_df = trips.unpivot(
        MONTH_COL, list(ROUTE_KEY), "column_name", "location_id"
    )
    counts_df = zone_refs_df.groupBy("column_name", MONTH_COL, "location_id").agg(
        F.count("*").alias("row_count")
    )
    month_row_count = F.sum("row_count").over(
        Window.partitionBy("column_name", MONTH_COL)
    )
    return (
        counts_df.withColumn("month_share", F.col("row_count") / month_row_count)
        .filter(F.col("location_id").isNotNull())
        .join(zones_df, "location_id", "left_anti")
        .select(*counts_df.columns, "month_share")
    )


def daily_volume(trips: DataFrame) -> DataFrame:
    """Compare each day's trip count with the mean for the same weekday over the previous four weeks.

    Counts below half the baseline are ``low`` and those above twice the baseline are ``high``. Trips
    delivered in another month's file are excluded, and days without trips count as zero.
    """
    pickup_date = F.col("pickup_date")
    counts_df = trips.groupBy(
        MONTH_COL, F.col("pickup_ts").cast("date").alias("pickup_date")
    ).count()
    daily_df = (
        materialize(counts_df)
        .filter(month_number(F.col(MONTH_COL)) == month_number_of(pickup_date))
        .drop(MONTH_COL)
    )
    date_spine_df = daily_df.select(
        F.explode(F.sequence(F.min(pickup_date), F.max(pickup_date))).alias(
            "pickup_date"
        )
    )

    trip_count = F.col("trip_count")
    baseline = F.col("baseline")
    baseline_window = (
        Window.partitionBy(F.weekday(pickup_date))
        .orderBy(pickup_date)
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    has_full_history = F.count("*").over(baseline_window) == _BASELINE_WEEKS
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(trip_count < baseline / 2, "low")
        .when(trip_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        date_spine_df.join(daily_df, "pickup_date", "left")
        .select(pickup_date, F.coalesce("count", F.lit(0)).alias("trip_count"))
        .withColumn(
            "baseline",
            F.when(has_full_history, F.avg(trip_count).over(baseline_window)),
        )
        .withColumn("status", status)
    )


def distribution_drift(
    trips: DataFrame, columns: Sequence[str], max_gap: float = 0.05
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each column.

    ``largest_gap`` is the maximum absolute difference between the two months' empirical CDFs.
    NaN sorts above all other values and nulls are excluded.
    """
    values_df = trips.unpivot(
        MONTH_COL,
        [F.col(name).cast("double").alias(name) for name in columns],
        "column_name",
        "value",
    )
    counts_df = materialize(
        values_df.filter(F.col("value").isNotNull())
        .groupBy(MONTH_COL, "column_name", "value")
        .count()
    )

    # Emit each count twice: once for its own month and once as the next month's baseline.
    group_cols = ["number", "column_name"]
    paired_counts_df = (
        counts_df.withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("number", month_number(F.col(MONTH_COL)) + F.col("lag"))
        .filter(F.col("number").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("count")).otherwise(0)).alias("now"),
            F.sum(F.when(F.col("lag") == 1, F.col("count")).otherwise(0)).alias("then"),
        )
    )
    current_total, previous_total = (
        F.col(name).cast("decimal(18,0)") for name in ("now_all", "then_all")
    )
    scaled_gap = F.abs(
        F.col("now_through") * previous_total - F.col("then_through") * current_total
    )
    threshold = Fraction(str(max_gap))
    return (
        running_totals(paired_counts_df, group_cols, "value", ["now", "then"])
        .filter((current_total > 0) & (previous_total > 0))
        .groupBy(*group_cols, "now_all", "then_all")
        .agg(F.max(scaled_gap).alias("scaled_gap"))
        .select(
            month_label(F.col("number")).alias(MONTH_COL),
            "column_name",
            F.col("now_all").alias("month_rows"),
            F.col("then_all").alias("previous_rows"),
            (
                F.col("scaled_gap").cast("double")
                / (current_total * previous_total).cast("double")
            ).alias("largest_gap"),
            (
                F.col("scaled_gap") * threshold.denominator
                <= current_total * previous_total * threshold.numerator
            ).alias("passed"),
        )
    )
