"""Trip-level staging view and the aggregate marts used by dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.money import (
    exact_total,
    merge_totals,
    money_sum,
    rounded_total,
    rounded_mean,
)
from terrace.functions.months import month_number
from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.joins import join_null_safe
from terrace.operators.quantiles import exact_quantiles, quantiles_from_counts
from terrace.trips import (
    DURATION_MINUTES_SQL,
    MONTH_COL,
    ROUTE_KEY,
    TRIP_KEY,
    TRIP_VALUE_COLS,
    ZONE_COL,
    ZONE_MONTH_KEY,
    duration_tenths,
)

DURATION_QUANTILES = {"p50_minutes": 0.50, "p75_minutes": 0.75, "p95_minutes": 0.95}

# The select list of the staging view.
STAGING_COLUMNS = (
    *TRIP_KEY,
    *TRIP_VALUE_COLS,
    MONTH_COL,
    f"{DURATION_MINUTES_SQL} AS duration_minutes",
)


def staging_trips(silver_df: DataFrame) -> DataFrame:
    """Select the analyst-facing trip columns and trip duration, excluding lineage columns."""
    return silver_df.selectExpr(*STAGING_COLUMNS)


def revenue_totals(trips: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute unrounded, mergeable ``trip_count``, ``revenue`` and ``distance`` per group. Supports streaming."""
    return trips.groupBy(*by).agg(
        F.count("*").alias("trip_count"),
        exact_total("total_amount").alias("revenue"),
        exact_total("trip_distance").alias("distance"),
    )


def _merged_revenue() -> list[Column]:
    return [merge_totals(F.col(name)).alias(name) for name in ("revenue", "distance")]


def _revenue_metrics() -> list[Column]:
    trip_count = F.col("trip_count")
    return [
        trip_count,
        rounded_total(F.col("revenue")).alias("total_revenue"),
        rounded_mean(F.col("revenue"), trip_count).alias("avg_revenue"),
        rounded_mean(F.col("distance"), trip_count).alias("avg_distance_miles"),
    ]


def _duration_metrics() -> list[Column]:
    return [(F.col(name) / 10).alias(name) for name in DURATION_QUANTILES]


def zone_revenue(trips: DataFrame, by: Sequence[str] = ZONE_MONTH_KEY) -> DataFrame:
    """Compute trip count, total and mean revenue, and mean distance, per pickup zone and month by default."""
    return revenue_totals(trips, by).select(*by, *_revenue_metrics())


def zone_durations(trips: DataFrame, by: Sequence[str] = ZONE_MONTH_KEY) -> DataFrame:
    """Compute trip count and exact p50, p75 and p95 duration, per pickup zone and month by default."""
    quantiles_df = exact_quantiles(trips, by, duration_tenths(), DURATION_QUANTILES)
    return quantiles_df.select(
        *by, F.col("count").alias("trip_count"), *_duration_metrics()
    )


def join_marts(revenue_df: DataFrame, durations_df: DataFrame) -> DataFrame:
    """Join the revenue and duration marts on zone and month using null-safe equality."""
    return join_null_safe(revenue_df, durations_df.drop("trip_count"), ZONE_MONTH_KEY)


def route_summary(trips: DataFrame) -> DataFrame:
    """Compute revenue and duration metrics per route and month in a single scan."""
    by = (*ROUTE_KEY, MONTH_COL)
    duration_totals_df = revenue_totals(trips, [*by, duration_tenths().alias("value")])
    routes_df = quantiles_from_counts(
        duration_totals_df.withColumnRenamed("trip_count", "count"),
        by,
        DURATION_QUANTILES,
        *_merged_revenue(),
    )
    return routes_df.withColumnRenamed("count", "trip_count").select(
        *by, *_revenue_metrics(), *_duration_metrics()
    )


def _with_zone_attribute(
    df: DataFrame, zones_df: DataFrame, attribute_col: str
) -> DataFrame:
    return df.join(
        zones_df.select(F.col("location_id").alias(ZONE_COL), attribute_col),
        ZONE_COL,
        "left",
    )


def district_rollup(trips: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute revenue per district and month, with subtotals and a grand total identified by ``grain``.

    Trips are pre-aggregated by zone before the zone lookup join and the cube's expansion into four grains.
    """
    zone_totals_df = _with_zone_attribute(
        revenue_totals(trips, ZONE_MONTH_KEY), zones_df, "district"
    )
    # A zero-count placeholder row guarantees a grand total even when the input is empty.
    placeholder_df = trips.sparkSession.range(0, 1, numPartitions=1).toDF("trip_count")
    grain = F.lit(["district_month", "district", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        zone_totals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("district", MONTH_COL)
        .agg(
            grain.alias("grain"),
            F.sum("trip_count").alias("trip_count"),
            *_merged_revenue(),
        )
        .filter((F.col("trip_count") > 0) | (F.col("grain") == "total"))
        .select("grain", "district", MONTH_COL, *_revenue_metrics())
    )


def top_zones(trips: DataFrame, zones_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top pickup zones by revenue, with zone name and share of total monthly revenue."""
    month_window = Window.partitionBy(MONTH_COL)
    rank_window = month_window.orderBy(F.desc("total_revenue"), ZONE_COL)
    top_zones_df = (
        revenue_totals(trips, ZONE_MONTH_KEY)
        .withColumns(
            {
                "total_revenue": rounded_total(F.col("revenue")),
                "month": merge_totals(F.col("revenue"), month_window),
            }
        )
        .filter(F.col(ZONE_COL).isNotNull())
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
    )
    revenue_share = F.try_divide("total_revenue", rounded_total(F.col("month"))).alias(
        "revenue_share"
    )
    return _with_zone_attribute(top_zones_df, zones_df, "zone_name").select(
        MONTH_COL,
        "revenue_rank",
        ZONE_COL,
        "zone_name",
        "trip_count",
        "total_revenue",
        revenue_share,
    )


def month_over_month(trips: DataFrame) -> DataFrame:
    """Compute each zone's revenue growth over the previous calendar month and its year-to-date revenue."""
    monthly_df = (
        zone_revenue(trips)
        .withColumn("number", month_number(F.col(MONTH_COL)))
        .filter(F.col("number").isNotNull())
    )
    revenue = F.col("total_revenue")
    previous_revenue = F.col("previous_revenue")
    previous_month_window = (
        Window.partitionBy(ZONE_COL).orderBy("number").rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(ZONE_COL, F.substring(MONTH_COL, 1, 4)).orderBy(
        "number"
    )
    return monthly_df.withColumn(
        "previous_revenue", F.max(revenue).over(previous_month_window)
    ).select(
        *ZONE_MONTH_KEY,
        revenue,
        previous_revenue,
        F.try_divide(F.round(revenue - previous_revenue, 2), previous_revenue).alias(
            "growth"
        ),
        F.round(F.sum(revenue).over(ytd_window), 2).alias("year_to_date"),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean duration per zone, pickup weekday (1 is Monday) and pickup hour."""
    weekday = (F.weekday("pickup_ts") + 1).alias("pickup_weekday")
    hour = F.hour("pickup_ts").alias("pickup_hour")
    hourly_df = trips.groupBy(ZONE_COL, weekday, hour).agg(
        F.count("*").alias("trip_count"),
        money_sum("total_amount").alias("total_revenue"),
        (F.avg(duration_tenths()) / 10).alias("avg_minutes"),
    )
    return hourly_df.withColumn(
        "zone_share",
        F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(ZONE_COL)),
    )


def rolling_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day trip counts and revenue per zone, by pickup date.

    Trips delivered in multiple months are deduplicated, keeping the record from the latest month.
    """
    deduplicated_df = deduplicate_by_key(
        trips.select(*TRIP_KEY, MONTH_COL, "total_amount"), TRIP_KEY, prefer=[MONTH_COL]
    )
    daily_df = deduplicated_df.groupBy(
        ZONE_COL, F.col("pickup_ts").cast("date").alias("pickup_date")
    ).agg(
        F.count("*").alias("trip_count"), exact_total("total_amount").alias("revenue")
    )
    rolling_window = (
        Window.partitionBy(ZONE_COL)
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.withColumn(
        "week", merge_totals(F.col("revenue"), rolling_window)
    ).select(
        ZONE_COL,
        "pickup_date",
        "trip_count",
        rounded_total(F.col("revenue")).alias("total_revenue"),
        F.sum("trip_count").over(rolling_window).alias("trips_7d"),
        rounded_total(F.col("week")).alias("revenue_7d"),
    )
