"""Forecast trip demand per zone and cluster zones by hourly demand profile."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.kmeans import refine_clusters
from terrace.sources.scratch import materialize
from terrace.trips import ZONE_COL

_LEVEL_WEEKS = 8
_SHARE_HALF_LIFE_DAYS = 84
_HOURS = 24


def _baseline_demand(history: DataFrame) -> DataFrame:
    """Compute ``forecast_trips`` per zone and weekday from daily ``trips`` counts and their ``age`` in days."""
    city_totals = history.groupBy("age", "weekday").agg(
        F.sum("trips").alias("city_trips")
    )
    recent_trips = F.when(F.col("age") <= 7 * _LEVEL_WEEKS, F.col("city_trips"))
    inlier_days = city_totals.withColumn(
        "volume", F.median(recent_trips).over(Window.partitionBy("weekday"))
    ).filter(F.col("city_trips").between(F.col("volume") / 2, F.col("volume") * 2))

    decayed_trips = F.sum(
        F.col("trips") * F.pow(0.5, F.col("age") / _SHARE_HALF_LIFE_DAYS)
    )
    zones = (
        history.join(inlier_days, ["age", "weekday"])
        .groupBy(ZONE_COL, "weekday", "volume")
        .agg(decayed_trips.alias("faded"))
    )
    share = F.try_divide("faded", F.sum("faded").over(Window.partitionBy("weekday")))
    return zones.select(
        ZONE_COL, "weekday", (F.col("volume") * share).alias("forecast_trips")
    )


def forecast_demand(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return forecast and actual daily trip counts per zone, beginning at ``start``.

    Only pickups before ``start`` are used for training. The forecast is the recent citywide median volume
    for the weekday, multiplied by the zone's share for that weekday. Shares are stable, so they use a long
    history with slow exponential decay, which reduces noise in low-volume zones. Days below half or above
    twice the median volume, such as outages and duplicate loads, are excluded from the shares.
    """
    pickup_date = F.col("pickup_date")
    trips_with_zone = trips.filter(F.col(ZONE_COL).isNotNull()).withColumn(
        "pickup_date", F.col("pickup_ts").cast("date")
    )
    daily_counts = materialize(
        trips_with_zone.groupBy(ZONE_COL, pickup_date).agg(F.count("*").alias("trips"))
    )
    age = F.datediff(F.lit(start), pickup_date)
    weekday = F.weekday(pickup_date)
    history = daily_counts.filter(age > 0).withColumns({"age": age, "weekday": weekday})

    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    ).alias("pickup_date")
    date_spine = (
        history.select(ZONE_COL)
        .distinct()
        .select(ZONE_COL, horizon)
        .withColumn("weekday", weekday)
    )
    return (
        date_spine.join(_baseline_demand(history), [ZONE_COL, "weekday"], "left")
        .join(daily_counts.filter(age <= 0), [ZONE_COL, "pickup_date"], "left")
        .select(
            ZONE_COL,
            pickup_date,
            F.col("trips").alias("actual_trips"),
            "forecast_trips",
        )
        .fillna(0)
    )


def cluster_zones_by_hourly_demand(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones by their distribution of pickups over the 24 hours of the day, weighting zones equally.

    K-means is initialized from each zone's busiest period of the day, so it needs no random seed.
    Each cluster's id is its smallest zone id. Zones with fewer than ``min_trips`` trips are excluded
    as too noisy.
    """
    hourly_counts = (
        trips.filter(F.col(ZONE_COL).isNotNull())
        .groupBy(ZONE_COL, F.hour("pickup_ts").alias("hour"))
        .count()
    )

    def count_trips_between(start: int, stop: int) -> Column:
        return F.sum(
            F.when(F.col("hour").between(start, stop - 1), F.col("count")).otherwise(0)
        )

    period_hours = max(_HOURS // num_clusters, 1)
    zones = hourly_counts.groupBy(F.col(ZONE_COL).alias("id")).agg(
        F.sum("count").alias("trip_count"),
        F.array(
            *(count_trips_between(start, start + 1) for start in range(_HOURS))
        ).alias("by_hour"),
        F.array(
            *(
                count_trips_between(i * period_hours, (i + 1) * period_hours)
                for i in range(num_clusters)
            )
        ).alias("by_part"),
    )
    points = zones.filter(F.col("trip_count") >= min_trips).select(
        "id",
        "trip_count",
        F.transform("by_hour", lambda count: count / F.col("trip_count")).alias(
            "vector"
        ),
        F.array_position("by_part", F.array_max("by_part")).alias("cluster"),
    )
    return refine_clusters(materialize(points), num_clusters, _HOURS).select(
        F.col("id").alias(ZONE_COL),
        "trip_count",
        F.col("cluster").alias("cluster_id"),
        "squared_distance",
    )
