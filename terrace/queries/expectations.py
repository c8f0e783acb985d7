"""Models trained on silver: fares, trip durations, demand and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.models import anomalies, demand, tariff, travel_times
from terrace.queries.sandbox import FIRST_RUN, create_sandbox
from terrace.sources.exports import ExportReader
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT
from terrace.trips import MONTH_COL, TRIP_KEY, duration_minutes


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each month's base fare and rates per mile and minute, to detect tariff changes and faulty meters."""
    return tariff.monthly_tariffs(ExportReader(spark, data_dir).silver())


def trip_duration_model(
    spark: SparkSession, data_dir: str, *, month: str = "2023-09"
) -> DataFrame:
    """Train a duration model on the earlier months, store it, and use it to score the trips in ``month``."""
    silver = ExportReader(spark, data_dir).silver()
    model_table = create_sandbox(spark).table("duration_model", UNPARTITIONED_LAYOUT)
    model_table.rebuild(
        travel_times.train_duration_model(silver.filter(F.col(MONTH_COL) < month)),
        FIRST_RUN,
    )
    return silver.filter(F.col(MONTH_COL) == month).select(
        *TRIP_KEY,
        duration_minutes().alias("actual_minutes"),
        travel_times.predicted_minutes(model_table.read()).alias("predicted_minutes"),
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between all connected zones, including pairs with few or no direct trips."""
    return travel_times.travel_time_matrix(ExportReader(spark, data_dir).silver())


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, *, start: date = date(2023, 9, 17)
) -> DataFrame:
    """Return forecast and actual daily trip counts per zone for the two weeks beginning on ``start``."""
    return demand.forecast_demand(ExportReader(spark, data_dir).silver(), start)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profile."""
    return demand.cluster_zones_by_hourly_demand(ExportReader(spark, data_dir).silver())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver trip with its anomaly score, most anomalous feature and anomaly flag."""
    silver = ExportReader(spark, data_dir).silver()
    return anomalies.score_trips(silver, anomalies.fit_baselines(silver))
