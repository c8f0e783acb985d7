"""Estimate each month's metered tariff from its fares using ordinary least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.trips import MONTH_COL, duration_minutes

METERED_RATE_CODE = 1

# Inclusive bounds for a plausible metered trip.
PLAUSIBLE_RANGES = {"fare": (0.01, 250), "miles": (0.01, 100), "minutes": (1, 180)}

# Relative tolerance for floating-point error in the running moments.
_EPSILON = 1e-13


def _plausible_metered_trips(trips: DataFrame) -> DataFrame:
    metered = trips.filter(F.col("rate_code_id") == METERED_RATE_CODE).select(
        MONTH_COL,
        F.col("fare_amount").alias("fare"),
        F.col("trip_distance").alias("miles"),
        duration_minutes().alias("minutes"),
    )
    for name, bounds in PLAUSIBLE_RANGES.items():
        metered = metered.filter(F.col(name).between(*bounds))
    return metered


def monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` for every month in a single pass.

    Each month's central moments are aggregated, then the normal equations are solved using
    Cramer's rule. The coefficients and RMSE are null for months where distance and duration are collinear.
    """
    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    var_fare = F.var_pop("fare")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_fare_miles = F.covar_pop("miles", "fare")
    cov_fare_minutes = F.covar_pop("minutes", "fare")

    var_product = var_miles * var_minutes
    cov_squared = cov_miles_minutes * cov_miles_minutes
    determinant = F.when(
        cov_squared < (1 - _EPSILON) * var_product, var_product - cov_squared
    )
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / determinant
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )

    var_residual = var_fare - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    is_perfect_fit = var_residual * determinant <= _EPSILON * var_fare * var_product
    trips_by_month = _plausible_metered_trips(trips).groupBy(MONTH_COL)
    return trips_by_month.agg(
        F.count("*").alias("trip_count"),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(is_perfect_fit, 0.0).otherwise(F.sqrt(var_residual)).alias("rmse"),
    )
