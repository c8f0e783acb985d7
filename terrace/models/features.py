"""Features shared across models. Trip metrics vary multiplicatively, so they are log-transformed."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions.values import is_finite

DISTANCE_BANDS = 96
_BANDS_PER_DOUBLING = 4
_MIN_BAND_MILES = 1 / 128

# Log values are quantized in steps of 0.5%, which makes their medians exact and deterministic.
LOG_STEPS = 200


def safe_log(value: Column) -> Column:
    """Return the natural logarithm of a positive, finite value, or null otherwise."""
    return F.when(is_finite(value), F.log(value))


def quantize_log(log_value: Column) -> Column:
    """Quantize a log value to an integer number of ``1 / LOG_STEPS`` steps."""
    return F.rint(log_value * LOG_STEPS).cast("int")


def distance_band() -> Column:
    """Bucket trip distance into ``DISTANCE_BANDS`` log-spaced bands, each about 20% wider than the previous one."""
    log2_ratio = (
        safe_log(F.col("trip_distance")) - math.log(_MIN_BAND_MILES)
    ) / math.log(2)
    band = F.floor(log2_ratio * _BANDS_PER_DOUBLING).cast("int")
    return (
        F.when(band < 0, 0)
        .when(band >= DISTANCE_BANDS, DISTANCE_BANDS - 1)
        .otherwise(band)
    )
