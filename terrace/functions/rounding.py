"""Rounding with integer arithmetic, which avoids floating-point error on ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer using exact arithmetic, rounding ties away from zero."""
    divisor = F.lit(divisor)
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.call_function("div", dividend * 2 + rounding_offset, divisor * 2)
