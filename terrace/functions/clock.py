"""Arithmetic on taxi meter timestamps.

Meters report wall-clock timestamps without a time zone. Several Spark functions (``date_trunc``,
``date_format``, ``timestampdiff``) first convert these to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.

Durations are defined as SQL strings so that catalog views and DataFrames share one definition.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions.values import named, quoted

MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, dropping its time zone without conversion."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def is_after(timestamp: Column, moment: datetime | None = None) -> Column:
    """Check whether ``timestamp`` is later than ``moment`` (default: now). A naive ``moment`` is treated as UTC.

    Timezone-aware columns are compared as instants, and naive columns against the wall-clock time of ``moment``.
    """
    if moment is None:
        cutoff_ltz = F.current_timestamp()
        cutoff_ntz = F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), cutoff_ltz.cast("timestamp_ntz")
        )
    else:
        cutoff_ltz = F.lit(
            moment.replace(tzinfo=moment.tzinfo or UTC).isoformat()
        ).cast("timestamp_ltz")
        cutoff_ntz = timestamp_ntz_literal(moment)
    return F.when(F.typeof(timestamp) == "timestamp", timestamp > cutoff_ltz).otherwise(
        timestamp > cutoff_ntz
    )


def _epoch_seconds_sql(moment: str) -> str:
    # unix_timestamp truncates towards zero, so subtract the fractional seconds first for pre-1970 timestamps.
    floored = f"{moment} - make_dt_interval(0, 0, 0, extract(SECOND FROM {moment}) % 1)"
    return f"if(unix_timestamp({moment}) > 0, unix_timestamp({moment}), unix_timestamp({floored}))"


def epoch_micros(column: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    # Doubles are precise enough for the microseconds within a minute, and much faster than decimals.
    second_of_minute = F.extract(F.lit("second"), named(column)).cast("double")
    micros_of_second = (
        F.rint(second_of_minute * MICROS_PER_SECOND).cast("bigint") % MICROS_PER_SECOND
    )
    return (
        F.expr(_epoch_seconds_sql(quoted(column))) * MICROS_PER_SECOND
        + micros_of_second
    )


def elapsed_tenths_sql(start_column: str, end_column: str) -> str:
    """Build SQL for a duration in tenths of a minute. Inputs are floored to seconds; ties round away from zero."""
    start = quoted(start_column)
    end = quoted(end_column)
    return f"div({_epoch_seconds_sql(end)} - {_epoch_seconds_sql(start)} + if({end} < {start}, -3, 3), 6)"


def elapsed_minutes_sql(start_column: str, end_column: str) -> str:
    """Build SQL for a duration in minutes, rounded to one decimal place by :func:`elapsed_tenths_sql`."""
    return f"{elapsed_tenths_sql(start_column, end_column)} / 10"


def floor_to_hour(moment: Column) -> Column:
    """Truncate ``moment`` to the start of its wall-clock hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )
