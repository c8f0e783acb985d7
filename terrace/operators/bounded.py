"""Size guards for collecting results to the driver and for broadcast joins."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Equivalent to 10,000 years of monthly partitions, far more than any table should have.
MAX_COLLECTED_ROWS = 120_000

# Broadcast tables have only a few numeric columns, so this many rows take about 100 MB in memory.
MAX_BROADCAST_ROWS = 2_000_000


class TooManyRowsError(RuntimeError):
    """Raised when a result expected to be small, such as a partition list, exceeds its row limit."""


def collect_small(df: DataFrame, max_rows: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows} rows of {df.columns}")
    return rows


def rows_per_label(df: DataFrame, column: str) -> Counter[str | None]:
    """Count rows per partition value. On a stored table this reads only the file footers."""
    return Counter(dict(collect_small(df.groupBy(column).count())))


def distinct_labels(df: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a partition column in ascending order, nulls last."""
    return sorted(rows_per_label(df, column), key=lambda label: (label is None, label))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger DataFrames use a shuffle join, where Spark splits skewed partitions at runtime.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
