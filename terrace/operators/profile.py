"""Column profiling: null and NaN counts, exact distinct counts, and min/max values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from terrace.functions.values import named


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row of statistics per group and column.

    NaN counts as a single distinct, non-null value. Min and max ignore both NaN and null.

    Columns of the same type are unpivoted together and counted without casting. Each column is
    scanned once, and only one partial count per task and distinct value is shuffled.
    """
    columns_by_type: dict[DataType, list[Column]] = defaultdict(list)
    for position, name in enumerate(columns):
        columns_by_type[df.schema[name].dataType].append(
            named(name).alias(str(position))
        )

    def count_values(data_type: DataType, value_cols: list[Column]) -> DataFrame:
        numeric_value = (
            F.col("value") if isinstance(data_type, NumericType) else F.lit(None)
        )
        counts = (
            df.unpivot(list(by), value_cols, "position", "value")
            .groupBy(*by, "position", "value")
            .count()
        )
        is_null = F.col("value").isNull().alias("missing")
        return counts.select(
            *by,
            "position",
            "count",
            is_null,
            numeric_value.cast("double").alias("number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = reduce(
        DataFrame.union, (count_values(*entry) for entry in columns_by_type.items())
    )
    name = F.lit(list(columns))[F.col("position").cast("int")]
    non_nan_value = F.when(~F.isnan("number"), F.col("number"))
    return counts.groupBy(*by, name.alias("column_name")).agg(
        count_rows_where(F.col("missing")).alias("null_rows"),
        (count_rows_where(F.col("missing")) / F.sum("count")).alias("null_rate"),
        count_rows_where(F.isnan("number")).alias("nan_rows"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count (``filled_rows``) and the row count (``table_rows``)."""
    column_counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count(named(name)).alias("filled_rows")
        )
        for name in df.columns
    ]
    counts = df.agg(
        F.array(*column_counts).alias("entries"), F.count("*").alias("table_rows")
    )
    return counts.select(F.inline("entries"), "table_rows")
