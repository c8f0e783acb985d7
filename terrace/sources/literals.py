"""Build small DataFrames from Python values, such as month lists and quality gate results."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _as_struct(schema)
    ]
    return spark.range(1).filter(F.lit(False)).select(*columns)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that reading it starts no Python workers."""
    schema = _as_struct(schema)
    if not rows:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)
