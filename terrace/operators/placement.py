"""Repartition rows before a partitioned write to avoid both small files and skewed tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import quoted


def repartition_with_salt(
    df: DataFrame, partition_columns: Sequence[str], salts: int = 4
) -> DataFrame:
    """Shuffle the rows of each partition into up to ``salts`` tasks.

    The salt spreads hot partitions up front and is deterministic across task retries.
    At runtime, AQE coalesces small shuffle partitions and splits any that are still too large.
    """
    salt = F.pmod(F.xxhash64(*map(quoted, df.columns)), F.lit(salts))
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", *partition_columns, "_salt")
        .drop("_salt")
    )
