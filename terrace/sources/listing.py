"""List a table's files as a DataFrame. Spark distributes large listings across executors and opens no files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.folder_table import RETIRED, FolderTable
from terrace.sources.layout import DEFAULT_FOLDER
from terrace.sources.literals import empty_frame
from terrace.sources.table import STAGED, Table


def _list_parquet_files(spark: SparkSession, directories: list[str]) -> DataFrame:
    if not directories:
        return empty_frame(spark, "path string, length bigint, modified_at timestamp")
    files_df = spark.read.load(
        directories, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return files_df.select(
        "path", "length", F.col("modificationTime").alias("modified_at")
    )


def list_live_files(table: FolderTable) -> DataFrame:
    """List live files: ``path``, ``length``, ``modified_at``, partition values (``labels``) and top-level ``partition``."""
    depth = len(table.definition().layout.partition_by)
    partition_dirs = F.slice(F.split("path", "/"), -depth - 1, depth)
    values = F.transform(
        partition_dirs,
        lambda name: F.nullif(F.substring_index(name, "=", -1), F.lit(DEFAULT_FOLDER)),
    )
    files_df = _list_parquet_files(table.spark, [table.folder.location]).withColumn(
        "labels", values
    )
    return files_df.withColumn("partition", F.get("labels", 0))


def list_unused_files(table: Table) -> DataFrame:
    """List the table's orphan files: those replaced, rejected by a quality gate, or left by a failed job.

    Jobs never delete them. The storage owner may do so while no job is writing and no stream is waiting to restart.
    """
    paths = filter(
        table.home.has, (f"{prefix}/{table.name}" for prefix in (STAGED, RETIRED))
    )
    return _list_parquet_files(
        table.spark, [f"{table.home.location}/{path}" for path in paths]
    )
