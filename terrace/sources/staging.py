"""Write rows in a table's layout and stage them until they have been validated."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.functions.values import named
from terrace.operators.placement import repartition_with_salt
from terrace.sources.layout import (
    TableDefinition,
    Partition,
    Partitions,
    safe_partition_value,
    uses_default_partition,
    labels_of,
)
from terrace.sources.storage import Folder

# Preserves partition values that are not path-safe. Readers that ignore this column see a null partition value.
UNSAFE_PARTITION_COLUMN = "_unfit_label"


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: the row count, the partition values, and the number of rows outside the expected partitions."""

    rows: int
    labels: frozenset[str | None]
    strays: int = 0


def write_folder(
    df: DataFrame,
    definition: TableDefinition,
    location: str,
    *,
    rebalance: bool = False,
    expected: Partitions | None = None,
) -> WriteResult:
    """Append ``df`` to a directory using the layout in ``definition`` and return the write metrics.

    Metrics are collected in the write tasks, so they need no second scan and retries are not double-counted.
    Rows outside the ``expected`` partitions may land in the wrong directory, so such a write must not be published.
    """
    layout = definition.layout
    column = definition.replaceable_by
    if rebalance:
        df = repartition_with_salt(df, layout.partition_by)

    metric_exprs = [F.count("*").alias("rows")]
    observation = Observation()
    if column:
        metric_exprs += [
            F.collect_set(named(column)).alias("labels"),
            F.count(named(column)).alias("labelled"),
        ]
    if expected is not None:
        metric_exprs += [F.count_if(~layout.within(expected)).alias("strays")]
    df = df.observe(observation, *metric_exprs)

    if column:
        safe_value = safe_partition_value(named(column))
        df = df.withColumns(
            {
                UNSAFE_PARTITION_COLUMN: F.when(safe_value.isNull(), named(column)),
                column: safe_value,
            }
        )
    if layout.sort_by:
        df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    elif expected is not None and len(expected) == 1:
        # Use literal partition values, or Spark buffers all of a task's rows to sort them by the partition columns.
        df = df.withColumns(
            {
                name: F.lit(value)
                for name, value in layout.folder_labels(*expected).items()
            }
        )
    # With the default attempt ID, Hadoop's committer would also commit task output left by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    writer.mode("append").partitionBy(*layout.partition_by).parquet(location)

    metrics = observation.get
    null_partition = [None] if column and metrics["labelled"] < metrics["rows"] else []
    return WriteResult(
        metrics["rows"],
        frozenset([*metrics.get("labels", ()), *null_partition]),
        metrics.get("strays", 0),
    )


def existing_partition_paths(
    folder: Folder, definition: TableDefinition, partitions: Partitions
) -> list[str]:
    """Return the relative paths of the ``partitions`` that exist in ``folder``."""
    return sorted(
        filter(
            folder.has, {definition.layout.path(partition) for partition in partitions}
        )
    )


def read_folder(
    spark: SparkSession,
    folder: Folder,
    definition: TableDefinition,
    partitions: Partitions | None = None,
) -> DataFrame:
    """Read a directory's current rows. If ``partitions`` is given, only those partitions are listed and read."""
    column = definition.replaceable_by
    schema = definition.schema
    paths: Sequence[str] = (
        [""]
        if partitions is None
        else existing_partition_paths(folder, definition, partitions)
    )
    locations = [f"{folder.location}/{path}" for path in paths]
    reader = spark.read.option("basePath", folder.location) if locations else spark.read
    if not column or not folder.has(definition.layout.path(None)):
        return reader.schema(schema).parquet(*locations).to(schema)

    df = reader.schema(
        StructType([*schema]).add(UNSAFE_PARTITION_COLUMN, "string")
    ).parquet(*locations)
    df = df.withColumn(column, F.coalesce(named(column), UNSAFE_PARTITION_COLUMN))
    if partitions is not None and any(
        uses_default_partition(labels_of(partition)[0]) for partition in partitions
    ):
        df = df.filter(definition.layout.within(partitions))
    return df.to(schema)


@dataclass(frozen=True)
class StagedWrite:
    """Staged data that will overwrite the partitions in ``replaces``, or the whole table if that is ``None``."""

    spark: SparkSession
    folder: Folder
    definition: TableDefinition
    replaces: frozenset[Partition] | None
    written: WriteResult

    def read(self) -> DataFrame:
        """Read the staged rows from the same files that would be published."""
        return read_folder(self.spark, self.folder, self.definition, self.replaces)

    def only(self, partitions: Partitions) -> StagedWrite:
        """Return this write restricted to the given top-level partitions."""
        subset = replace(self, replaces=self.replaces.intersection(partitions))
        if self.written.labels <= subset.replaces:
            return subset
        return replace(
            subset,
            written=WriteResult(
                subset.read().count(), self.written.labels & subset.replaces
            ),
        )
