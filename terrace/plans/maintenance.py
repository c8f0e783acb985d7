"""Table maintenance: compaction, rollback, layout changes and data file validation."""

from __future__ import annotations

import logging
import math
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.functions.values import row_hash
from terrace.operators.bounded import collect_small, distinct_labels
from terrace.operators.placement import repartition_with_salt
from terrace.run import MONTHS_PER_BATCH, Run, run_concurrently
from terrace.sources.commit_log import COMPACT
from terrace.sources.folder_table import FolderTable
from terrace.sources.layout import Layout, LayoutError, Partition
from terrace.sources.listing import list_live_files
from terrace.sources.staging import StagedWrite
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.trips import MONTH_COL

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# A layout change rewrites entire partitions, so distribute each one across many tasks.
_TASKS_PER_PARTITION = 32

# Number of consecutive rows per block when validating a file's sort order.
_BLOCK_ROWS = 4096


class VerificationError(RuntimeError):
    """Raised when rewritten files do not contain the expected rows. The write is not published."""


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent sum of row hashes."""
    return df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(38,0)"))
    ).first()


def _stage_compacted_files(
    table: Table, partitions: list[Partition] | None, num_files: int
) -> StagedWrite:
    """Stage the same rows in fewer files. Coalescing assigns whole input files to tasks, avoiding a shuffle."""
    stored_df = table.read(partitions)
    staged = table.stage(stored_df.coalesce(num_files), partitions)
    if _compute_checksum(staged.read()) != _compute_checksum(stored_df):
        raise VerificationError(
            f"compacting {partitions or 'all'} of {table.name} would change rows"
        )
    return staged


def _find_partitions_to_compact(
    table: FolderTable, target_bytes: int
) -> dict[Partition, int]:
    """Return target file counts for partitions whose average file size is under half of ``target_bytes``."""
    partition_stats = collect_small(
        list_live_files(table)
        .groupBy("partition", "labels")
        .agg(F.count("*"), F.sum("length"))
    )
    return {
        tuple(partition_values) if len(partition_values) > 1 else partition: math.ceil(
            total_bytes / target_bytes
        )
        for partition, partition_values, num_files, total_bytes in partition_stats
        if num_files > math.ceil(2 * total_bytes / target_bytes)
    }


def compact(
    table: FolderTable, run: Run | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact partitions with too many small files, and return the rewritten partitions.

    New files are published only after their rows are verified, and an interruption cannot lose or
    duplicate data. Compaction is idempotent: a second run rewrites nothing.
    """
    run = run or Run()
    table.settle()
    definition = table.definition()
    if len(definition.layout.partition_by) > (2 if definition.replaceable_by else 0):
        raise LayoutError(
            f"the partitions of {table.name} cannot be replaced one by one"
        )

    def stage_partition(partition: Partition, num_files: int) -> StagedWrite:
        return _stage_compacted_files(
            table, [partition] if definition.replaceable_by else None, num_files
        )

    # Merged files compress better, so another pass may reduce a partition's file count further.
    compacted: dict[Partition, int] = {}
    while True:
        to_compact = {
            partition: num_files
            for partition, num_files in _find_partitions_to_compact(
                table, target_bytes
            ).items()
            if num_files < compacted.get(partition, math.inf)
        }
        if not to_compact:
            break
        for batch in batched(to_compact.items(), MONTHS_PER_BATCH):
            for staged in run_concurrently(
                table.spark, *(partial(stage_partition, *entry) for entry in batch)
            ):
                table.publish(
                    staged, run, kind=COMPACT, removed_rows=staged.written.rows
                )
        compacted |= to_compact
    logger.info(
        "run %s compacted %d partition(s) of %s", run.run_id, len(compacted), table.name
    )
    return sorted(compacted, key=str)


def roll_back_bronze(
    warehouse: Warehouse, cutoff: datetime, run: Run | None = None
) -> list[str]:
    """Delete all bronze rows ingested after ``cutoff``.

    Only affected months are rewritten, and a month with no remaining rows is cleared. Returns the
    affected months, which must be promoted again.
    """
    run = run or Run()
    bronze = warehouse.bronze
    bronze.settle()
    is_after_cutoff = F.col("_ingested_at") > timestamp_ntz_literal(cutoff)
    months = distinct_labels(bronze.read().filter(is_after_cutoff), MONTH_COL)
    if months:
        bronze.replace(bronze.read(months).filter(~is_after_cutoff), months, run)
    logger.info(
        "run %s rolled bronze back to %s; promote %s again", run.run_id, cutoff, months
    )
    return months


def change_layout(
    table: Table, source_df: DataFrame, layout: Layout, run: Run | None = None
) -> int:
    """Rebuild ``table`` from ``source_df`` with a new layout, and return the number of rows written.

    ``source_df`` may be read from the table itself. The new files are published only after their
    per-partition row counts are verified against ``source_df``.
    """

    def count_rows_per_partition(df: DataFrame) -> set[Row]:
        return set(collect_small(df.groupBy(*layout.partition_by).count()))

    repartitioned_df = repartition_with_salt(
        source_df, layout.partition_by, _TASKS_PER_PARTITION
    )
    staged, expected_counts = run_concurrently(
        table.spark,
        lambda: table.stage(repartitioned_df, partitions=None, layout=layout),
        lambda: count_rows_per_partition(source_df),
    )
    if count_rows_per_partition(staged.read()) != expected_counts:
        raise VerificationError(
            f"the new layout of {table.name} would change its row counts"
        )
    return table.publish(staged, run or Run()).added_rows


def flag_out_of_order_rows(table: Table) -> DataFrame:
    """Return each row's partition and sort columns, flagging rows that sort before the previous row in their file.

    ``out_of_order`` is false for every row if all files follow the table's sort order. Files are checked
    in blocks that overlap by one row, so a large file is not processed by a single task.
    """
    layout = table.definition().layout
    columns = list(dict.fromkeys([*layout.partition_by, *layout.sort_by]))
    indexed_df = table.read().select(
        *columns,
        F.xxhash64("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_position"),
    )
    row_block, next_row_block = (
        F.floor((F.col("_position") + offset) / _BLOCK_ROWS) for offset in (0, 1)
    )
    sort_key = F.struct(*layout.sort_by)
    previous_sort_key = F.lag(sort_key).over(
        Window.partitionBy("_file", "_block").orderBy("_position")
    )
    return (
        indexed_df.withColumn(
            "_block", F.explode(F.sequence(row_block, next_row_block))
        )
        .withColumn("out_of_order", (sort_key < previous_sort_key).eqNullSafe(True))
        .filter(F.col("_block") == row_block)
        .select(*columns, "out_of_order")
    )
