"""Bronze: ingest raw monthly source files with standardized column names and lineage columns."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.functions.months import require_months, well_formed
from terrace.operators.conform import name_collisions
from terrace.operators.schema import union_schema_versions
from terrace.run import Run, run_concurrently
from terrace.sources.landing import MonthlyFiles
from terrace.sources.layout import TableDefinition
from terrace.sources.scratch import materialize
from terrace.sources.staging import StagedWrite, WriteResult
from terrace.sources.storage import Folder
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.trips import LOAD_KEY, MONTH_COL, SOURCE_ALIASES, rename_source_columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Number of rows written by a load, and the source columns merged because their names collided."""

    rows: int
    collisions: dict[str, list[str]]


def to_bronze(
    raw_df: DataFrame, source_uri: Column | str, month: Column | str, run: Run
) -> DataFrame:
    """Standardize column names and add lineage columns, leaving source values unchanged."""
    lineage = {
        "_source_uri": F.lit(source_uri),
        "_run_id": F.lit(run.run_id),
        "_ingested_at": timestamp_ntz_literal(run.clock),
        MONTH_COL: F.lit(month),
    }
    return rename_source_columns(raw_df).withColumns(lineage)


def ingest_months(
    warehouse: Warehouse,
    source: MonthlyFiles,
    months: Iterable[str],
    run: Run | None = None,
    *,
    append: bool = False,
    widen: bool = False,
) -> IngestResult:
    """Load the files for ``months`` into bronze in a single write without a shuffle.

    Each month is overwritten, so reruns create no duplicates and an empty file clears its month.
    With ``append``, existing rows are kept. Files whose schemas differ from the table's, or from
    each other's, are rejected unless ``widen`` is set.
    """
    months = require_months(months)
    if not months:
        return IngestResult(0, {})
    run = run or Run()

    raw_dfs = run_concurrently(
        warehouse.spark,
        *(partial(source.read, warehouse.spark, month) for month in months),
    )
    monthly_dfs, collisions = [], {}
    for month, raw_df in zip(months, raw_dfs):
        collisions |= name_collisions(raw_df.columns, SOURCE_ALIASES)
        monthly_dfs.append(to_bronze(raw_df, source.location(month), month, run))
    for name, source_names in collisions.items():
        logger.warning("the source columns %s are merged into %s", source_names, name)

    bronze_df = union_schema_versions(monthly_dfs, widen=widen)
    if append:
        commit = warehouse.bronze.append(bronze_df, run.noting_lineage(), widen=widen)
    else:
        commit = warehouse.bronze.replace(
            bronze_df, months, run.noting_lineage(), widen=widen
        )
    logger.info(
        "run %s loaded %d rows of %s into bronze", run.run_id, commit.added_rows, months
    )
    return IngestResult(commit.added_rows, collisions)


def ingest_month(
    warehouse: Warehouse,
    source: MonthlyFiles,
    month: str,
    run: Run | None = None,
    *,
    append: bool = False,
    widen: bool = False,
) -> IngestResult:
    """Load a single month into bronze. See :func:`ingest_months`."""
    return ingest_months(warehouse, source, [month], run, append=append, widen=widen)


def migrate_bronze_history(bronze_df: DataFrame, table: Table) -> int:
    """Migrate append-only bronze history to a new ``table`` in which each load overwrites its month.

    All loads are staged in one pass and then published oldest first, so the commit log records the
    rows each one added and replaced. Malformed months are skipped. Returns the table's commit count.
    """
    if table.exists():
        raise ValueError(f"the table {table.name} has a history already")
    valid_df = bronze_df.filter(well_formed(F.col(MONTH_COL)))
    definition = TableDefinition(valid_df.schema.toNullable(), table.layout())
    tagged_df = valid_df.withColumn("load", F.md5("_run_id"))
    staging_layout = replace(
        definition.layout, partition_by=("load", *definition.layout.partition_by)
    )
    loads = tagged_df.groupBy(*LOAD_KEY, "load").agg(
        F.count("*"), F.min("_ingested_at").alias("arrived")
    )
    staged_history, loads = run_concurrently(
        table.spark,
        lambda: table.stage(tagged_df, None, layout=staging_layout),
        lambda: materialize(loads.sort("arrived", *LOAD_KEY)),
    )
    rows_per_month: Counter[str] = Counter()
    for month, run_id, load_id, row_count, _ in loads.toLocalIterator():
        folder = Folder(
            table.spark,
            f"{staged_history.folder.location}/{staging_layout.path(load_id)}",
        )
        months = frozenset([month])
        staged_load = StagedWrite(
            table.spark, folder, definition, months, WriteResult(row_count, months)
        )
        commit = table.publish(
            staged_load, Run(run_id), removed_rows=rows_per_month[month]
        )
        rows_per_month[month] = commit.added_rows
    return table.log.count()
