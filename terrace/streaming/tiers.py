"""Streaming jobs that maintain the trip-level tables: bronze, live silver and corrected silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.months import well_formed
from terrace.operators.joins import join_null_safe, split_by_keys
from terrace.operators.rules import is_valid
from terrace.plans.bronze import to_bronze
from terrace.plans.corrections import merge_corrections
from terrace.plans.partitions import (
    repartition_for_layout,
    get_trip_partitions,
    with_partition_columns,
)
from terrace.plans.silver import to_silver
from terrace.run import Run, run_concurrently
from terrace.sources.commit_log import MERGE
from terrace.sources.scratch import materialize
from terrace.sources.table import Table
from terrace.sources.warehouse import DAILY_LAYOUT, UNPARTITIONED_LAYOUT, Warehouse
from terrace.streaming.inbox import MicroBatch, FileStreamSource
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    SOURCE_MONTH_COL,
    DEDUP_ORDER,
    build_trip_rules,
)

MALFORMED_TABLE = "trips_malformed_month"
LIVE_SILVER_TABLE = "trips_silver_live"


def ingest_to_bronze(
    warehouse: Warehouse, inbox: FileStreamSource, run_id: str
) -> StreamingQuery:
    """Append incoming feed files to bronze, quarantining rows with a malformed ``source_month``.

    Each batch is written exactly once without reading existing rows, even when retried after a crash.
    """
    bronze = warehouse.folder_table(warehouse.names.bronze)
    quarantine = warehouse.folder_table(MALFORMED_TABLE, UNPARTITIONED_LAYOUT)
    stream_df = inbox.stream(warehouse.spark).withColumn(
        "_file_read", F.col("_metadata.file_path")
    )

    def build_bronze_df(df: DataFrame, run: Run) -> DataFrame:
        return to_bronze(df, F.col("_file_read"), F.col(SOURCE_MONTH_COL), run).drop(
            "_file_read", SOURCE_MONTH_COL
        )

    def write_batch(batch: MicroBatch) -> None:
        run = Run(run_id).noting_lineage()
        bronze_df = build_bronze_df(batch.rows, run)
        has_valid_month = well_formed(F.col(MONTH_COL))
        run_concurrently(
            warehouse.spark,
            lambda: bronze.append_once(
                bronze_df.filter(has_valid_month), batch.name, run
            ),
            lambda: quarantine.append_once(
                bronze_df.filter(~has_valid_month), batch.name, run
            ),
        )

    for table in (bronze, quarantine):
        table.create_if_absent(
            build_bronze_df(stream_df, Run(run_id)).schema, Run(run_id)
        )
    return inbox.start(stream_df, write_batch)


def _upsert(target: Table, source_df: DataFrame, run: Run) -> None:
    """Insert new trips and rewrite only the partitions where a higher-precedence record replaces an existing one."""
    layout = target.layout()
    merge_key = MONTHLY_TRIP_KEY
    payload_cols = [
        name
        for name in source_df.columns
        if name not in merge_key and not name.startswith("_silver")
    ]
    precedence = F.struct(*dict.fromkeys([*DEDUP_ORDER, *payload_cols]))
    matched_df = split_by_keys(
        target.read(get_trip_partitions(source_df, layout)),
        source_df,
        merge_key,
        source_df.count(),
    ).touched
    joined_df = join_null_safe(
        source_df,
        matched_df.select(*merge_key, precedence.alias("_rival")),
        merge_key,
        "left",
    )
    upserts = materialize(
        joined_df.filter(F.isnull("_rival") | (precedence > F.col("_rival")))
    )

    updates = upserts.filter(F.isnotnull("_rival"))
    changed_partitions = get_trip_partitions(updates, layout)
    upserts = upserts.drop("_rival")
    if changed_partitions:
        unchanged_df = split_by_keys(
            target.read(changed_partitions), updates, merge_key, updates.count()
        ).untouched
        partition_upserts = repartition_for_layout(
            upserts.filter(layout.within(changed_partitions)), layout
        )
        target.replace(
            unchanged_df.unionByName(partition_upserts),
            changed_partitions,
            run,
            kind=MERGE,
        )
    target.append(
        repartition_for_layout(
            upserts.filter(~layout.within(changed_partitions)), layout
        ),
        run,
    )


def promote_to_live_silver(
    warehouse: Warehouse, inbox: FileStreamSource, run_id: str
) -> StreamingQuery:
    """Upsert incoming bronze rows into a typed, validated, deduplicated table with no monthly quality gate.

    A higher-precedence duplicate can arrive arbitrarily late, so no watermark is safe and the target table
    is the only state. It is partitioned by month and pickup day, and each batch reads only the
    days it contains. Reprocessing a batch leaves the trips unchanged.
    """
    live_table = warehouse.table(LIVE_SILVER_TABLE, DAILY_LAYOUT)
    stream_df = inbox.stream(warehouse.spark)

    def build_silver_df(df: DataFrame, run: Run) -> DataFrame:
        return with_partition_columns(to_silver(df, run), live_table.layout())

    def write_batch(batch: MicroBatch) -> None:
        invalid_count = batch.rows.filter(
            ~is_valid(build_trip_rules(batch.rows))
        ).count()
        run = Run(run_id).noting(batch=batch.name, invalid_rows=invalid_count)
        _upsert(live_table, materialize(build_silver_df(batch.rows, run)), run)

    live_table.create_if_absent(
        build_silver_df(stream_df, Run(run_id)).schema, Run(run_id)
    )
    return inbox.start(stream_df, write_batch)


def count_dropped_invalid_rows(warehouse: Warehouse) -> int:
    """Count the invalid rows dropped so far by :func:`promote_to_live_silver`. Retried batches count once."""
    notes = F.col("notes")
    commits = warehouse.table(LIVE_SILVER_TABLE).log.read()
    batch_counts = commits.select(
        notes["batch"], notes["invalid_rows"].cast("bigint").alias("rows")
    ).distinct()
    return batch_counts.agg(F.sum("rows")).first()[0] or 0


def apply_corrections(
    warehouse: Warehouse, inbox: FileStreamSource, run_id: str
) -> StreamingQuery:
    """Merge a stream of corrections into silver.

    The merge ledger persists deletions across batches and restarts, and merging a batch
    is idempotent.
    """

    def write_batch(batch: MicroBatch) -> None:
        merge_corrections(warehouse, batch.rows, Run(run_id).noting(batch=batch.name))

    return inbox.start(inbox.stream(warehouse.spark), write_batch)
