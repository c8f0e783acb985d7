"""Table metadata audits: retained snapshots, their ancestry and the data files they reference."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.clock import timestamp_ntz_literal
from terrace.operators.chains import MAX_NODES_PER_TASK, compute_steps_from_latest


def _latest_snapshot() -> Column:
    return F.max(F.struct("committed_at", "snapshot_id"))["snapshot_id"]


def _count_file_references(snapshots_df: DataFrame) -> DataFrame:
    """Count references per table and file path. Successive snapshots share most files, so few rows are shuffled."""
    file_refs_df = snapshots_df.select(
        "table_name", F.explode("data_files").alias("file_path")
    )
    return (
        file_refs_df.filter(F.col("file_path").isNotNull())
        .groupBy("table_name", "file_path")
        .count()
    )


def snapshot_counts(snapshots_df: DataFrame) -> DataFrame:
    """Summarize each table's retained snapshots: counts, rows added and removed, and the latest snapshot."""
    commit_kind = F.col("commit_kind")
    return snapshots_df.groupBy("table_name").agg(
        F.count("*").alias("snapshot_count"),
        F.count_if(commit_kind == "append").alias("append_count"),
        F.count_if(commit_kind == "overwrite").alias("overwrite_count"),
        *(
            F.sum(F.coalesce(name, F.lit(0))).alias(name)
            for name in ("added_rows", "removed_rows")
        ),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        _latest_snapshot().alias("latest_snapshot_id"),
    )


def current_ancestry(
    snapshots_df: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Compute each snapshot's distance from its table's latest snapshot. Rolled-back snapshots get null."""
    nodes_df = snapshots_df.select(
        "table_name", "snapshot_id", "parent_id", "committed_at"
    )
    return compute_steps_from_latest(
        nodes_df.toDF("group", "node", "parent", "rank"), max_nodes_per_task
    ).select(
        F.col("node").alias("snapshot_id"),
        F.col("group").alias("table_name"),
        F.col("steps").alias("steps_from_head"),
        F.col("steps").isNotNull().alias("on_current_line"),
    )


def expired_snapshots(snapshots_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the snapshots committed before ``cutoff``, excluding each table's latest snapshot."""
    latest_df = snapshots_df.groupBy("table_name").agg(
        _latest_snapshot().alias("snapshot_id")
    )
    candidates_df = snapshots_df.filter(
        F.col("committed_at") < timestamp_ntz_literal(cutoff)
    )
    return candidates_df.select("snapshot_id", "table_name", "committed_at").join(
        latest_df, "snapshot_id", "left_anti"
    )


def freed_files(
    snapshots_df: DataFrame, cutoff: datetime, listing_df: DataFrame
) -> DataFrame:
    """Return the files in each table's :func:`expired_snapshots` that no retained snapshot of any table references.

    The file arrays make up most of the data and are never joined. Only each table's latest array is shuffled whole.
    """
    is_before_cutoff = F.col("committed_at") < timestamp_ntz_literal(cutoff)
    latest_files = F.max_by(
        "data_files", F.struct("committed_at", "snapshot_id")
    ).alias("data_files")
    retained_df = snapshots_df.groupBy("table_name").agg(latest_files)
    retained_df = retained_df.unionByName(
        snapshots_df.filter(~is_before_cutoff).select(*retained_df.columns)
    )
    live_files_df = retained_df.select(
        F.explode("data_files").alias("file_path")
    ).distinct()
    removable_df = (
        _count_file_references(snapshots_df.filter(is_before_cutoff))
        .drop("count")
        .join(live_files_df, "file_path", "left_anti")
    )
    return removable_df.join(
        listing_df.select("file_path", "size_bytes"), "file_path", "left"
    )


def unmatched_files(
    snapshots_df: DataFrame, listing_df: DataFrame, orphan_cutoff: datetime
) -> DataFrame:
    """Find files that appear in either the storage listing or snapshot metadata, but not both.

    An unreferenced file is an ``orphan`` if modified before ``orphan_cutoff``. Otherwise it is ``recent``,
    since an in-progress write may still commit it. A referenced file absent from storage is ``missing``.
    """
    # min() over strings sorts its input. Referencing the count stops Spark from optimizing away the pre-aggregation.
    min_table_name = F.min(F.struct("table_name", "count"))["table_name"]
    referenced_df = (
        _count_file_references(snapshots_df)
        .groupBy("file_path")
        .agg(min_table_name.alias("named_by"))
    )
    is_missing = F.col("modified_at").isNull()
    status = F.when(is_missing, "missing").when(
        F.col("modified_at") < timestamp_ntz_literal(orphan_cutoff), "orphan"
    )
    return (
        listing_df.join(referenced_df, "file_path", "full")
        .filter(is_missing | F.col("named_by").isNull())
        .select(
            "file_path",
            F.coalesce("table_name", "named_by").alias("table_name"),
            status.otherwise("recent").alias("status"),
            "size_bytes",
        )
    )
