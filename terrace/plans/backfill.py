"""Process monthly source files through all tiers, for a single month or as a resumable backfill."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.months import is_month
from terrace.operators.bounded import distinct_labels
from terrace.plans.bronze import ingest_month, ingest_months
from terrace.plans.gold import MartRowCounts, build_gold
from terrace.plans.silver import promote_month, promote_months
from terrace.run import MONTHS_PER_BATCH, Run, run_concurrently
from terrace.sources.landing import MonthlyFiles
from terrace.sources.literals import empty_frame
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.trips import MONTH_COL

logger = logging.getLogger(__name__)

DEFAULT_MONTH = "2024-01"

_STATUS_COLUMNS = f"""
    {MONTH_COL} string, bronze_rows bigint, silver_rows bigint, gold_trips bigint,
    bronze_run_id string, silver_run_id string
"""


class Tier(IntEnum):
    """Medallion tiers in processing order."""

    BRONZE = 1
    SILVER = 2
    GOLD = 3


@dataclass(frozen=True)
class TierRowCounts:
    """Number of rows written to each tier for one month."""

    bronze: int
    silver: int
    gold: MartRowCounts


@dataclass
class BackfillProgress:
    """Months written to each tier, and months skipped as blocked or malformed."""

    bronze: list[str] = field(default_factory=list)
    silver: list[str] = field(default_factory=list)
    gold: list[str] = field(default_factory=list)
    blocked: list[str] = field(default_factory=list)
    malformed: list[str | None] = field(default_factory=list)


def run_month(
    warehouse: Warehouse,
    source: MonthlyFiles,
    month: str = DEFAULT_MONTH,
    run: Run | None = None,
) -> TierRowCounts:
    """Process one month from its source file to both marts. Each tier reads the previous tier's stored output.

    A failure in any tier, including a quality gate failure, raises and stops the downstream tiers.
    Existing corrections for the month are reapplied.
    """
    run = run or Run()
    ingest_result = ingest_month(warehouse, source, month, run)
    promotion = promote_month(warehouse, month, run)
    return TierRowCounts(
        ingest_result.rows, promotion.kept_rows, build_gold(warehouse, [month], run)
    )


def load_progress(warehouse: Warehouse, name: str) -> BackfillProgress:
    """Load the progress of backfill ``name`` across all attempts from the tables' commit logs."""

    def get_committed_months(table: Table) -> list[str]:
        if table.log.count() == 0:
            return []
        commits = table.log.read().filter(F.col("notes")["backfill"] == name)
        return distinct_labels(
            commits.select(F.explode("partitions").alias(MONTH_COL)), MONTH_COL
        )

    # The duration mart is published last, so any month committed to it is in both marts.
    bronze, silver, gold, blocked = run_concurrently(
        warehouse.spark,
        lambda: get_committed_months(warehouse.bronze),
        lambda: get_committed_months(warehouse.silver),
        lambda: get_committed_months(warehouse.durations),
        lambda: get_committed_months(warehouse.violations),
    )
    return BackfillProgress(bronze, silver, gold, blocked)


def backfill(
    warehouse: Warehouse,
    source: MonthlyFiles,
    months: Iterable[str | None],
    run: Run | None = None,
    *,
    name: str | None = None,
    stop_after: tuple[str, Tier] | None = None,
    months_per_wave: int = MONTHS_PER_BATCH,
    widen: bool = False,
) -> BackfillProgress:
    """Backfill the given months from source files to gold, one batch of months per Spark job.

    Malformed months are reported and skipped. A month that fails the quality gate stops at bronze
    without blocking other months. Every tier overwrites its months, so reruns create no duplicates.
    Returns the months written by this attempt and all blocked months.

    :param name: backfill name recorded with every commit; defaults to the run ID. After a crash or
        a stop, rerun with the same name to skip completed tiers and resume the rest.
    :param stop_after: the month and tier to stop after. Earlier months are completed, this month is
        processed through this tier, and later months are left for the next attempt.
    :param months_per_wave: batch size, which limits how much work a crash can lose.
    """
    run = run or Run()
    name = name or run.run_id
    run = run.noting(backfill=name)
    unique_months = list(dict.fromkeys(months))
    previous = load_progress(warehouse, name)
    progress = BackfillProgress(
        blocked=list(previous.blocked),
        malformed=[month for month in unique_months if not is_month(month)],
    )
    if progress.malformed:
        logger.warning("skipping the malformed months %a", progress.malformed)

    def get_pending_months(
        batch: Iterable[str], tier: Tier, processed: list[str]
    ) -> list[str]:
        return [
            month
            for month in batch
            if month not in processed
            and (stop_after is None or (month, tier) <= stop_after)
        ]

    for batch in batched(sorted(filter(is_month, unique_months)), months_per_wave):
        to_load = get_pending_months(batch, Tier.BRONZE, previous.bronze)
        ingest_months(warehouse, source, to_load, run, widen=widen)
        progress.bronze += to_load

        for promotion in promote_months(
            warehouse,
            get_pending_months(batch, Tier.SILVER, previous.silver + previous.blocked),
            run,
        ):
            (progress.silver if promotion.published else progress.blocked).append(
                promotion.month
            )

        to_build = get_pending_months(
            batch, Tier.GOLD, previous.gold + progress.blocked
        )
        build_gold(warehouse, to_build, run)
        progress.gold += to_build
    return progress


def _summarize_tier(
    df: DataFrame, tier: str, run_id_col: str, timestamp_col: str
) -> DataFrame:
    # Pre-aggregate by run so that the full trip scan uses a plain hash aggregation.
    run_stats = df.groupBy(MONTH_COL, run_id_col).agg(
        F.count("*").alias("rows"), F.max(timestamp_col).alias("at")
    )
    return run_stats.groupBy(MONTH_COL).agg(
        F.sum("rows").alias(f"{tier}_rows"),
        F.max_by(run_id_col, "at").alias(f"{tier}_run_id"),
    )


def get_tier_status(warehouse: Warehouse) -> DataFrame:
    """Return each stored month's trip count per tier and its latest bronze and silver run IDs."""
    summaries = []
    if warehouse.bronze.exists():
        summaries.append(
            _summarize_tier(
                warehouse.bronze.read(), "bronze", "_run_id", "_ingested_at"
            )
        )
    if warehouse.silver.exists():
        summaries.append(
            _summarize_tier(
                warehouse.silver.read(), "silver", "_silver_run_id", "_silver_at"
            )
        )
    if warehouse.revenue.exists():
        summaries.append(
            warehouse.revenue.read()
            .groupBy(MONTH_COL)
            .agg(F.sum("trip_count").alias("gold_trips"))
        )

    status = empty_frame(warehouse.spark, _STATUS_COLUMNS)
    for summary in summaries:
        status = status.unionByName(summary, allowMissingColumns=True)
    return (
        status.groupBy(MONTH_COL)
        .agg(*(F.max(name).alias(name) for name in status.columns[1:]))
        .fillna(0)
    )
