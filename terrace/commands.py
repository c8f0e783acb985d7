"""CLI job definitions and their arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.months import month_range, require_month
from terrace.models import tariff
from terrace.operators.gate import QualityGateError, Violation
from terrace.plans import (
    backfill,
    bronze,
    corrections,
    data_tests,
    gold,
    maintenance,
    refresh,
    silver,
)
from terrace.plans.partitions import with_partition_columns
from terrace.reports import (
    duplicates,
    estimates,
    lineage,
    marts,
    monitors,
    previews,
    rejects,
)
from terrace.run import Run
from terrace.sources import schemas
from terrace.sources.landing import MonthlyFiles
from terrace.sources.listing import list_unused_files
from terrace.sources.warehouse import DAILY_LAYOUT, Warehouse
from terrace.streaming import counters, tiers
from terrace.streaming.inbox import DEFAULT_FILES_PER_BATCH, FileStreamSource
from terrace.trips import MONTH_COL

Action = Callable[[Warehouse, Run, Namespace], object]


@dataclass(frozen=True)
class Job:
    """A command's handler and its argument specs for ``add_argument``."""

    action: Action
    arguments: dict[str, dict]


JOBS: dict[str, Job] = {}

# Stream name -> (function that starts the query, input file schema).
STREAMS = {
    "ingest": (tiers.ingest_to_bronze, schemas.FEED),
    "promote": (tiers.promote_to_live_silver, schemas.BRONZE),
    "correct": (tiers.apply_corrections, schemas.CORRECTIONS),
    "revenue": (counters.maintain_zone_revenue, schemas.SILVER),
    "hourly-activity": (counters.count_hourly_activity, schemas.FEED),
    "load-gate": (counters.watch_loads, schemas.BRONZE),
}

# Report name -> (report function, input tiers).
REPORTS = {
    "rejects": (rejects.row_accounts, ["bronze"]),
    "reject-reasons": (rejects.reasons_by_vendor, ["bronze"]),
    "revenue-bridge": (previews.revenue_bridge, ["bronze"]),
    "lateness": (lineage.lateness, ["bronze"]),
    "conflicts": (duplicates.conflicting_copies, ["bronze"]),
    "resent-trips": (duplicates.resent_trips, ["bronze"]),
    "duplicate-rate": (estimates.distinct_trip_estimates, ["bronze"]),
    "loads": (lineage.load_lineage, ["bronze", "silver"]),
    "tier-agreement": (lineage.tier_agreement, ["bronze", "silver"]),
    "cross-month-repeats": (duplicates.repeats_across_months, ["silver"]),
    "daily-volume": (monitors.daily_volume, ["silver"]),
    "routes": (marts.route_summary, ["silver"]),
    "tariffs": (tariff.monthly_tariffs, ["silver"]),
}

_SOURCE = {
    "type": MonthlyFiles,
    "required": True,
    "help": "location of a month's file, with {month} in it",
}
_MONTH = {"type": require_month, "metavar": "YYYY-MM"}
_REQUIRED_MONTH = {**_MONTH, "required": True}
_SCHEMA_EVOLUTION = {
    "action": "store_true",
    "help": "accept columns that differ from the table's",
}
_TABLE = {"help": "name of a table in the warehouse, such as trips_bronze"}


def _register_job(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        JOBS[name] = Job(action, arguments or {})
        return action

    return register


@_register_job(
    "ingest",
    {
        "--source": _SOURCE,
        "--month": _REQUIRED_MONTH,
        "--append": {"action": "store_true", "help": "keep the month's earlier loads"},
        "--widen": _SCHEMA_EVOLUTION,
    },
)
def _ingest(warehouse: Warehouse, run: Run, args: Namespace) -> bronze.IngestResult:
    """Load a monthly file into bronze."""
    return bronze.ingest_month(
        warehouse, args.source, args.month, run, append=args.append, widen=args.widen
    )


@_register_job(
    "promote",
    {"--month": {**_MONTH, "nargs": "+", "help": "default: all months in bronze"}},
)
def _promote(
    warehouse: Warehouse, run: Run, args: Namespace
) -> list[silver.PromotionResult]:
    """Clean, validate and promote bronze months to silver, preserving their corrections."""
    promotions = silver.promote_months(warehouse, args.month, run)
    violations = [
        Violation(f"{promotion.month} {violation.check}", violation.detail)
        for promotion in promotions
        if promotion.error
        for violation in promotion.error.violations
    ]
    if violations:
        raise QualityGateError(violations, subject="promotion")
    return promotions


@_register_job("gold", {"--month": {**_REQUIRED_MONTH, "nargs": "+"}})
def _gold(warehouse: Warehouse, run: Run, args: Namespace) -> gold.MartRowCounts:
    """Overwrite the given months in both gold marts."""
    return gold.build_gold(warehouse, args.month, run)


@_register_job(
    "run-month",
    {"--source": _SOURCE, "--month": {**_MONTH, "default": backfill.DEFAULT_MONTH}},
)
def _run_month(
    warehouse: Warehouse, run: Run, args: Namespace
) -> backfill.TierRowCounts:
    """Run the bronze-to-gold pipeline for one month."""
    return backfill.run_month(warehouse, args.source, args.month, run)


@_register_job(
    "backfill",
    {
        "--source": _SOURCE,
        "--first": _REQUIRED_MONTH,
        "--last": _REQUIRED_MONTH,
        "--name": {"help": "give the same name again to resume after a stop"},
        "--widen": _SCHEMA_EVOLUTION,
    },
)
def _backfill(
    warehouse: Warehouse, run: Run, args: Namespace
) -> backfill.BackfillProgress:
    """Backfill all tiers for a range of months."""
    months = month_range(args.first, args.last)
    return backfill.backfill(
        warehouse, args.source, months, run, name=args.name, widen=args.widen
    )


@_register_job("refresh")
def _refresh(warehouse: Warehouse, run: Run, args: Namespace) -> dict[str, str]:
    """Rebuild silver and gold for months with new bronze loads."""
    return refresh.refresh_stale_months(warehouse, run)


@_register_job("quarantine")
def _quarantine(warehouse: Warehouse, run: Run, args: Namespace) -> dict[str, int]:
    """Split bronze into valid and quarantined rows, recording the rejection reasons."""
    return silver.quarantine_invalid_rows(warehouse, run)


@_register_job("rebuild-marts")
def _rebuild_marts(
    warehouse: Warehouse, run: Run, args: Namespace
) -> gold.MartRowCounts:
    """Publish the staging view and run a full refresh of both marts."""
    return gold.rebuild_marts(warehouse, run)


@_register_job("test-marts")
def _test_marts(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """Run the data tests on silver and both marts."""
    report = data_tests.run_mart_tests(warehouse)
    if error := report.error():
        raise error
    return report.results


@_register_job(
    "correct",
    {"--changes": {"required": True, "help": "Parquet file or folder of corrections"}},
)
def _correct(
    warehouse: Warehouse, run: Run, args: Namespace
) -> corrections.MergeResult:
    """Merge corrections into silver and rebuild the affected months in gold."""
    changes_df = warehouse.spark.read.schema(schemas.CORRECTIONS).parquet(args.changes)
    merge_result = corrections.merge_corrections(warehouse, changes_df, run)
    gold.build_gold(warehouse, merge_result.months, run)
    return merge_result


@_register_job(
    "stream",
    {
        "name": {"choices": STREAMS},
        "--inbox": {"required": True, "help": "folder in which the files arrive"},
        "--checkpoint": {
            "required": True,
            "help": "folder in which this stream keeps its place",
        },
        "--files-per-batch": {"type": int, "default": DEFAULT_FILES_PER_BATCH},
        "--poll-every": {"help": "keep running at this interval, such as '1 minute'"},
    },
)
def _stream(warehouse: Warehouse, run: Run, args: Namespace) -> dict[str, int]:
    """Run a streaming query that processes each incoming file exactly once."""
    start_query, schema = STREAMS[args.name]
    source = FileStreamSource(
        args.inbox, schema, args.checkpoint, args.files_per_batch, args.poll_every
    )
    query = start_query(warehouse, source, run.run_id)
    query.awaitTermination()
    return {"last_batch": query.lastProgress.batchId}


@_register_job("compact", {"table": _TABLE})
def _compact(warehouse: Warehouse, run: Run, args: Namespace) -> list[str | None]:
    """Compact a table's small files."""
    return maintenance.compact(warehouse.folder_table(args.table), run)


@_register_job("partition-by-day")
def _partition_by_day(warehouse: Warehouse, run: Run, args: Namespace) -> int:
    """Partition silver by month and pickup day, so that frequent small merges rewrite days instead of months."""
    warehouse.silver.settle()
    trips_df = with_partition_columns(warehouse.silver.read(), DAILY_LAYOUT)
    return maintenance.change_layout(warehouse.silver, trips_df, DAILY_LAYOUT, run)


@_register_job(
    "rollback",
    {"--to": {"type": datetime.fromisoformat, "required": True, "metavar": "ISO_TIME"}},
)
def _rollback(warehouse: Warehouse, run: Run, args: Namespace) -> list[str]:
    """Roll back bronze to a point in time by removing later loads."""
    return maintenance.roll_back_bronze(warehouse, args.to, run)


@_register_job(
    "report",
    {
        "name": {"choices": REPORTS},
        "--month": {**_MONTH, "nargs": "+", "help": "default: all months"},
    },
)
def _report(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """Run an audit or summary report on the warehouse tables."""
    build_report, input_tiers = REPORTS[args.name]
    return build_report(
        *(getattr(warehouse, tier).read(args.month) for tier in input_tiers)
    )


@_register_job("status")
def _status(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """Show trip counts by month and tier."""
    return backfill.get_tier_status(warehouse).sort(F.desc(MONTH_COL))


@_register_job("history", {"table": _TABLE})
def _history(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """Show a table's commit history, newest first."""
    return warehouse.table(args.table).log.read().sort(F.desc("commit_number"))


@_register_job("unused-files", {"table": _TABLE})
def _unused_files(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """List files that a table no longer references, without deleting them."""
    return list_unused_files(warehouse.table(args.table))


@_register_job("sql", {"statement": {"help": "tables are called NAMESPACE.TABLE"}})
def _sql(warehouse: Warehouse, run: Run, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse."""
    warehouse.register_views()
    if warehouse.silver.exists() and not warehouse.spark.catalog.tableExists(
        gold.staging_view_name(warehouse)
    ):
        gold.publish_staging_view(warehouse)
    return warehouse.spark.sql(args.statement)
