"""Audit queries for duplicate trips and discrepancies between deliveries, loads, tiers and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.reports import duplicates, lineage
from terrace.sources.exports import ExportReader


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate bronze trips with conflicting values, and the revenue impact of choosing between them."""
    return duplicates.conflicting_copies(ExportReader(spark, data_dir).bronze())


def cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver trips that also appear in an earlier month, which per-month deduplication misses."""
    return duplicates.repeats_across_months(ExportReader(spark, data_dir).silver())


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resent bronze trips whose timestamps differ by seconds, which exact key matching misses."""
    return duplicates.resent_trips(ExportReader(spark, data_dir).bronze())


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the trips that loading a redelivered monthly file would add, remove or change."""
    exports = ExportReader(spark, data_dir)
    return lineage.redelivery_changes(exports.feed(), exports.bronze())


def tier_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month that match between bronze and silver, differ, or exist in only one tier."""
    exports = ExportReader(spark, data_dir)
    return lineage.tier_agreement(exports.bronze(), exports.silver())


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts per zone and month between stored silver and freshly cleaned bronze."""
    exports = ExportReader(spark, data_dir)
    return lineage.reconcile_marts(exports.silver(), exports.bronze())


def load_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new trips introduced by each bronze load and the silver rows derived from it."""
    exports = ExportReader(spark, data_dir)
    return lineage.load_lineage(exports.bronze(), exports.silver())


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per delivery month and vendor by how many months late or future-dated they are."""
    return lineage.lateness(ExportReader(spark, data_dir).bronze())
