"""Tests for physical plan properties that let jobs scale: scan pruning, single scans and partial aggregation."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrace.operators.bounded import MAX_BROADCAST_ROWS
from terrace.operators.dedup import count_duplicates, deduplicate_by_key
from terrace.operators.gate import evaluate_checks
from terrace.operators.joins import plan_merge_batches, split_by_keys
from terrace.plans.maintenance import compact
from terrace.plans.silver import to_silver
from terrace.queries import upkeep
from terrace.reports import duplicates, lineage, marts, monitors
from terrace.sources import schemas
from terrace.sources.exports import ExportReader
from terrace.sources.layout import Layout
from terrace.sources.listing import list_live_files
from terrace.trips import (
    MONTH_COL,
    MONTHLY_TRIP_KEY,
    ZONE_COL,
    filter_by_months,
    build_silver_checks,
)
from tests.builders import (
    FIXED_NOW,
    RUN,
    collect_sorted_column,
    make_df,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def exports(spark, awkward_dir):
    return ExportReader(spark, awkward_dir)


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def get_scanned_columns(plan):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_to_silver_prunes_scan_and_partially_aggregates_before_single_shuffle(
    spark, warehouse, plan_of
):
    warehouse.bronze.append(
        make_df(spark, [trip(), trip(month="2024-02")], schemas.BRONZE), RUN
    )
    plan = plan_of(
        filter_by_months(to_silver(warehouse.bronze.read(), RUN), ["2024-02"])
    )
    assert re.search(r"PartitionFilters: .*= 2024-02", plan) and re.search(
        r"PushedFilters: .*pickup_ts", plan
    )
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_max" in plan


def test_quality_checks_share_one_column_pruned_scan(exports, plan_of):
    plan = plan_of(
        evaluate_checks(exports.silver(), build_silver_checks(FIXED_NOW), by=MONTH_COL)
    )
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert get_scanned_columns(plan) == {
        MONTH_COL,
        "vendor_id",
        "pickup_ts",
        "passenger_count",
        "trip_distance",
        "total_amount",
    }


def test_reports_with_multiple_distinct_counts_avoid_expand(
    exports, plan_of, monkeypatch
):
    monkeypatch.setattr(duplicates, "materialize", lambda df: df)
    assert (
        count_plan_operators(
            plan_of(duplicates.conflicting_copies(exports.bronze())), "Expand"
        )
        == 0
    )
    assert (
        count_plan_operators(
            plan_of(
                evaluate_checks(
                    exports.bronze(), monitors.delivery_checks(), by=MONTH_COL
                )
            ),
            "Expand",
        )
        == 0
    )


def test_load_lineage_shuffles_trips_once(exports, plan_of):
    plan = plan_of(lineage.load_lineage(exports.bronze(), exports.silver()))
    assert (
        len(re.findall(r"hashpartitioning\(.*pickup_ts", plan)) == 1
        and "partial_collect_set" in plan
    )


@pytest.mark.parametrize(
    ("mart", "figures"),
    [
        (marts.zone_revenue, {"total_amount", "trip_distance"}),
        (marts.zone_durations, {"pickup_ts", "dropoff_ts"}),
    ],
)
def test_mart_reads_four_columns_and_uses_hash_aggregation(
    exports, plan_of, mart, figures
):
    plan = plan_of(mart(exports.silver()))
    assert get_scanned_columns(plan) == {ZONE_COL, MONTH_COL, *figures}
    assert (
        count_plan_operators(plan, "SortAggregate")
        == count_plan_operators(plan, "ObjectHashAggregate")
        == 0
    )


def test_split_by_keys_avoids_shuffle_for_small_batch_and_broadcast_for_large_batch(
    exports, plan_of
):
    silver_df = exports.silver()
    changes_df = exports.corrections()
    small_split = split_by_keys(
        silver_df, changes_df, MONTHLY_TRIP_KEY, incoming_rows=MAX_BROADCAST_ROWS
    )
    large_split = split_by_keys(
        silver_df, changes_df, MONTHLY_TRIP_KEY, incoming_rows=MAX_BROADCAST_ROWS + 1
    )
    assert count_plan_operators(plan_of(small_split.untouched), "Exchange") == 0
    assert (
        count_plan_operators(
            plan_of(large_split.touched.union(large_split.untouched)),
            "BroadcastExchange",
        )
        == 0
    )


def test_merge_batches_separate_late_months_from_large_month():
    row_counts_by_month = Counter(
        {"2024-03": MAX_BROADCAST_ROWS, "2024-02": 900, "2010-01": 1}
    )
    assert [sorted(batch) for batch in plan_merge_batches(row_counts_by_month)] == [
        ["2010-01", "2024-02"],
        ["2024-03"],
    ]


def test_split_by_keys_matches_null_keys_and_mixed_numeric_types(spark):
    existing_df = make_df(spark, [(1, None), (None, 1), (2, 2)], "a int, b int")
    split = split_by_keys(
        existing_df,
        make_df(spark, [(1, None), (1, None), (3, 3)], "a bigint, b bigint"),
        ["a", "b"],
        3,
    )
    assert (
        collect_sorted_rows(split.touched),
        collect_sorted_rows(split.untouched),
    ) == ([(1, None)], [(None, 1), (2, 2)])


def test_deduplicate_keeps_top_ranked_row_for_skewed_key(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    deduplicated_df = deduplicate_by_key(skewed_df, ["key"], ["id"], count_as="copies")
    assert collect_sorted_rows(deduplicated_df.filter("copies > 1")) == [
        (0, 299_997, 100_000)
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    table = warehouse.table("skewed")
    skewed_df = spark.range(1_000_000).select(
        F.lit("hot").alias(MONTH_COL), F.xxhash64("id").alias("x")
    )
    table.append(skewed_df, RUN, rebalance=True)
    file_sizes = collect_sorted_column(list_live_files(table), "length")
    assert max(file_sizes) < 0.6 * sum(file_sizes)


@pytest.mark.parametrize("month", ["2024-01", "no month"])
@pytest.mark.parametrize("partition_by", [(MONTH_COL,), (MONTH_COL, "vendor_id")])
def test_compaction_writes_without_sorting(
    spark, warehouse, monkeypatch, month, partition_by
):
    table = warehouse.table("trips", Layout(partition_by=partition_by))
    for number in range(2):
        table.append(make_df(spark, [trip(number, month)], schemas.BRONZE), RUN)
    rows_before = collect_sorted_rows(table.read())
    df_class = type(table.read())
    written_dfs = []
    get_writer = df_class.write.fget
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: written_dfs.append(df) or get_writer(df)),
        )
        compact(table)
    assert collect_sorted_rows(table.read()) == rows_before

    # Write plans are only available through SQL, so explain an INSERT of the same rows into a table
    # with the same partitioning.
    [written_df], target_table = written_dfs, f"twin_{uuid.uuid4().hex}"
    spark.createDataFrame([], written_df.schema).write.partitionBy(
        *partition_by
    ).saveAsTable(target_table)
    written_df = written_df.select(*spark.table(target_table).columns)
    [plan] = spark.sql(
        f"EXPLAIN FORMATTED INSERT INTO {target_table} SELECT * FROM {{rows}}",
        rows=written_df,
    ).first()
    assert (
        count_plan_operators(plan, "WriteFiles"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 0)


def test_compacted_rows_are_repartitioned_before_comparison(
    spark, awkward_dir, plan_of
):
    plan = plan_of(upkeep.compact_bronze(spark, awkward_dir))
    shuffles = re.findall(
        r"Exchange\nInput .*pickup_ts.*\nArguments: .*, (\w+), \[plan_id", plan
    )
    assert shuffles == ["REPARTITION_BY_NUM", "ENSURE_REQUIREMENTS"]


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_count_duplicates_bounds_task_size_as_table_grows(spark, size):
    skewed_df = spark.range(size).selectExpr("if(id % 3 = 0, 0, id) AS x")
    counts_df = count_duplicates(skewed_df, "copies", rows_per_task=1_000)
    assert collect_sorted_rows(counts_df.groupBy("copies").count()) == [
        (1, size // 3 * 2),
        (size // 3, 1),
    ]
    task_sizes_df = counts_df.groupBy(F.spark_partition_id()).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("kinds")
    )
    *unskewed_tasks, (_, skewed_task_distinct_count) = collect_sorted_rows(
        task_sizes_df, "rows", "kinds"
    )
    assert (
        max(unskewed_tasks)[0] <= 1_000 and skewed_task_distinct_count <= size // 1_000
    )


@pytest.mark.parametrize("rows_per_task", [1, 4, 100])
def test_count_duplicates_matches_nulls_nans_and_signed_zeros(spark, rows_per_task):
    values = [
        (None, None),
        (1.0, None),
        (None, 1.0),
        (math.nan, 0.0),
        (-math.nan, -0.0),
    ] * 2 + [(2.0, 2.0)]
    counts_df = count_duplicates(
        make_df(spark, values, "a double, b double"), "copies", rows_per_task
    )
    assert collect_sorted_column(counts_df, "copies") == [1, 2, 2, 2, 4]
