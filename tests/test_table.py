"""Tests for table writes: partition replacement, layout, schema evolution, failures, the catalog and the commit log."""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from terrace.operators.bounded import TooManyRowsError, collect_small
from terrace.operators.schema import SchemaMismatchError
from terrace.run import Run
from terrace.sources import scratch
from terrace.sources.catalog import NameConflictError
from terrace.sources.folder_table import InterruptedSwapError
from terrace.sources.layout import Layout, LayoutError
from terrace.sources.listing import list_live_files, list_unused_files
from terrace.sources.storage import Folder
from terrace.sources.table import MissingTableError
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT, Warehouse
from tests.awkward_exports import MALFORMED_MONTHS
from tests.builders import (
    RERUN,
    RUN,
    collect_sorted_column,
    make_df,
    make_warehouse,
    simulate_restart,
    collect_sorted_rows,
    write_parquet_file,
)

P_PARTITIONED_LAYOUT = Layout(partition_by=("p",))
THIRD_RUN = Run("third")


@pytest.fixture
def rows(spark):
    return lambda *values, schema="p string, x int": make_df(spark, values, schema)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("things", P_PARTITIONED_LAYOUT)
    table.append(rows(("a", 1), ("a", 2), ("b", 3)), RUN)
    return table


def read_warehouse_files(warehouse):
    return {
        path: path.read_bytes()
        for path in Path(warehouse.location).rglob("*")
        if path.is_file()
    }


def test_missing_table_has_no_commits_and_raises_on_read(warehouse):
    assert not warehouse.silver.exists()
    assert warehouse.silver.log.count() == 0
    with pytest.raises(MissingTableError):
        warehouse.silver.read()


def test_replace_overwrites_only_target_partitions_and_is_idempotent(table, rows):
    for run in (RERUN, THIRD_RUN):
        table.replace(rows(("a", 9)), ["a"], run)
        assert collect_sorted_rows(table.read()) == [("a", 9), ("b", 3)]
    assert collect_sorted_rows(table.read(["b", "absent"])) == [("b", 3)]


def test_empty_replace_clears_partitions_and_append_does_not_restore_old_rows(
    table, rows
):
    table.replace(rows(), ["a", "b"], RERUN)
    assert table.read().dtypes == [("p", "string"), ("x", "int")]
    assert table.read().isEmpty()
    table.append(rows(("a", 7)), THIRD_RUN)
    assert collect_sorted_rows(table.read()) == [("a", 7)]


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(LayoutError, match="outside"):
        table.replace(rows(("a", 9), ("b", 9)), ["a"], RERUN)
    assert table.log.count() == 1


def test_replace_rejects_unpartitioned_table(warehouse, rows):
    warehouse.table("flat", UNPARTITIONED_LAYOUT).append(rows(("a", 1), ("b", 2)), RUN)
    with pytest.raises(LayoutError, match="not partitioned"):
        warehouse.table("flat", P_PARTITIONED_LAYOUT).replace(
            rows(("a", 9)), ["a"], RERUN
        )


def test_failed_and_unpublished_writes_are_not_visible(spark, table, rows):
    fail_on_last_row = F.when(F.col("id") < 7, 9).otherwise(F.raise_error("lost"))
    failing_df = spark.range(8).select(
        F.lit("a").alias("p"), fail_on_last_row.alias("x")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df, ["a"], RERUN)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.append(failing_df, RERUN)
    staged = table.stage(rows(("a", 8)), ["a"])
    assert collect_sorted_rows(staged.read()) == [("a", 8)]
    assert (collect_sorted_column(table.read(), "x"), table.log.count()) == (
        [1, 2, 3],
        1,
    )


def test_append_does_not_publish_temporary_files_from_killed_job(table, rows):
    table_dir = Path(table.folder.location.removeprefix("file:"))
    write_parquet_file(
        table_dir / "_temporary/0/task_202401010000_0001_m_000000/p=a/part-0.parquet",
        [{"x": 99}],
        "x int",
    )
    table.append(rows(("a", 4)), RERUN)
    assert collect_sorted_column(table.read(), "x") == [1, 2, 3, 4]


def test_subset_of_staged_partitions_can_be_published(table, rows):
    staged = table.stage(rows(("a", 8), ("b", 9), ("b", 9)), ["a", "b"])
    commit = table.publish(staged.only(["a"]), RERUN)
    assert collect_sorted_rows(table.read()) == [("a", 8), ("b", 3)]
    assert (commit.added_rows, commit.removed_rows, commit.table_rows) == (1, 2, 2)


def test_writes_do_not_modify_or_delete_existing_files(warehouse, table, rows):
    files_before = read_warehouse_files(warehouse)
    table.replace(rows(), ["a"], RERUN)
    table.rebuild(rows(("c", 4)), THIRD_RUN)
    table.rebuild(rows(("c", 0.5), schema="p string, y double"), THIRD_RUN)
    files_after = {
        (path.name, content)
        for path, content in read_warehouse_files(warehouse).items()
    }
    assert {
        (path.name, content) for path, content in files_before.items()
    } <= files_after


def test_table_lookup_has_no_side_effects(spark, warehouse, table):
    files_before = read_warehouse_files(warehouse)
    reopened = simulate_restart(warehouse)
    assert reopened.table("things").exists() and not reopened.table("others").exists()
    assert (
        read_warehouse_files(warehouse),
        spark.catalog.tableExists(table.identifier),
    ) == (files_before, False)


def test_commit_log_records_each_operation(table, rows):
    table.replace(rows(("a", 9)), ["a"], RERUN.noting(note=1))
    table.rebuild(rows(("c", 4)), THIRD_RUN)
    assert collect_sorted_rows(table.log.read().drop("committed_at")) == [
        (1, "append", "first", ["a", "b"], 3, 0, 3, {}),
        (2, "replace", "second", ["a"], 1, 2, 2, {"note": "1"}),
        (3, "rebuild", "third", ["a", "b", "c"], 1, 2, 1, {}),
    ]
    assert (table.log.count(), collect_sorted_rows(table.read())) == (3, [("c", 4)])


def test_write_does_not_scan_full_commit_log(warehouse, table, rows, monkeypatch):
    latest_commit = table.log.latest()
    for commit_number in range(2, 2001):
        content = (
            json.dumps({**vars(latest_commit), "commit_number": commit_number})
            if commit_number == 2000
            else "never read"
        )
        Path(
            table.log.location.removeprefix("file:"), f"{commit_number:010d}.json"
        ).write_text(content)
    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: existence_checks.append(name)
        or original_has(folder, name),
    )
    assert (
        warehouse.table("things").replace(rows(("a", 9)), ["a"], RERUN).commit_number
        == 2001
    )
    assert len(existence_checks) < 100
    with pytest.raises(FileExistsError):
        table.log.add(latest_commit)


@pytest.mark.parametrize(
    ("moves_before_kill", "survivors"), [(0, [1, 2, 3]), (1, [1, 2, 3]), (2, [3, 9])]
)
def test_interrupted_partition_swap_recovers_without_data_loss(
    table, rows, monkeypatch, moves_before_kill, survivors
):
    staged = table.stage(rows(("a", 9)), ["a"])
    original_move = Folder.move
    move_counter = count()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="could not move"):
        patch.setattr(
            Folder,
            "move",
            lambda *args: next(move_counter) < moves_before_kill
            and original_move(*args),
        )
        table.publish(staged, RERUN)
    if moves_before_kill == 1:
        with pytest.raises(InterruptedSwapError):
            table.read()
    table.append(rows(), THIRD_RUN)
    assert collect_sorted_column(table.read(), "x") == survivors


def test_arbitrary_partition_values_round_trip(warehouse, rows):
    partition_values = [None, "007", "~41", "x" * 5000, "é" * 300, *MALFORMED_MONTHS]
    table = warehouse.table("things", P_PARTITIONED_LAYOUT)
    table.append(rows(*((value, 1) for value in partition_values)), RUN)
    table.replace(rows(("", 2)), ["", "~41"], RERUN)
    expected = {
        value: 2 if value == "" else 1 for value in partition_values if value != "~41"
    }
    assert dict(table.read().collect()) == expected
    assert all(
        table.read([value]).collect() == [(value, x)]
        for value, x in expected.items()
        if value is not None
    )
    assert set(collect_sorted_column(list_live_files(table), "partition")) == {
        None,
        "007",
        "2023-13",
    }
    assert (
        dict(simulate_restart(warehouse).table("things").read().collect()) == expected
    )


def test_layout_is_fixed_at_creation(warehouse, rows):
    layout = Layout(partition_by=("x", "p"), sort_by=("y",))
    warehouse.table("things", layout).append(
        rows(("a", -1, 5), schema="p string, x int, y int"), RUN
    )
    reopened_table = simulate_restart(warehouse).table("things", P_PARTITIONED_LAYOUT)
    reopened_table.append(rows((6, "b", None), schema="y int, p string, x int"), RERUN)
    assert reopened_table.definition().layout == layout
    assert collect_sorted_rows(reopened_table.read()) == [("a", -1, 5), ("b", None, 6)]
    with pytest.raises(LayoutError, match="rebuild"):
        reopened_table.stage(reopened_table.read(), ["a"], layout=P_PARTITIONED_LAYOUT)


def test_schema_evolution_requires_widen_flag(table, rows):
    evolved_df = rows(("c", "n/a", 0.5), schema="p string, x string, y double")
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.append(evolved_df, RERUN)
    assert (exc_info.value.difference.added, exc_info.value.difference.retyped) == (
        ("y",),
        ("x",),
    )

    table.append(evolved_df, RERUN, widen=True)
    table.append(rows(("d", 4)), THIRD_RUN, widen=True)
    existing_rows = [("a", "1", None), ("a", "2", None), ("b", "3", None)]
    assert collect_sorted_rows(table.read()) == [
        *existing_rows,
        ("c", "n/a", 0.5),
        ("d", "4", None),
    ]


def test_narrower_numeric_types_are_upcast_and_wider_types_require_widening(
    table, rows
):
    table.append(rows(("c", 4), schema="p string, x smallint"), RERUN)
    bigint_df = rows(("c", 2**40), schema="p string, x bigint")
    with pytest.raises(SchemaMismatchError):
        table.append(bigint_df, THIRD_RUN)
    table.append(bigint_df, THIRD_RUN, widen=True)
    assert collect_sorted_column(table.read(), "x") == [1, 2, 3, 4, 2**40]
    assert list_unused_files(table).isEmpty()


def test_retried_tasks_write_and_count_rows_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    source_df = spark.range(1000).selectExpr("'c' AS p", "int(id) AS x")
    flaky_df = source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    commits = [
        table.replace(flaky_df, ["c"], RERUN),
        table.append(flaky_df, THIRD_RUN, rebalance=True),
    ]
    assert [commit.added_rows for commit in commits] == [1000, 1000]
    assert collect_sorted_column(table.read(["c"]), "x") == sorted([*range(1000)] * 2)


def test_sql_and_plain_parquet_readers_see_exactly_the_published_rows(
    spark, warehouse, table, rows
):
    query = f"SELECT p, x FROM {warehouse.namespace}.things"
    warehouse.register_views()
    table.replace(rows(("a", 8)), ["a"], RERUN)
    table.stage(rows(("a", 9)), ["a"])
    assert collect_sorted_rows(spark.sql(query)) == [("a", 8), ("b", 3)]

    table.replace(
        rows(("a", 7, 0.5), schema="p string, x int, y double"),
        ["a"],
        THIRD_RUN,
        widen=True,
    )
    assert collect_sorted_rows(spark.sql(query.replace("p, x", "p, x, y"))) == [
        ("a", 7, 0.5),
        ("b", 3, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(table.folder.location)) == [
        ("a", 7, 0.5),
        ("b", 3, None),
    ]


def test_tables_persist_across_restart_without_metastore(spark, tmp_path, rows):
    warehouse = make_warehouse(spark, tmp_path / "it's a folder")
    table = warehouse.table("things", P_PARTITIONED_LAYOUT)
    unpartitioned_table = warehouse.table("flat", UNPARTITIONED_LAYOUT)
    table.replace(rows(("gone", 0)), ["gone"], RUN)
    table.rebuild(rows(("a", 1), ("b", 2), ("c", 3)), RUN)
    for x in (4, 5):
        table.replace(rows(("a", x)), ["a", "c"], RUN)
        unpartitioned_table.rebuild(rows(("z", x)), RUN)
    table.append(rows(("a", 6), ("d", 7)), RUN)
    warehouse.table("vacant", P_PARTITIONED_LAYOUT).create_if_absent(rows().schema, RUN)
    expected = [("a", 5), ("a", 6), ("b", 2), ("d", 7)]
    assert collect_sorted_rows(table.read()) == expected

    reopened = simulate_restart(warehouse)
    reopened.register_views()
    assert reopened.table_names() == ["flat", "things", "vacant"]
    assert (
        collect_sorted_rows(spark.table(f"{warehouse.namespace}.things"), "p", "x")
        == expected
    )
    assert collect_sorted_rows(spark.table(f"{warehouse.namespace}.flat")) == [("z", 5)]
    assert spark.table(f"{warehouse.namespace}.vacant").isEmpty()


def test_conflicting_namespace_and_table_names_are_rejected(
    spark, warehouse, tmp_path, rows
):
    with pytest.raises(NameConflictError, match="lies at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.namespace)
    rows(("a", 1)).write.saveAsTable(f"{warehouse.namespace}.managed")
    with pytest.raises(NameConflictError, match="no table of this warehouse"):
        warehouse.table("managed", P_PARTITIONED_LAYOUT).rebuild(rows(), RUN)


def test_replaced_and_unpublished_files_are_listed_as_unused(spark, table, rows):
    table.replace(rows(("a", 8)), ["a"], RERUN)
    table.stage(rows(("b", 9)), ["b"])
    unused_df = spark.read.options(recursiveFileLookup=True).parquet(
        *collect_sorted_column(list_unused_files(table), "path")
    )
    assert collect_sorted_column(unused_df, "x") == [1, 2, 9]


def test_scratch_folder_uses_session_checkpoint_dir(spark):
    assert scratch.scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_root(spark).startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="executors"):
        scratch.scratch_root(spark)


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), max_rows=5)) == 5
    with pytest.raises(TooManyRowsError):
        collect_small(spark.range(6), max_rows=5)
