"""Tests for medallion tiers stored as catalog tables with three-part identifiers."""

from __future__ import annotations

import uuid

import pytest

from terrace.operators.schema import SchemaMismatchError
from terrace.plans import gold
from terrace.plans.backfill import run_month
from terrace.plans.corrections import merge_corrections
from terrace.plans.refresh import refresh_stale_months
from terrace.sources import schemas
from terrace.sources.layout import Layout, LayoutError
from terrace.sources.warehouse import UNPARTITIONED_LAYOUT, Warehouse
from terrace.trips import MONTH_COL
from tests.builders import (
    RERUN,
    RUN,
    make_change,
    make_df,
    write_monthly_files,
    collect_sorted_rows,
    trip,
)


def make_catalog_warehouse(spark, base_dir) -> Warehouse:
    return Warehouse(
        spark, str(base_dir), f"test_{uuid.uuid4().hex}", catalog="spark_catalog"
    )


def test_jobs_write_to_external_tables_and_create_missing_tables(spark, tmp_path):
    warehouse, other_warehouse = (
        make_catalog_warehouse(spark, tmp_path / "work") for _ in range(2)
    )
    existing_df = make_df(spark, [trip(9), trip(9, "2023-12")], schemas.SILVER)
    silver_table = f"spark_catalog.{warehouse.namespace}.trips_silver"
    existing_df.write.saveAsTable(
        silver_table, format="orc", partitionBy=MONTH_COL, path=str(tmp_path / "theirs")
    )
    other_warehouse.silver.append(existing_df, RUN)

    source = write_monthly_files(
        tmp_path / "landing", {"2024-01": [trip(1), trip(1), trip(2), trip(3)]}
    )
    for run in (RUN, RERUN):
        run_month(warehouse, source, "2024-01", run)
    assert (
        merge_corrections(
            warehouse,
            make_df(spark, [make_change(1, "delete", 3)], schemas.CORRECTIONS),
        ).deleted
        == 1
    )
    assert refresh_stale_months(warehouse) == {
        "2023-12": "current",
        "2024-01": "current",
    }

    assert collect_sorted_rows(
        spark.sql(f"SELECT {MONTH_COL}, count(*) FROM {silver_table} GROUP BY 1")
    ) == [("2023-12", 1), ("2024-01", 2)]
    assert collect_sorted_rows(
        spark.table(f"spark_catalog.{warehouse.namespace}.zone_revenue"), "trip_count"
    ) == [(2,)]
    assert (
        list(tmp_path.glob(f"theirs/{MONTH_COL}=2024-01/*.orc"))
        and other_warehouse.silver.read().count() == 2
    )
    assert gold.rebuild_marts(warehouse) == gold.MartRowCounts(2, 2)


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_replace_and_rebuild_clear_old_partitions_in_both_overwrite_modes(
    spark, tmp_path, overwrite_mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    table = make_catalog_warehouse(session, tmp_path).table(
        "things", Layout(partition_by=("p",))
    )

    def to_df(*values):
        return make_df(session, values, "p string, x int")

    table.append(to_df(("a", 1), ("b", 2), ("c", 3)), RUN)
    table.replace(to_df(("a", 9)), ["a", "b"], RERUN)
    assert collect_sorted_rows(table.read(), "p", "x") == [("a", 9), ("c", 3)]
    table.rebuild(to_df(("d", 4)), RERUN)
    assert (
        collect_sorted_rows(table.read(), "p", "x"),
        table.log.latest().table_rows,
    ) == ([("d", 4)], 1)


def test_catalog_table_enforces_layout_and_column_types(spark, tmp_path):
    table = make_catalog_warehouse(spark, tmp_path).table("flat", UNPARTITIONED_LAYOUT)
    table.append(make_df(spark, [("a", 1)], "p string, x int"), RUN)
    with pytest.raises(LayoutError):
        table.replace(table.read(), ["a"], RERUN)
    with pytest.raises(SchemaMismatchError):
        table.append(
            make_df(spark, [("a", "n/a")], "p string, x string"), RERUN, widen=True
        )
