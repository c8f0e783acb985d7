"""End-to-end CLI tests, from ingesting a monthly file to validating the marts."""

from __future__ import annotations

import json

import pytest

from terrace.cli import main
from terrace.sources import schemas
from tests.builders import (
    make_change,
    collect_sorted_column,
    delivered,
    write_monthly_files,
    trip,
    write_parquet_file,
)


@pytest.fixture
def terrace(warehouse, tmp_path, capsys):
    """Provide a CLI runner that reads warehouse settings from an args file and returns stdout."""
    args_file = tmp_path / "local.args"
    args_file.write_text(f"""# Shared by all jobs
        --warehouse {warehouse.location}
        --namespace {warehouse.namespace} --clock 2024-07-01
        """)

    def run_cli(*args, status=0):
        assert main([*map(str, args), f"@{args_file}"]) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def template(spark, tmp_path):
    trips_by_month = {
        "2024-01": [trip(1), trip(1), trip(2)],
        "2024-02": [trip(3, vendor_id=None)],
    }
    return write_monthly_files(tmp_path, trips_by_month).template


def test_runs_pipeline_one_tier_at_a_time(
    spark, warehouse, terrace, template, tmp_path
):
    for _ in range(2):
        assert (
            json.loads(
                terrace(
                    "ingest", "--source", template, "--month", "2024-01", "--append"
                )
            )["rows"]
            == 3
        )
    assert json.loads(terrace("compact", "trips_bronze")) == ["2024-01"]
    assert json.loads(terrace("quarantine")) == {
        "trips_valid": 6,
        "trips_quarantine": 0,
    }
    assert json.loads(terrace("promote", "--run-id", "nightly"))[0]["kept_rows"] == 2
    assert json.loads(terrace("gold", "--month", "2024-01")) == {
        "revenue": 1,
        "durations": 1,
    }
    assert "nightly" in terrace("history", "trips_silver")
    terrace(
        "report",
        "tier-agreement",
        "--month",
        "2024-01",
        "--output",
        tmp_path / "report",
    )
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "report")), "matching"
    ) == [2]

    assert json.loads(terrace("partition-by-day")) == 2
    assert json.loads(terrace("promote", "--run-id", "nightly"))[0]["kept_rows"] == 2
    write_parquet_file(
        tmp_path / "changes.parquet", [make_change(1, "delete", 2)], schemas.CORRECTIONS
    )
    assert (
        json.loads(terrace("correct", "--changes", tmp_path / "changes.parquet"))[
            "deleted"
        ]
        == 1
    )
    assert collect_sorted_column(
        spark.read.parquet(warehouse.revenue.folder.location), "trip_count"
    ) == [1]
    assert "percentile_order" in terrace("test-marts")
    assert json.loads(terrace("rollback", "--to", "2024-06-30")) == ["2024-01"]
    assert "trips_bronze" in terrace("unused-files", "trips_bronze")
    assert "nightly" in terrace("status")
    assert "|12.0" in terrace(
        "sql", f"SELECT total_amount FROM {warehouse.namespace}.staging_trips"
    )


def test_runs_full_pipeline_and_exits_nonzero_on_gate_failure(
    terrace, template, caplog
):
    assert json.loads(terrace("run-month", "--source", template))["silver"] == 2
    backfill_output = terrace(
        "backfill", "--source", template, "--first", "2024-01", "--last", "2024-02"
    )
    assert json.loads(backfill_output)["blocked"] == ["2024-02"]
    assert json.loads(terrace("refresh")) == {
        "2024-01": "current",
        "2024-02": "blocked",
    }
    assert json.loads(terrace("rebuild-marts")) == {"revenue": 1, "durations": 1}
    terrace("promote", "--month", "2024-02", status=1)
    assert "2024-02 null_rate(vendor_id): 100.00% null" in caplog.text


def test_stream_ingests_each_file_once(terrace, tmp_path):
    write_parquet_file(tmp_path / "inbox/a.parquet", [delivered(trip())], schemas.FEED)
    for _ in range(2):
        terrace(
            "stream",
            "ingest",
            "--inbox",
            tmp_path / "inbox",
            "--checkpoint",
            tmp_path / "checkpoint",
        )
    assert json.loads(terrace("promote"))[0]["bronze_rows"] == 1


def test_malformed_month_is_a_usage_error(terrace, template):
    with pytest.raises(SystemExit, match="2"):
        terrace("ingest", "--source", template, "--month", "2024-13")


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "snapshot_counts: Per table" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "snapshot_counts",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
