"""Tests for built-in and custom data quality checks and violation reporting."""

from __future__ import annotations

import math
import pickle
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from terrace.operators import gate
from terrace.operators.declared_checks import run_declared_checks
from terrace.operators.gate import QualityGateError, Violation
from terrace.sources.exports import ExportReader
from terrace.trips import MONTH_COL, build_silver_checks
from tests.builders import FIXED_NOW, make_df, collect_sorted_rows


def violations(spark, values, *checks, data_type="double"):
    try:
        gate.enforce_checks(
            make_df(spark, [(value,) for value in values], f"x {data_type}"), checks
        )
    except QualityGateError as error:
        return [str(violation) for violation in error.violations]
    return []


def test_empty_dataframe_fails_only_not_empty_check(spark):
    checks = (
        gate.not_empty(),
        gate.null_rate("x"),
        gate.value_range("x", 0, 1),
        gate.unique(["x"]),
    )
    assert violations(spark, [], *checks) == ["not_empty: DataFrame has zero rows"]
    assert violations(spark, [1.0], *checks) == []


def test_null_rate_fails_only_above_its_threshold(spark):
    assert violations(spark, [None] + [1.0] * 19, gate.null_rate("x", 0.05)) == []
    assert violations(spark, [None] + [math.nan] * 31, gate.null_rate("x")) == [
        "null_rate(x): 3.13% null (threshold 0.00%, 1/32 rows)"
    ]


@pytest.mark.parametrize(
    ("lo", "hi", "details"),
    [
        (1, 8, ["3 row(s) outside [1, 8]"]),
        (0.01, None, ["1 row(s) outside [0.01, +∞]"]),
        (None, 9, ["1 row(s) outside [-∞, 9]"]),
        (0, None, []),
        (None, None, []),
    ],
)
def test_value_range_is_inclusive_and_nan_exceeds_upper_bound(spark, lo, hi, details):
    actual = violations(
        spark, [0.0, 1.0, 8.0, 8.5, math.nan, None], gate.value_range("x", lo, hi)
    )
    assert actual == [f"value_range(x): {detail}" for detail in details]


def test_no_future_timestamps_uses_given_clock_or_current_time(spark):
    timestamps = [
        FIXED_NOW,
        datetime(2024, 7, 1, 0, 0, 0, 1),
        datetime(2999, 1, 1),
        None,
    ]
    checks = (gate.no_future_timestamps("x", FIXED_NOW), gate.no_future_timestamps("x"))
    assert violations(spark, timestamps, *checks, data_type="timestamp_ntz") == [
        "no_future_timestamps(x): 2 row(s) in the future",
        "no_future_timestamps(x): 1 row(s) in the future",
    ]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York", "UTC"])
@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz"])
def test_no_future_timestamps_ignores_session_timezone(spark, zone, data_type):
    session = spark.newSession()
    now = datetime.now(UTC).replace(tzinfo=None)
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [now + timedelta(hours=hours) for hours in (-2, 2)]
    checks = (gate.no_future_timestamps("x", now), gate.no_future_timestamps("x"))
    actual = violations(session, timestamps, *checks, data_type=data_type)
    assert actual == ["no_future_timestamps(x): 1 row(s) in the future"] * 2


def test_declared_check_results_are_independent_of_batch_size(spark, awkward_dir):
    reader = ExportReader(spark, awkward_dir)
    args = reader.bronze(), reader.declared_checks(), MONTH_COL, FIXED_NOW
    assert collect_sorted_rows(
        run_declared_checks(*args, checks_per_pass=4)
    ) == collect_sorted_rows(run_declared_checks(*args))


def test_all_custom_check_types_are_reported_together(spark):
    checks = (
        gate.row_check("whole", F.col("x") % 1 != 0),
        gate.unique(["x"]),
        gate.Check("at_most_three", F.count("*") - 3),
        lambda df: (
            Violation("has_y", "no such column") if "y" not in df.columns else None
        ),
        lambda df: None,
    )
    assert violations(spark, [1.5, None, None, 2.0], *checks) == [
        "whole: 1 offending row(s)",
        "unique(x): 1 row(s) repeat a key",
        "at_most_three: 1 violation(s)",
        "has_y: no such column",
    ]


def test_errors_are_reported_per_group_including_empty_groups(spark):
    df = make_df(
        spark, [("good", 1.0), ("bad", None), ("bad", -1.0)], "g string, x double"
    )
    checks = [gate.not_empty(), gate.null_rate("x"), gate.value_range("x", lo=0)]
    errors = gate.errors_by_group(
        gate.evaluate_checks(df, checks, by="g", expected=["good", "absent"]).collect(),
        "g",
    )
    assert {
        group: [v.check for v in error.violations] for group, error in errors.items()
    } == {
        "bad": ["null_rate(x)", "value_range(x)"],
        "absent": ["not_empty"],
    }


def test_error_lists_every_violation_and_survives_pickling():
    error = pickle.loads(
        pickle.dumps(
            QualityGateError(
                [Violation("a", "one"), Violation("b", "two")], subject="2024-01"
            )
        )
    )
    assert str(error).splitlines() == [
        "2024-01 failed 2 check(s)",
        "  a: one",
        "  b: two",
    ]


def test_single_pass_evaluation_matches_individual_checks(spark, awkward_dir):
    bronze_df = ExportReader(spark, awkward_dir).bronze()
    checks = build_silver_checks(FIXED_NOW)
    individual_results = {
        row
        for check in checks
        for row in collect_sorted_rows(
            gate.evaluate_checks(bronze_df, [check], by=MONTH_COL)
        )
    }
    assert (
        set(collect_sorted_rows(gate.evaluate_checks(bronze_df, checks, by=MONTH_COL)))
        == individual_results
    )
