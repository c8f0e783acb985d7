"""Tests for the month, duration, money and number parsing functions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.functions import clock, money, months, parsing
from terrace.functions.values import lookup, row_hash
from tests.builders import make_df

VALID_MONTHS = ["2024-01", "0001-12", "9999-10"]
INVALID_MONTHS = [
    "2024-00",
    "2024-13",
    "2024-1",
    "202401",
    " 2024-01",
    "2024-01\n",
    "２０２４-01",
    "May",
    "",
    None,
]


def evaluate_expression(spark, values, data_type, build_expr):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("x"))).collect()]


def minutes_between(spark, start, end):
    df = spark.range(1).select(start.alias("from"), end.alias("to"))
    return df.selectExpr(clock.elapsed_minutes_sql("from", "to")).first()[0]


def test_month_validation_matches_between_python_and_spark(spark):
    labels = VALID_MONTHS + INVALID_MONTHS
    expected = [label in VALID_MONTHS for label in labels]
    assert [months.is_month(label) for label in labels] == expected
    assert evaluate_expression(spark, labels, "string", months.well_formed) == expected


@pytest.mark.parametrize("label", INVALID_MONTHS)
def test_malformed_month_is_rejected(label):
    with pytest.raises(months.MalformedMonthError):
        months.require_month(label)


def test_month_labels_round_trip_through_month_numbers(spark):
    labels = evaluate_expression(
        spark,
        VALID_MONTHS + INVALID_MONTHS,
        "string",
        lambda x: months.month_label(months.month_number(x)),
    )
    assert labels == VALID_MONTHS + [None] * len(INVALID_MONTHS)


def test_month_range_crosses_years():
    assert months.month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert months.month_range("2024-02", "2024-01") == []


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-01 10:00:00.9", "2024-01-01 10:00:03.1", 0.1),
        ("2024-01-01 10:00:00", "2024-01-01 10:00:02.999", 0.0),
        ("2024-01-01 10:00:03", "2024-01-01 10:00:00", -0.1),
        ("2024-01-01 10:00:00", "2024-01-02 10:00:09", 1440.2),
        ("2023-03-12 01:30:00", "2023-03-12 02:30:00", 60.0),
        ("2023-11-05 00:30:00", "2023-11-05 03:30:00", 180.0),
        ("1969-12-31 23:59:58.5", "1970-01-01 00:00:01", 0.1),
    ],
)
def test_elapsed_minutes_with_ntz_timestamps(spark, start, end, minutes):
    timestamps = (
        clock.timestamp_ntz_literal(datetime.fromisoformat(text))
        for text in (start, end)
    )
    assert minutes_between(spark, *timestamps) == minutes


def test_elapsed_minutes_with_timezone_aware_timestamps(spark):
    timestamps = (
        F.to_timestamp(F.lit(text))
        for text in ("2024-01-01 08:00:00", "2024-01-01 08:21:00")
    )
    assert minutes_between(spark, *timestamps) == 21.0


def test_floor_to_hour_and_epoch_micros_ignore_session_timezone(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
    ]
    hours = evaluate_expression(spark, timestamps, "timestamp_ntz", clock.floor_to_hour)
    micros = evaluate_expression(
        spark, timestamps, "timestamp_ntz", lambda _: clock.epoch_micros("x")
    )
    assert hours == [datetime(2023, 3, 12, 2), datetime(1969, 12, 31, 23)]
    assert micros == [1_678_588_200_000_007, -1_500_000]


AMOUNT_STRATEGY = st.one_of(
    st.decimals(-1000, 1000, places=2),
    st.decimals(-1, 1, places=7),
    st.decimals(-1, 1, places=14),
    st.decimals(-(10**11), 10**11, places=3),
    st.decimals(-(10**14), 10**14, places=0),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(AMOUNT_STRATEGY, min_size=1, max_size=6), min_size=20, max_size=40
    )
)
def test_sums_and_means_match_decimal_arithmetic(spark, groups):
    df = make_df(
        spark,
        [(n, float(amount)) for n, group in enumerate(groups) for amount in group],
        "n int, x double",
    )
    total = money.exact_total("x")
    result_df = df.groupBy("n").agg(
        money.rounded_total(total), money.rounded_mean(total, F.count("*"))
    )
    for n, *aggregates in result_df.collect():
        exact_values = (sum(groups[n]), sum(groups[n]) / len(groups[n]))
        assert aggregates == [
            float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
            for value in exact_values
        ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.001, None], 0.01),
        ([1e13, -9999999999999.99], 0.01),
        ([1.0049999999999], 1.0),
        ([-0.005, 1e-18], 0.0),
        ([9.9e12] * 10_000, 9.9e16),
        ([9e19, 0.015, 9e19, -9e19, -9e19], 0.02),
        ([None], None),
        ([1.0, math.nan], math.nan),
        ([1.0, math.inf], math.inf),
        ([math.inf, -math.inf], math.nan),
        ([1e300, 0.25, -1e300], 0.25),
    ],
)
def test_money_sum_handles_edge_cases(spark, amounts, expected):
    assert repr(
        evaluate_expression(spark, amounts, "double", lambda _: money.money_sum("x"))
    ) == repr([expected])


def test_totals_are_rounded_only_after_merging(spark):
    grouped = make_df(spark, [(n, 0.004) for n in range(4)], "n int, x double").groupBy(
        "n"
    )
    subtotals_df = grouped.agg(money.exact_total("x").alias("total"))
    assert (
        subtotals_df.agg(
            money.rounded_total(money.merge_totals(F.col("total")))
        ).first()[0]
        == 0.02
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_numbers_are_parsed_strictly_in_either_ansi_mode(spark, ansi):
    # Synthetic inputs, most of them deliberately malformed.
    invalid_inputs = [
        "",
        ".",
        "+",
        "1f",
        "0x1p3",
        "1,5",
        "１",
        "1 2",
        "\N{NO-BREAK SPACE}1",
        "1" * 50_000 + "x",
        None,
    ]
    cases = {
        " 2.9": (2, 2.9),
        "\t+007\n": (7, 7.0),
        "-.75": (0, -0.75),
        "7.": (7, 7.0),
        "-2147483648.9": (-(2**31), -2147483648.9),
        "2147483648": (None, 2.0**31),
        "1.25E1": (None, 12.5),
        "nAn": (None, math.nan),
        "-INF": (None, -math.inf),
        **dict.fromkeys(invalid_inputs, (None, None)),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    integers = evaluate_expression(session, cases, "string", parsing.parse_integer)
    doubles = evaluate_expression(session, cases, "string", parsing.parse_double)
    assert repr(list(zip(integers, doubles))) == repr(list(cases.values()))


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, [(1, None), (None, 1), (1, None)], "a int, b int")
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2


def test_lookup_falls_back_for_unknown_keys(spark):
    actual = evaluate_expression(
        spark,
        [2, 1, 9, -1, None],
        "int",
        lambda key: lookup({0: 0.5, 2: 2.5}, key, 7.0),
    )
    assert actual == [2.5, 7.0, 7.0, 7.0, 7.0]
