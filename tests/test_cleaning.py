"""Tests for column name normalization, type casting, validation rules and deduplication."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from terrace.operators.conform import (
    cast_columns,
    conform_columns,
    conformed_name,
    name_collisions,
)
from terrace.operators.dedup import deduplicate_by_key
from terrace.operators.rules import filter_rejected_rows, filter_valid_rows
from terrace.plans.silver import to_silver
from terrace.sources import schemas
from terrace.trips import (
    SOURCE_ALIASES,
    build_trip_rules,
    rename_source_columns,
    filter_valid_trips,
)
from tests.builders import (
    NOON,
    RUN,
    collect_sorted_column,
    delivered,
    make_df,
    collect_sorted_rows,
    trip,
    write_parquet_file,
)


@pytest.mark.parametrize(
    ("name", "conformed"),
    [
        ("PULocationID", "pickup_location_id"),
        ("RatecodeID", "rate_code_id"),
        ("RateCodeID", "rate_code_i_d"),
        ("vendorid", "vendorid"),
        ("Tolls_Amount", "tolls__amount"),
        ("storeAndFwdFlag", "store_and_fwd_flag"),
    ],
)
def test_aliases_are_case_sensitive_and_other_names_are_snake_cased(name, conformed):
    assert conformed_name(name, SOURCE_ALIASES) == conformed
    assert conformed_name(conformed, SOURCE_ALIASES) == conformed


def test_renaming_columns_preserves_values_and_is_idempotent(spark):
    raw_df = make_df(spark, [delivered(trip())], schemas.FEED)
    renamed_df = rename_source_columns(raw_df)
    assert collect_sorted_rows(renamed_df) == collect_sorted_rows(raw_df)
    assert rename_source_columns(renamed_df).schema == renamed_df.schema


def test_colliding_columns_are_coalesced_in_column_order(spark):
    raw_df = make_df(
        spark,
        [(1.0, 2.0, 3, None), (None, 2.0, None, "x")],
        "a double, b double, c int, d string",
    )
    raw_df = raw_df.toDF("Airport_fee", "airport_fee", "MeterNote", "meter_note")
    assert name_collisions(raw_df.columns, {})["airport_fee"] == [
        "Airport_fee",
        "airport_fee",
    ]
    assert collect_sorted_rows(
        conform_columns(raw_df, {}), "airport_fee", "meter_note"
    ) == [(1.0, "3"), (2.0, "x")]


def test_out_of_range_and_non_finite_numbers_cast_to_null(spark):
    numbers_df = make_df(
        spark, [(x,) for x in (1.9, -1.9, 3e9, math.nan, math.inf)], "x double"
    )
    assert collect_sorted_column(cast_columns(numbers_df, {"x": "int"}), "x") == [
        None,
        None,
        None,
        -1,
        1,
    ]
    with pytest.raises(ValueError, match="absent"):
        cast_columns(numbers_df, {"y": "int"})


def test_every_row_is_either_valid_or_rejected_with_reasons(spark):
    cases = [
        ({"passenger_count": 8.9, "total_amount": math.nan}, ""),
        ({"vendor_id": None, "pickup_location_id": None, "fare_amount": None}, ""),
        ({"pickup_ts": None}, "pickup_present,pickup_before_dropoff"),
        ({"dropoff_ts": NOON}, "pickup_before_dropoff"),
        ({"passenger_count": 0.9}, "passengers_min"),
        ({"passenger_count": math.nan}, "passengers_min,passengers_max"),
        (
            {"trip_distance": 0.0, "total_amount": None},
            "distance_positive,total_positive",
        ),
    ]
    bronze_df = make_df(
        spark, [trip(**overrides) for overrides, _ in cases], schemas.BRONZE
    )
    assert filter_valid_rows(bronze_df, build_trip_rules(bronze_df)).count() == 2
    assert collect_sorted_column(
        filter_rejected_rows(bronze_df, build_trip_rules(bronze_df)), "reasons"
    ) == sorted(reasons for _, reasons in cases if reasons)


def test_nan_total_is_valid_in_parquet_file_with_negative_totals(spark, tmp_path):
    write_parquet_file(
        tmp_path / "refunds.parquet",
        [trip(total_amount=-5.0), trip(total_amount=math.nan)],
        schemas.BRONZE,
    )
    assert filter_valid_trips(spark.read.parquet(str(tmp_path))).count() == 1


def test_deduplication_keeps_same_complete_row_regardless_of_input_order(spark):
    rows = [
        (None, 1.0, "a"),
        (None, math.nan, "b"),
        (None, None, "z"),
        (1, 2.0, "c"),
        (1, 2.0, "d"),
        (2, None, None),
    ]
    for seed in range(3):
        shuffled_df = make_df(
            spark,
            random.Random(seed).sample(rows, len(rows)),
            "k int, rank double, tag string",
        )
        deduplicated_df = deduplicate_by_key(
            shuffled_df, ["k"], ["rank"], count_as="copies"
        )
        assert collect_sorted_rows(deduplicated_df, "k", "tag", "copies") == [
            (None, "b", 3),
            (1, "d", 2),
            (2, None, 1),
        ]
    assert deduplicate_by_key(deduplicated_df, ["k"], ["rank"]).count() == 3


def test_partial_key_is_rejected_unless_allowed(spark):
    df = make_df(spark, [(1,), (1,), (2,)], "k int")
    with pytest.raises(ValueError, match="key"):
        deduplicate_by_key(df, ["k", "absent"])
    with pytest.raises(ValueError, match="key"):
        deduplicate_by_key(df, ["absent"], allow_partial_key=True)
    assert collect_sorted_column(
        deduplicate_by_key(df, ["k", "absent"], allow_partial_key=True), "k"
    ) == [1, 2]


def test_silver_keeps_latest_valid_record_per_month(spark):
    duplicate_trips = [
        trip(total_amount=99.0),
        trip(total_amount=13.0, _ingested_at=datetime(2024, 2, 5), _run_id="revision"),
        trip(total_amount=-13.0, _ingested_at=datetime(2024, 2, 9), _run_id="refund"),
        trip(month="2024-02"),
    ]
    silver_df = to_silver(make_df(spark, duplicate_trips, schemas.BRONZE), RUN)
    assert silver_df.dtypes == make_df(spark, [], schemas.SILVER).dtypes
    assert collect_sorted_rows(
        silver_df,
        "_partition_month",
        "total_amount",
        "_run_id",
        "_silver_run_id",
        "_silver_at",
    ) == [
        ("2024-01", 13.0, "revision", RUN.run_id, RUN.clock),
        ("2024-02", 12.0, "load", RUN.run_id, RUN.clock),
    ]
