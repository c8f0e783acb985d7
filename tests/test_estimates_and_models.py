"""Tests for queries with no SQL equivalent, using brute force, error bounds and holdout accuracy."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.models import anomalies, demand, tariff, travel_times
from terrace.plans.duration_summaries import (
    SUMMARY_BINS,
    SUMMARY_TABLE,
    quarterly_durations,
    store_duration_summaries,
)
from terrace.queries import (
    expectations,
    expectations_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
)
from terrace.sources import schemas
from terrace.sources.exports import ExportReader
from terrace.trips import MONTH_COL, ZONE_COL
from tests import brute_force
from tests.builders import NOON, make_df, collect_sorted_rows, trip
from tests.comparing import create_duckdb_session


@pytest.fixture
def sql(duckdb_session):
    return lambda query: duckdb_session.sql(query).fetchall()


def make_trip_with_metrics(miles, minutes, fare, **overrides):
    return trip(
        trip_distance=miles,
        dropoff_ts=NOON + timedelta(minutes=minutes),
        fare_amount=fare,
        **overrides,
    )


def test_approx_distinct_trips_is_within_five_percent(spark, data_dir, sql):
    exact_counts = {
        month: (row_count, distinct_count)
        for month, row_count, distinct_count in sql(quality_sql.EXACT_DISTINCT_TRIPS)
    }
    estimates = quality.approx_distinct_trips(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for month, row_count, estimate, duplicate_rate in estimates:
        expected_row_count, distinct_count = exact_counts[month]
        assert estimate <= row_count == expected_row_count
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)
        assert duplicate_rate == (1 - estimate / row_count if row_count else 0)


def test_approx_range_bounds_meet_rank_tolerance_with_exact_outlier_counts(
    spark, data_dir, sql
):
    bounds = quality.approx_range_bounds(spark, data_dir).collect()
    assert len(bounds) == 4
    for name, n, lo, hi, below_count, above_count in bounds:
        silver_values = [
            x
            for (x,) in sql(
                f"SELECT {name} FROM trips_silver WHERE isfinite({name}) ORDER BY 1"
            )
        ]
        bronze_values = [
            x
            for (x,) in sql(f"SELECT {name} FROM trips_bronze WHERE {name} IS NOT NULL")
        ]
        tolerance = math.ceil(n / 10_000)
        assert n == len(silver_values)
        for bound, rank in (
            (lo, math.ceil(n * 5 / 1000)),
            (hi, math.ceil(n * 995 / 1000)),
        ):
            assert bound in (
                silver_values[max(rank - 1 - tolerance, 0) : rank + tolerance] or [None]
            )
        assert (below_count, above_count) == (
            sum(x < lo for x in bronze_values),
            sum(not x <= hi for x in bronze_values),
        )


def test_quarterly_percentiles_are_within_one_percent_rank_error(spark, data_dir, sql):
    bounds = {row[:3]: row[3:] for row in sql(marts_sql.QUARTERLY_DURATION_BOUNDS)}
    quarterly_rows = marts.duration_summary_rollup(spark, data_dir).collect()
    assert len(quarterly_rows) == len(bounds)
    for row in quarterly_rows:
        lower_bounds, upper_bounds = bounds[row[:3]][::2], bounds[row[:3]][1::2]
        assert all(
            lo <= value <= hi
            for lo, value, hi in zip(lower_bounds, row[3:], upper_bounds)
        )
        assert row.p50_minutes <= row.p75_minutes <= row.p95_minutes


def test_duration_summaries_stay_bounded_and_accurate_at_scale(spark, warehouse):
    trips_df = spark.range(1_000_000).select(
        F.lit(1).alias(ZONE_COL),
        F.when(F.col("id") < 300_000, "2024-01").otherwise("2024-02").alias(MONTH_COL),
        F.timestamp_seconds(F.lit(60)).alias("pickup_ts"),
        F.timestamp_seconds((F.col("id") + 2) * 60).alias("dropoff_ts"),
    )
    store_duration_summaries(warehouse, silver=trips_df)
    assert (
        warehouse.table(SUMMARY_TABLE).read().agg(F.max(F.size("minutes"))).first()[0]
        <= SUMMARY_BINS
    )
    assert quarterly_durations(warehouse).first()[3:] == pytest.approx(
        (500_000, 750_000, 950_000), abs=4_000
    )


def test_clipped_range_bounds_match_brute_force(spark, data_dir, sql):
    zone_amounts = sql(
        f"SELECT {ZONE_COL}, list(total_amount) FROM trips_silver WHERE isfinite(total_amount) GROUP BY 1"
    )
    expected = {
        zone: brute_force.compute_clipped_stats(values) for zone, values in zone_amounts
    }
    bounds = {
        row[0]: row[1:]
        for row in quality.clipped_range_bounds(spark, data_dir).collect()
    }
    assert bounds == {
        zone: pytest.approx((*row, row[3] + 3 * row[4]), rel=1e-13)
        for zone, row in expected.items()
    }


def test_travel_times_match_brute_force(spark, data_dir, sql):
    edge_costs = {
        (origin, destination): cost_tenths
        for origin, destination, cost_tenths in sql(expectations_sql.ROUTE_LEGS)
    }
    expected = [
        (
            *pair,
            cost_tenths / 10,
            hops,
            edge_costs[pair] / 10 if pair in edge_costs else None,
        )
        for pair, (cost_tenths, hops) in brute_force.cheapest_chains(edge_costs).items()
    ]
    assert collect_sorted_rows(
        expectations.zone_travel_times(spark, data_dir)
    ) == sorted(expected)


def test_fare_model_matches_numpy_least_squares(spark, data_dir, sql):
    monthly_trips = sql(
        f"""SELECT {MONTH_COL}, list([1, trip_distance, minutes, fare_amount])
        FROM ({expectations_sql.PLAUSIBLE_METERED_TRIPS}) GROUP BY 1"""
    )
    expected = {}
    for month, rows in monthly_trips:
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = np.sqrt(np.mean((features @ coefficients - fares) ** 2))
        expected[month] = pytest.approx((len(rows), *coefficients, rmse), abs=1e-7)
        if np.linalg.matrix_rank(features) < 3:
            expected[month] = (len(rows), None, None, None, None)
    assert {
        row[0]: row[1:] for row in expectations.fare_model(spark, data_dir).collect()
    } == expected


def test_tariff_fit_is_exact_for_linear_fares_and_null_when_rank_deficient(spark):
    trips = [
        make_trip_with_metrics(d, t, 3 + 2.5 * d + 0.5 * t, month="exact")
        for d, t in ((1.1, 7), (2.3, 5), (9.7, 31), (4.0, 12))
    ]
    trips += [
        make_trip_with_metrics(0.3 * n, 2 * n, 5.0 + n * n, month="in step")
        for n in range(1, 6)
    ]
    trips += [
        make_trip_with_metrics(1.1, n, 5.0 + n, month="one distance")
        for n in range(1, 6)
    ]
    fits = {
        row[0]: row[2:]
        for row in tariff.monthly_tariffs(
            make_df(spark, trips, schemas.SILVER)
        ).collect()
    }
    assert fits == {
        "exact": pytest.approx((3, 2.5, 0.5, 0)),
        "in step": (None,) * 4,
        "one distance": (None,) * 4,
    }


def test_duration_model_beats_median_baseline_on_holdout_month(spark, sample_dir):
    scored_pdf = (
        expectations.trip_duration_model(spark, sample_dir).toArrow().to_pandas()
    )
    [(training_median,)] = (
        create_duckdb_session(sample_dir)
        .sql(expectations_sql.MEDIAN_TRAINING_MINUTES)
        .fetchall()
    )
    median_abs_error = (
        (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().median()
    )
    assert (
        median_abs_error
        <= 0.4 * (scored_pdf.actual_minutes - training_median).abs().median()
    )


@pytest.mark.parametrize(
    "training",
    [
        [],
        [
            make_trip_with_metrics(2.0, 10, 9.0),
            make_trip_with_metrics(math.nan, 5, 9.0),
            make_trip_with_metrics(1.0, -5, 9.0),
        ],
    ],
)
def test_predicted_duration_is_positive_and_finite_given_only_pickup_time_and_distance(
    spark, training
):
    model = travel_times.train_duration_model(make_df(spark, training, schemas.SILVER))
    distances = (2.0, None, math.nan, math.inf, 0.0, -1.0, 1e300, 1e-300)
    rows = [(pickup_ts, miles) for pickup_ts in (NOON, None) for miles in distances]
    trips_df = make_df(spark, rows, "pickup_ts timestamp_ntz, trip_distance double")
    assert all(
        0 < minutes < math.inf
        for (minutes,) in trips_df.select(
            travel_times.predicted_minutes(model)
        ).collect()
    )


def test_forecast_covers_every_known_zone_and_day(spark, data_dir, sql):
    forecast = collect_sorted_rows(expectations.zone_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == sorted(
        row[:3] for row in sql(expectations_sql.ACTUAL_DEMAND)
    )
    assert all(0 <= row[3] < math.inf for row in forecast)


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, sample_dir):
    silver_df = ExportReader(spark, sample_dir).silver()
    start_date = date(2023, 9, 17)
    forecast = np.array(
        [
            row[3]
            for row in collect_sorted_rows(
                demand.forecast_demand(silver_df, start_date)
            )
        ]
    )
    demand_rows = sorted(
        create_duckdb_session(sample_dir).sql(expectations_sql.ACTUAL_DEMAND).fetchall()
    )
    actual, last_week = np.array([row[2:] for row in demand_rows]).T
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(
        last_week - actual
    )

    history_only_forecast_df = demand.forecast_demand(
        silver_df.where(F.col("pickup_ts").cast("date") < start_date), start_date
    )
    assert [
        row[3] for row in collect_sorted_rows(history_only_forecast_df)
    ] == pytest.approx(forecast)


def test_forecast_is_robust_to_single_day_spike(spark):
    baseline_trips = [
        trip(24 * day, pickup_location_id=zone)
        for day in range(21)
        for zone in (1, 1, 2)
    ]
    spike_trips = [trip(24 * 20, pickup_location_id=2)] * 100
    forecast_df = demand.forecast_demand(
        make_df(spark, baseline_trips + spike_trips, schemas.SILVER),
        NOON.date() + timedelta(21),
    )
    assert [
        trip_count for *_, trip_count in collect_sorted_rows(forecast_df)
    ] == pytest.approx([2] * 14 + [1] * 14)


def test_demand_clusters_converge_and_are_no_worse_than_peak_period_baseline(
    spark, data_dir, sql
):
    zone_hours = sql(f"""SELECT {ZONE_COL}, list(hour(pickup_ts)) FROM trips_silver
        WHERE {ZONE_COL} NOT NULL GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""")
    result = collect_sorted_rows(expectations.zone_demand_clusters(spark, data_dir))
    assert [row[:2] for row in result] == [
        (zone, len(hours)) for zone, hours in zone_hours
    ]
    if not zone_hours:
        return
    counts = np.array([np.bincount(hours, minlength=24) for _, hours in zone_hours])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    zone_ids, _, labels, reported_distances = np.array(result).T

    def compute_squared_distances(assignments):
        return np.array(
            [
                ((profiles - profiles[assignments == label].mean(axis=0)) ** 2).sum(
                    axis=1
                )
                for label in assignments
            ]
        )

    distances = compute_squared_distances(labels)
    assert len(set(labels)) == 4 and all(
        label == zone_ids[labels == label].min() for label in labels
    )
    assert reported_distances == pytest.approx(
        distances.diagonal()
    ) and reported_distances == pytest.approx(distances.min(axis=0))
    assert (
        reported_distances.sum()
        <= compute_squared_distances(
            counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
        ).trace()
        + 1e-12
    )


def test_anomaly_scores_flag_implausible_trips_with_few_false_positives(
    spark, sample_dir
):
    scored_pdf = (
        expectations.trip_anomaly_scores(spark, sample_dir).toArrow().to_pandas()
    )
    is_implausible = (
        (scored_pdf.duration_minutes > 600)
        | (scored_pdf.fare_amount > 400)
        | (scored_pdf.trip_distance > 400)
    )
    assert len(scored_pdf) == ExportReader(spark, sample_dir).silver().count()
    assert is_implausible.any() and scored_pdf.flagged[is_implausible].all()
    assert scored_pdf.flagged[~is_implausible].mean() < 0.005


def test_anomaly_scoring_identifies_most_anomalous_signal(spark, sample_dir):
    trips_by_case = {
        "usual": make_trip_with_metrics(3.0, 12, 15.0, total_amount=21.0),
        "no fare": make_trip_with_metrics(
            3.0, 12, None, total_amount=21.0, rate_code_id=None
        ),
        "duration": make_trip_with_metrics(3.0, 900, 15.0, total_amount=21.0),
        "fare": make_trip_with_metrics(3.0, 12, 0.5, total_amount=21.0),
        "total": make_trip_with_metrics(3.0, 12, 15.0, total_amount=math.nan),
        "distance": make_trip_with_metrics(3000.0, 12, 15.0, total_amount=21.0),
    }
    trips_df = make_df(
        spark,
        [{**row, MONTH_COL: name} for name, row in trips_by_case.items()],
        schemas.SILVER,
    )
    scored_df = anomalies.score_trips(
        trips_df, anomalies.fit_baselines(ExportReader(spark, sample_dir).silver())
    )
    flagged = collect_sorted_rows(
        scored_df.where("flagged"), MONTH_COL, "oddest_signal"
    )
    assert flagged == [
        (name, name) for name in ("distance", "duration", "fare", "total")
    ]


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scores = (
        expectations.trip_anomaly_scores(spark, data_dir)
        .toArrow()["anomaly_score"]
        .to_pylist()
    )
    assert all(0 <= score <= anomalies.MAX_SCORE for score in scores)
