"""Detect anomalous trips that pass all validation rules.

Each trip is compared with its peer group on four signals. The baselines use medians and
percentile ranges, so they are robust to the outliers being detected.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import is_finite, lookup
from terrace.models.features import (
    DISTANCE_BANDS,
    LOG_STEPS,
    distance_band,
    quantize_log,
    safe_log,
)
from terrace.operators.bounded import collect_small
from terrace.operators.quantiles import quantiles_from_counts
from terrace.trips import MONTHLY_TRIP_KEY, duration_minutes

ANOMALY_THRESHOLD = 5.0
MAX_SCORE = 100.0

# Rate codes with distinct tariffs: metered, flat airport fare, surcharged and negotiated.
_RATE_CODES = [1, 2, 3, 5]
_MIN_PEERS = 30
# Range between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_SPREAD = 3.29
# Floor for groups with no variance, such as flat fares: a difference of about 10% is one standard deviation.
_MIN_DEVIATION = 0.1


def _add_features(trips: DataFrame) -> DataFrame:
    tariff = F.coalesce(
        F.array_position(F.lit(_RATE_CODES), F.col("rate_code_id")), F.lit(0)
    ).cast("int")
    return trips.withColumns(
        {
            "duration_minutes": duration_minutes(),
            "_band": distance_band(),
            "_tariff": tariff,
        }
    )


def _signals() -> dict[str, tuple[Column, Column]]:
    """Map each signal to its metric (expected to be positive) and its peer group key."""
    tariff_band_key = F.col("_tariff") * DISTANCE_BANDS + F.col("_band")
    return {
        "distance": (F.col("trip_distance"), F.lit(0)),
        "duration": (F.col("duration_minutes"), F.col("_band")),
        "fare": (F.col("fare_amount"), tariff_band_key),
        "total": (F.col("total_amount"), tariff_band_key),
    }


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute the log-scale ``centre`` and ``deviation`` of each signal per peer group.

    Rows with null ``peers`` hold the global baseline, the fallback for groups with too few trips.
    """
    signal_structs = [
        F.struct(
            F.lit(name).alias("signal"),
            peer_key.alias("group"),
            quantize_log(safe_log(metric)).alias("value"),
        )
        for name, (metric, peer_key) in _signals().items()
    ]
    counts = (
        _add_features(trips)
        .select(F.inline(F.array(*signal_structs)))
        .dropna()
        .groupBy("signal", "group", "value")
        .count()
        .withColumn("peers", F.explode(F.array("group", F.lit(None))))
    )
    quantiles = quantiles_from_counts(
        counts, ["signal", "peers"], {"low": 0.05, "median": 0.5, "high": 0.95}
    )
    deviation = F.greatest(
        (F.col("high") - F.col("low")) / (LOG_STEPS * _NORMAL_SPREAD),
        F.lit(_MIN_DEVIATION),
    )
    return quantiles.filter(
        F.col("peers").isNull() | (F.col("count") >= _MIN_PEERS)
    ).select(
        "signal",
        "peers",
        (F.col("median") / LOG_STEPS).alias("centre"),
        deviation.alias("deviation"),
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each trip by its largest absolute z-score (``anomaly_score``) and report that signal (``oddest_signal``).

    Non-positive and non-finite metrics score ``MAX_SCORE``; null metrics score 0.
    The baselines hold at most a few thousand values, so scoring needs no shuffle.
    """
    centres = defaultdict(dict)
    deviations = defaultdict(dict)
    for row in collect_small(baselines):
        centres[row.signal][row.peers], deviations[row.signal][row.peers] = (
            row.centre,
            row.deviation,
        )

    scores = []
    for name, (metric, peer_key) in _signals().items():
        global_centre = centres[name].pop(None, 0.0)
        global_deviation = deviations[name].pop(None, 1.0)
        abs_residual = F.abs(
            F.log(metric) - lookup(centres[name], peer_key, global_centre)
        )
        score = (
            F.when(metric.isNull(), 0.0)
            .when((metric <= 0) | ~is_finite(metric), MAX_SCORE)
            .otherwise(
                F.least(
                    abs_residual / lookup(deviations[name], peer_key, global_deviation),
                    F.lit(MAX_SCORE),
                )
            )
        )
        scores.append(
            F.struct(score.alias("anomaly_score"), F.lit(name).alias("oddest_signal"))
        )

    metric_columns = (
        "trip_distance",
        "duration_minutes",
        "fare_amount",
        "total_amount",
    )
    scored = _add_features(trips).withColumn("_oddest", F.greatest(*scores))
    return scored.select(*MONTHLY_TRIP_KEY, *metric_columns, "_oddest.*").withColumn(
        "flagged", F.col("anomaly_score") > threshold
    )
