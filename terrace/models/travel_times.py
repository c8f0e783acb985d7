"""Predict trip durations from distance and time of day, and compute travel times between zones."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.values import lookup
from terrace.models.features import LOG_STEPS, distance_band, quantize_log, safe_log
from terrace.operators.bounded import collect_small
from terrace.operators.paths import MAX_BROADCAST_EDGES, find_shortest_paths
from terrace.operators.quantiles import exact_quantiles, quantiles_from_counts
from terrace.sources.scratch import materialize
from terrace.trips import ROUTE_KEY, duration_minutes, duration_tenths

# Predictions are clamped to between six seconds and one day.
SHORTEST_MINUTES, LONGEST_MINUTES = 0.1, 1440.0

# Pseudocount that shrinks each hour's effect toward zero, as if this many average trips were added.
_PRIOR_TRIPS = 10


def _hour_of_week() -> Column:
    """Return the pickup hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return F.hour("pickup_ts") + F.when(F.weekday("pickup_ts") >= 5, 24).otherwise(0)


def _median_paces(trips: DataFrame) -> DataFrame:
    """Compute the ``trips`` count, median log ``pace`` and mean log ``miles`` per distance ``band`` and ``hour``."""
    log_miles = safe_log(F.col("trip_distance"))
    log_pace = quantize_log(safe_log(duration_minutes()) - log_miles)
    counts = (
        trips.groupBy(
            distance_band().alias("band"),
            _hour_of_week().alias("hour"),
            log_pace.alias("value"),
        )
        .agg(F.count("*").alias("count"), F.sum(log_miles).alias("miles"))
        .filter(F.col("value").isNotNull())
    )
    band_hour_stats = quantiles_from_counts(
        counts, ["band", "hour"], {"median": 0.5}, F.sum("miles").alias("miles")
    )
    return band_hour_stats.select(
        "band",
        "hour",
        F.col("count").alias("trips"),
        (F.col("median") / LOG_STEPS).alias("pace"),
        (F.col("miles") / F.col("count")).alias("miles"),
    )


def train_duration_model(trips: DataFrame) -> DataFrame:
    """Fit ``minutes = miles * pace(distance band) * congestion(hour)`` in one pass over the trips.

    Both factors are weighted averages based on the median pace of each band and hour, so they are robust
    to extreme durations and distances. The model is a table of fewer than 200 log-scale effects, with the
    columns ``term``, ``level`` and ``effect``.
    """
    band_window = Window.partitionBy("band")
    band_pace = F.sum(F.col("trips") * F.col("pace")).over(band_window) / F.sum(
        "trips"
    ).over(band_window)
    band_hour_stats = materialize(
        _median_paces(trips).withColumn("excess", F.col("pace") - band_pace)
    )

    def fit_term(
        name: str, level: Column, value_column: str, prior_trips: int = 0
    ) -> DataFrame:
        weighted_mean = F.sum(F.col("trips") * F.col(value_column)) / (
            F.sum("trips") + prior_trips
        )
        return band_hour_stats.groupBy(
            F.lit(name).alias("term"), level.alias("level")
        ).agg(weighted_mean.alias("effect"))

    return (
        fit_term("pace", F.col("band"), "pace")
        .union(fit_term("congestion", F.col("hour"), "excess", _PRIOR_TRIPS))
        .union(fit_term("usual_pace", F.lit(0), "pace"))
        .union(fit_term("usual_miles", F.lit(0), "miles"))
    )


def predicted_minutes(model: DataFrame) -> Column:
    """Build an expression that predicts duration with a trained model, using only trip distance and pickup time.

    A missing distance, or a band or hour not seen in training, falls back to the global baseline.
    """
    effects: dict[str, dict[int, float]] = defaultdict(dict)
    for term, level, effect in collect_small(model.select("term", "level", "effect")):
        effects[term][level] = effect
    minutes = F.exp(
        F.coalesce(
            safe_log(F.col("trip_distance")), F.lit(effects["usual_miles"].get(0, 0.0))
        )
        + lookup(effects["pace"], distance_band(), effects["usual_pace"].get(0, 0.0))
        + lookup(effects["congestion"], _hour_of_week(), 0.0)
    )
    return F.least(F.greatest(minutes, F.lit(SHORTEST_MINUTES)), F.lit(LONGEST_MINUTES))


def travel_time_matrix(
    trips: DataFrame, min_trips: int = 3, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, using median route durations as edge weights.

    A route needs at least ``min_trips`` trips to become an edge. Durations are summed as integer tenths of
    a minute so that ties are detected exactly, and the path with the fewest ``legs`` is returned.
    """
    origin, destination = ROUTE_KEY
    interzone_trips = trips.filter(F.col(origin) != F.col(destination)).withColumn(
        "tenths", duration_tenths()
    )
    medians = exact_quantiles(
        interzone_trips.filter(F.col("tenths") > 0),
        ROUTE_KEY,
        F.col("tenths"),
        {"cost": 0.5},
    )
    edges = medians.filter(F.col("count") >= min_trips).withColumnsRenamed(
        {origin: "origin", destination: "destination"}
    )
    return find_shortest_paths(edges, max_broadcast_edges).select(
        F.col("origin").alias(origin),
        F.col("destination").alias(destination),
        (F.col("cost") / 10).alias("best_minutes"),
        F.col("hops").cast("int").alias("legs"),
        (F.col("direct_cost") / 10).alias("direct_minutes"),
    )
