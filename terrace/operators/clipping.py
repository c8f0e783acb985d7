"""Sigma clipping: iteratively remove outliers from each group until none remain.

Rows are first counted by group and value. Low-cardinality groups are clipped to convergence in a
single task. High-cardinality groups are clipped one distributed iteration at a time, until they
converge or fit in a task. Outlier detection uses exact decimal arithmetic, which exceeds Spark's
38-digit decimal precision and therefore runs in Python, on the distinct values only.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import MAX_PREC, Decimal, localcontext
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.operators.bounded import broadcast_if_small
from terrace.operators.joins import join_null_safe
from terrace.operators.shipping import register_pickle_by_value
from terrace.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_VALUES_PER_TASK = 200_000

# Well above double precision, so a computed bound is off by at most one ULP.
_SQRT_PRECISION = 40

_PARTIAL_AGGREGATE_SCHEMA = (
    "count bigint, total string, squares string, least double, greatest double"
)
_STATE_SCHEMA = (
    "seen_rows bigint, kept_rows bigint, steps int, mean double, deviation double, "
    "low double, high double, settled boolean"
)


class _Moments(NamedTuple):
    """The count, exact sum and exact sum of squares of a group's values."""

    count: int = 0
    total: Decimal = Decimal(0)
    squares: Decimal = Decimal(0)

    def plus(self, others: Iterable[tuple[int, Decimal, Decimal]]) -> _Moments:
        with localcontext(prec=MAX_PREC):
            return _Moments(*map(sum, zip(self, *others)))

    def with_values(self, value_counts: Iterable[tuple[float, int]]) -> _Moments:
        decimals = ((Decimal(repr(value)), count) for value, count in value_counts)
        return self.plus(
            (count, count * value, count * value * value) for value, count in decimals
        )

    def describe(self, num_sigmas: int) -> dict:
        """Return the count, mean, standard deviation and inclusive clipping bounds at ``num_sigmas``."""
        with localcontext(prec=MAX_PREC):
            scaled_variance = self.count * self.squares - self.total**2
            scaled_bounds_product = self.total**2 - num_sigmas**2 * scaled_variance
        with localcontext(prec=_SQRT_PRECISION):
            mean = self.total / self.count
            stddev = scaled_variance.sqrt() / self.count
            # Derive the bound nearer zero from the other one to avoid catastrophic cancellation.
            far_bound = mean + (num_sigmas * stddev).copy_sign(mean)
            near_bound = (
                scaled_bounds_product / self.count**2 / far_bound
                if far_bound
                else far_bound
            )
        bounds = sorted([float(near_bound), float(far_bound)])

        def round_inward(bound: float, direction: float) -> float:
            with localcontext(prec=MAX_PREC):
                is_outside = (
                    self.count * Decimal(repr(bound)) - self.total
                ) ** 2 > num_sigmas**2 * scaled_variance
            return math.nextafter(bound, direction) if is_outside else bound

        low = round_inward(bounds[0], math.inf)
        high = round_inward(bounds[1], -math.inf)
        return {
            "kept_rows": self.count,
            "mean": float(mean),
            "deviation": float(stddev),
            "low": low,
            "high": high,
        }


def _build_group_schemas(
    counts: DataFrame, columns_ddl: str
) -> tuple[StructType, pa.Schema]:
    schema = StructType([counts.schema["group"], *StructType.fromDDL(columns_ddl)])
    return schema, to_arrow_schema(schema)


def _clip_in_tasks(counts: DataFrame, num_sigmas: int) -> DataFrame:
    schema, arrow_schema = _build_group_schemas(counts, _STATE_SCHEMA)

    def clip_group(group: pa.Table) -> pa.Table:
        value_counts = sorted(
            zip(group["value"].to_pylist(), group["count"].to_pylist())
        )
        initial_moments = moments = _Moments().with_values(value_counts)
        steps = 0
        while True:
            state = moments.describe(num_sigmas)
            start, stop = bisect_left(value_counts, (state["low"],)), bisect_right(
                value_counts, (state["high"], math.inf)
            )
            if stop - start == len(value_counts):
                state.update(
                    group=group["group"][0].as_py(),
                    seen_rows=initial_moments.count,
                    steps=steps,
                    settled=True,
                )
                return pa.Table.from_pylist([state], arrow_schema)
            moments = moments.with_values(
                (value, -count)
                for value, count in value_counts[:start] + value_counts[stop:]
            )
            value_counts, steps = value_counts[start:stop], steps + 1

    # This stage is CPU-heavy for its size, so repartition explicitly to stop AQE coalescing it into one task.
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    return (
        counts.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(clip_group, schema)
    )


def _run_distributed_step(counts: DataFrame, num_sigmas: int) -> DataFrame:
    partial_schema, partial_arrow_schema = _build_group_schemas(
        counts, _PARTIAL_AGGREGATE_SCHEMA
    )
    schema, arrow_schema = _build_group_schemas(counts, _STATE_SCHEMA)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, partials = defaultdict(list), []
            for group, *value_counts in zip(*batch.to_pydict().values()):
                groups[group].append(value_counts)
            for group, value_counts in groups.items():
                count, total, squares = _Moments().with_values(value_counts)
                partials.append(
                    (
                        group,
                        count,
                        str(total),
                        str(squares),
                        min(value_counts)[0],
                        max(value_counts)[0],
                    )
                )
            yield pa.record_batch(list(zip(*partials)), schema=partial_arrow_schema)

    def merge_partials(group: pa.Table) -> pa.Table:
        partials = group.to_pydict()
        moments = _Moments().plus(
            zip(
                partials["count"],
                map(Decimal, partials["total"]),
                map(Decimal, partials["squares"]),
            )
        )
        state = moments.describe(num_sigmas)
        converged = (
            state["low"] <= min(partials["least"])
            and max(partials["greatest"]) <= state["high"]
        )
        state.update(
            group=partials["group"][0],
            seen_rows=moments.count,
            steps=int(not converged),
            settled=converged,
        )
        return pa.Table.from_pylist([state], arrow_schema)

    return (
        counts.mapInArrow(compute_partials, partial_schema)
        .groupBy("group")
        .applyInArrow(merge_partials, schema)
    )


def clip_outliers(
    df: DataFrame, num_sigmas: int = 3, max_values_per_task: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Clip the finite ``value`` column of each ``group`` at ``num_sigmas`` population standard deviations.

    Returns each group's ``kept_rows``, ``discarded_rows``, ``steps`` (iterations that removed outliers)
    and final ``mean`` and ``deviation``. Values exactly on a bound are kept.
    """
    counts = materialize(df.groupBy("group", "value").count())
    states = []
    while True:
        cardinalities = counts.groupBy("group").count()
        large_groups = materialize(
            cardinalities.where(F.col("count") > max_values_per_task).select("group")
        )
        if large_groups.isEmpty():
            states.append(_clip_in_tasks(counts, num_sigmas))
            break
        large_groups = broadcast_if_small(large_groups)
        step_state = materialize(
            _run_distributed_step(
                join_null_safe(counts, large_groups, ["group"], "left_semi"), num_sigmas
            )
        )
        states += [
            step_state,
            _clip_in_tasks(
                join_null_safe(counts, large_groups, ["group"], "left_anti"), num_sigmas
            ),
        ]
        bounds = broadcast_if_small(
            step_state.where(~F.col("settled")).select("group", "low", "high")
        )
        inliers = join_null_safe(counts, bounds, ["group"]).where(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        counts = materialize(inliers.drop("low", "high"))

    final_stats = (
        F.max(F.when(F.col("settled"), F.col(name))).alias(name)
        for name in ("mean", "deviation")
    )
    return (
        reduce(DataFrame.union, states)
        .groupBy("group")
        .agg(
            F.min("kept_rows").alias("kept_rows"),
            (F.max("seen_rows") - F.min("kept_rows")).alias("discarded_rows"),
            F.sum("steps").cast("int").alias("steps"),
            *final_stats,
        )
    )
