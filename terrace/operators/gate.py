"""Data quality gates: evaluate any number of checks on any number of groups in a single pass.

A check combines an aggregate that counts violations with a failure condition on that count. A
gate's aggregates are computed in the same ``agg``::

    enforce_checks(trips, [not_empty(), null_rate("vendor_id", 0.05), unique(["trip_id"])])
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from terrace.functions.clock import is_after
from terrace.functions.rounding import divide_half_up
from terrace.functions.values import named
from terrace.operators.bounded import collect_small
from terrace.sources.literals import literal_frame

# Format strings for violation messages.
EMPTY_MESSAGE = "DataFrame has zero rows"
NULL_RATE_MESSAGE = "%s%% null (threshold %s%%, %d/%d rows)"
RANGE_MESSAGE = "%d row(s) outside [{lo}, {hi}]"
FUTURE_MESSAGE = "%d row(s) in the future"
NO_LOWER_BOUND, NO_UPPER_BOUND = "-∞", "+∞"

# Builds an expression from a check's violation count and the total row count.
CheckPredicate = Callable[[Column, Column], Column]


class Violation(NamedTuple):
    """The name and failure message of a failed check."""

    check: str
    detail: str

    def __str__(self) -> str:
        return ": ".join(self)


class QualityGateError(Exception):
    """Raised when data fails a quality gate. ``violations`` lists every failed check."""

    def __init__(self, violations: Iterable[Violation], subject: str = "the data"):
        self.violations = list(violations)
        self.subject = subject
        super().__init__(self.violations, subject)

    def __str__(self) -> str:
        heading = f"{self.subject} failed {len(self.violations)} check(s)"
        return "\n  ".join([heading, *map(str, self.violations)])


@dataclass(frozen=True, eq=False)
class Check:
    """A named check with a violation ``count`` aggregate, a failure condition and a failure message.

    ``offends`` is set for row-level checks so that failing rows can be listed. ``counts_distinct``
    flags distinct aggregates: two in the same pass would make Spark expand every input row.
    """

    name: str
    count: Column
    fails: CheckPredicate = lambda bad_rows, total: bad_rows > 0
    detail: CheckPredicate = lambda bad_rows, total: F.format_string(
        "%d violation(s)", bad_rows
    )
    offends: Column | None = None
    counts_distinct: bool = False


def row_check(
    name: str, is_invalid: Column, message: str = "%d offending row(s)"
) -> Check:
    """Fail if ``is_invalid`` is true for any row. Rows where it is null pass."""
    return Check(
        name,
        F.count_if(is_invalid),
        detail=lambda bad_rows, _: F.format_string(message, bad_rows),
        offends=is_invalid,
    )


def not_empty() -> Check:
    """Fail if there are no rows."""
    return Check(
        "not_empty",
        F.lit(0),
        lambda _, total: total == 0,
        lambda *_: F.lit(EMPTY_MESSAGE),
    )


def null_rate(column: str, max_rate: float = 0.0) -> Check:
    """Fail if the fraction of nulls in ``column`` exceeds ``max_rate``. Empty input passes."""
    with localcontext(rounding=ROUND_HALF_UP):
        threshold = format(Decimal(str(max_rate)) * 100, ".2f")

    def format_detail(null_count: Column, total: Column) -> Column:
        percent = (
            (divide_half_up(null_count * 10_000, total) / 100)
            .cast("decimal(5,2)")
            .cast("string")
        )
        return F.format_string(
            NULL_RATE_MESSAGE, percent, F.lit(threshold), null_count, total
        )

    def exceeds_max_rate(null_count: Column, total: Column) -> Column:
        return F.try_divide(null_count, total) > max_rate

    is_null = named(column).isNull()
    return Check(
        f"null_rate({column})",
        F.count_if(is_null),
        exceeds_max_rate,
        format_detail,
        is_null,
    )


def value_range(column: str, lo: float | None = None, hi: float | None = None) -> Check:
    """Fail on values below ``lo`` or above ``hi``. Nulls pass; NaN compares greater than any number."""
    out_of_range = (named(column) < F.lit(lo)) | (named(column) > F.lit(hi))
    bounds = {
        "lo": NO_LOWER_BOUND if lo is None else lo,
        "hi": NO_UPPER_BOUND if hi is None else hi,
    }
    return row_check(
        f"value_range({column})", out_of_range, RANGE_MESSAGE.format(**bounds)
    )


def no_future_timestamps(column: str, as_of: datetime | None = None) -> Check:
    """Fail on values after ``as_of`` (default: query time), regardless of session time zone. Nulls pass."""
    return row_check(
        f"no_future_timestamps({column})",
        is_after(named(column), as_of),
        FUTURE_MESSAGE,
    )


def unique(key: Sequence[str], name: str | None = None) -> Check:
    """Fail if ``key`` has duplicate values, using null-safe equality."""
    duplicate_count = F.count("*") - F.count_distinct(F.struct(*key))
    name = name or f"unique({', '.join(key)})"
    message = "%d row(s) repeat a key"
    return Check(
        name,
        duplicate_count,
        detail=lambda bad_rows, _: F.format_string(message, bad_rows),
        counts_distinct=True,
    )


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: str | None = None,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Evaluate all checks on ``df``, optionally grouped by the ``by`` column.

    Returns one row per group and check: ``check_name``, ``total_rows``, ``bad_rows``, ``passed``
    and, for failures, ``detail``. Groups listed in ``expected`` are evaluated even if they have no rows.
    """
    if not checks:
        raise ValueError("a gate needs at least one check")
    group_columns = [by] if by else []
    checks_by_alias = {
        f"_bad_{position}": check for position, check in enumerate(checks)
    }
    deferred_aliases = [
        name for name, check in checks_by_alias.items() if check.counts_distinct
    ][1:]
    main_aggs = [
        check.count.alias(name)
        for name, check in checks_by_alias.items()
        if name not in deferred_aliases
    ]
    counts = df.groupBy(*group_columns).agg(
        F.count("*").alias("total_rows"), *main_aggs
    )
    extra_dfs = [
        df.groupBy(*group_columns).agg(checks_by_alias[name].count.alias(name))
        for name in deferred_aliases
    ]
    if expected:
        extra_dfs.append(
            literal_frame(
                df.sparkSession, [(label,) for label in expected], f"`{by}` string"
            )
        )
    if extra_dfs:
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), extra_dfs, counts
        )
        counts = unioned.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in ("total_rows", *checks_by_alias))
        )

    total = F.coalesce("total_rows", F.lit(0))
    results = []
    for name, check in checks_by_alias.items():
        bad_rows = F.coalesce(name, F.lit(0)).cast("bigint")
        failed = check.fails(bad_rows, total).eqNullSafe(True)
        results.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                total.alias("total_rows"),
                bad_rows.alias("bad_rows"),
                (~failed).alias("passed"),
                F.when(failed, check.detail(bad_rows, total)).alias("detail"),
            )
        )
    return counts.select(*group_columns, F.inline(F.array(*results)))


def errors_by_group(results: Iterable[Row], by: str) -> dict[str, QualityGateError]:
    """Convert the collected results of :func:`evaluate_checks` into one error per failing group."""
    violations_by_group: dict[str, list[Violation]] = defaultdict(list)
    for result in results:
        if not result.passed:
            violations_by_group[result[by]].append(
                Violation(result.check_name, result.detail)
            )
    return {
        group: QualityGateError(violations, subject=group)
        for group, violations in violations_by_group.items()
    }


def enforce_checks(
    df: DataFrame, checks: Sequence[Check | Callable[[DataFrame], Violation | None]]
) -> None:
    """Run all checks on ``df``, then raise a single :class:`QualityGateError` if any failed.

    For checks that cannot be expressed as aggregates, pass a callable that takes the DataFrame and
    returns a violation or ``None``. Unlike a :class:`Check`, each callable requires its own scan.
    """
    aggregate_checks = [check for check in checks if isinstance(check, Check)]
    results = (
        collect_small(evaluate_checks(df, aggregate_checks)) if aggregate_checks else []
    )
    violations = [
        Violation(row.check_name, row.detail) for row in results if not row.passed
    ]
    violations += filter(
        None, (check(df) for check in checks if not isinstance(check, Check))
    )
    if violations:
        raise QualityGateError(violations)
