"""Data quality tests for published tables: not-null columns, non-negative revenue and ordered percentiles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.bounded import collect_small
from terrace.operators.gate import (
    Check,
    QualityGateError,
    Violation,
    evaluate_checks,
    row_check,
)
from terrace.sources.scratch import materialize
from terrace.sources.warehouse import Warehouse
from terrace.trips import MONTH_COL, ZONE_COL


def not_null(column: str) -> Check:
    """Check that ``column`` contains no nulls."""
    return row_check(f"not_null_{column.lstrip('_')}", F.col(column).isNull())


def revenue_nonnegative() -> Check:
    """Check that no zone-month has negative revenue. Zero, NaN and null totals pass."""
    return row_check("revenue_nonnegative", F.col("total_revenue") < 0)


def percentile_order() -> Check:
    """Check that the 75th percentile lies between the median and the 95th percentile."""
    return row_check(
        "percentile_order",
        ~F.col("p75_minutes").between(F.col("p50_minutes"), F.col("p95_minutes")),
    )


def declared_tests() -> dict[str, list[Check]]:
    """Return the tests for each published relation."""
    common_mart_checks = [
        not_null(column) for column in (ZONE_COL, MONTH_COL, "trip_count")
    ]
    return {
        "silver": [
            not_null(column) for column in ("pickup_ts", "dropoff_ts", MONTH_COL)
        ],
        "zone_revenue": [*common_mart_checks, revenue_nonnegative()],
        "zone_duration_percentiles": [*common_mart_checks, percentile_order()],
    }


@dataclass(frozen=True)
class DataTestReport:
    """Outcome of a data test run. ``results`` has one row per relation and test, whether it passed or failed."""

    results: DataFrame
    relations: dict[str, DataFrame]
    tests: dict[str, list[Check]]

    def failing_rows(self, relation: str, test_name: str) -> DataFrame:
        """Return the rows of ``relation`` that fail the named test."""
        tests_by_name = {test.name: test for test in self.tests[relation]}
        return self.relations[relation].filter(tests_by_name[test_name].offends)

    def error(self) -> QualityGateError | None:
        """Return an error listing every failed test, or ``None`` if all passed."""
        failures = sorted(collect_small(self.results.filter(~F.col("passed"))))
        violations = [
            Violation(f"{r.relation}.{r.test_name}", f"{r.failing_rows} failing row(s)")
            for r in failures
        ]
        return (
            QualityGateError(violations, subject="the published data")
            if violations
            else None
        )


def run_tests(
    relations: dict[str, DataFrame], tests: dict[str, list[Check]]
) -> DataTestReport:
    """Run all tests in one pass per relation. A failing test does not stop the others."""
    result_dfs = (
        evaluate_checks(relations[name], checks).select(
            F.lit(name).alias("relation"),
            F.col("check_name").alias("test_name"),
            F.col("total_rows").alias("tested_rows"),
            F.col("bad_rows").alias("failing_rows"),
            "passed",
        )
        for name, checks in tests.items()
    )
    return DataTestReport(
        materialize(reduce(DataFrame.union, result_dfs)), relations, tests
    )


def run_mart_tests(
    warehouse: Warehouse, *, silver: DataFrame | None = None
) -> DataTestReport:
    """Run the :func:`declared_tests` on the stored silver table and both stored marts."""
    relations = {
        "silver": warehouse.silver.read() if silver is None else silver,
        "zone_revenue": warehouse.revenue.read(),
        "zone_duration_percentiles": warehouse.durations.read(),
    }
    return run_tests(relations, declared_tests())
