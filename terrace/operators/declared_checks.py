"""Run data quality checks that are declared as table rows rather than in code."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from terrace.operators import gate
from terrace.sources.literals import empty_frame
from terrace.sources.scratch import materialize

# Each declaration adds an expression to the query plan, so long lists are evaluated in batches.
CHECKS_PER_PASS = 500


def declared_check(
    declaration: Row, schema: StructType, as_of: datetime
) -> gate.Check | None:
    """Build a check from a declaration row, or return ``None`` if it is invalid for ``schema``.

    Check kinds and column names must match exactly, including case and whitespace.
    """
    column = declaration.column_name
    column_type = schema[column].dataType if column in schema.names else None
    match declaration.check_kind:
        case "not_empty":
            return gate.not_empty()
        case "null_rate" if column_type is not None:
            return gate.null_rate(column, declaration.max_rate or 0.0)
        case "value_range" if isinstance(column_type, NumericType):
            return gate.value_range(column, declaration.lo, declaration.hi)
        case "no_future_timestamps" if isinstance(
            column_type, (TimestampType, TimestampNTZType)
        ):
            return gate.no_future_timestamps(column, as_of)
    return None


def _evaluate_checks(
    df: DataFrame, declarations: Sequence[Row], by: str, as_of: datetime
) -> DataFrame:
    checks, invalid_ids = [], []
    for declaration in declarations:
        check = declared_check(declaration, df.schema, as_of)
        if check is None:
            invalid_ids.append(declaration.check_id)
        checks.append(
            replace(check or gate.not_empty(), name=str(declaration.check_id))
        )

    check_id = F.col("check_name").cast("bigint")
    is_valid = ~check_id.isin(invalid_ids)
    return gate.evaluate_checks(df, checks, by).select(
        check_id.alias("check_id"),
        by,
        "total_rows",
        F.when(is_valid, F.col("bad_rows")).alias("bad_rows"),
        F.when(~is_valid, "invalid")
        .when(F.col("passed"), "pass")
        .otherwise("fail")
        .alias("status"),
    )


def run_declared_checks(
    df: DataFrame,
    declarations: DataFrame,
    by: str,
    as_of: datetime,
    checks_per_pass: int = CHECKS_PER_PASS,
) -> DataFrame:
    """Evaluate any number of declared checks against each group of ``df``.

    ``status`` is ``pass``, ``fail``, or ``invalid`` if the declaration cannot be applied. Invalid
    declarations are included in the results and do not prevent other checks from running.
    """
    result_schema = f"check_id bigint, `{by}` string, total_rows bigint, bad_rows bigint, status string"
    results = empty_frame(df.sparkSession, result_schema)
    for batch in batched(declarations.toLocalIterator(), checks_per_pass):
        results = results.union(materialize(_evaluate_checks(df, batch, by, as_of)))
    return results
