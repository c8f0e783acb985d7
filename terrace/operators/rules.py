"""Named row-level validation rules and rejection metrics."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conditions a valid row must meet, keyed by rule name in reporting order. A null result is a failure.
Rules = Mapping[str, Column]


def _failure_conditions(rules: Rules) -> dict[str, Column]:
    return {name: ~condition.eqNullSafe(True) for name, condition in rules.items()}


def is_valid(rules: Rules) -> Column:
    """Return a non-null boolean column that is true where a row passes every rule."""
    return reduce(operator.and_, rules.values()).eqNullSafe(True)


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Simple predicates are pushed down to the Parquet scan."""
    return df.filter(reduce(operator.and_, rules.values()))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the invalid rows, with the comma-separated names of their failed rules in ``reasons``."""
    reasons = F.concat_ws(
        ",",
        *(F.when(failed, name) for name, failed in _failure_conditions(rules).items()),
    )
    return df.filter(~is_valid(rules)).withColumn("reasons", reasons)


def count_failures_by_rule(df: DataFrame, rules: Rules, by: Sequence[str]) -> DataFrame:
    """For each group and rule, count the rows checked, the rows that fail it, and those that fail only that rule."""
    rule_bits = {name: 1 << position for position, name in enumerate(rules)}
    failure_mask = sum(
        F.when(failed, rule_bits[name]).otherwise(0)
        for name, failed in _failure_conditions(rules).items()
    )
    # Pre-aggregate by failure bitmask before exploding to one row per rule.
    mask_counts = df.groupBy(*by, failure_mask.alias("pattern")).count()
    rule_bits_map = F.create_map(
        *(F.lit(item) for entry in rule_bits.items() for item in entry)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        mask_counts.select("*", F.explode(rule_bits_map).alias("rule_name", "bit"))
        .groupBy(*by, "rule_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            count_rows_where(F.col("pattern").bitwiseAND(F.col("bit")) != 0).alias(
                "failed_rows"
            ),
            count_rows_where(F.col("pattern") == F.col("bit")).alias(
                "only_reason_rows"
            ),
        )
    )


def reconcile_row_counts(
    df: DataFrame, rules: Rules, key_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Break down each group's input row count into invalid rows, valid rows with a duplicate key, and output rows."""
    flagged_df = df.withColumn("_valid", is_valid(rules))
    # Null out the keys of invalid rows so that they aggregate into one row per group.
    key_if_valid = [
        F.when(F.col("_valid"), F.col(name)).alias(f"_key_{name}") for name in key_cols
    ]
    key_counts = flagged_df.groupBy(*by, "_valid", *key_if_valid).count()

    valid, row_count = F.col("_valid"), F.col("count")
    rows_in = F.sum(row_count)
    rows_out = F.count_if(valid)
    return key_counts.groupBy(*by).agg(
        rows_in.alias("rows_in"),
        F.sum(F.when(valid, 0).otherwise(row_count)).alias("invalid_rows"),
        F.sum(F.when(valid, row_count - 1).otherwise(0)).alias("duplicate_rows"),
        rows_out.alias("rows_out"),
        (100 * (rows_in - rows_out) / rows_in).alias("dropped_pct"),
    )
