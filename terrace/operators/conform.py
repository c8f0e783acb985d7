"""Conform source column names and types to the warehouse schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.parsing import is_blank, parse_double, parse_integer
from terrace.functions.values import named

_SNAKE_CASE_TRANSLATION = str.maketrans(
    {letter: f"_{letter}" for letter in ascii_uppercase}
)
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def conformed_name(name: str, aliases: Mapping[str, str]) -> str:
    """Return the alias for ``name`` (case-sensitive), falling back to its snake_case form."""
    if name in aliases:
        return aliases[name]
    return (name[:1] + name[1:].translate(_SNAKE_CASE_TRANSLATION)).lower()


def _positions_by_name(
    names: Iterable[str], aliases: Mapping[str, str]
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position, name in enumerate(names):
        positions[conformed_name(name, aliases)].append(position)
    return positions


def name_collisions(
    names: Sequence[str], aliases: Mapping[str, str]
) -> dict[str, list[str]]:
    """Map each colliding conformed name to its source columns."""
    groups = _positions_by_name(names, aliases)
    return {
        name: [names[i] for i in positions]
        for name, positions in groups.items()
        if len(positions) > 1
    }


def conform_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename all columns using :func:`conformed_name`. This operation is idempotent.

    Columns that map to the same name are coalesced in column order, after casting to string
    if their types differ.
    """
    groups = _positions_by_name(df.columns, aliases)
    if len(groups) == len(df.columns):
        return df.toDF(*groups)

    types = [data_type for _, data_type in df.dtypes]

    def coalesce_columns(positions: list[int]) -> Column:
        common_type = (
            types[positions[0]] if len({types[i] for i in positions}) == 1 else "string"
        )
        return F.coalesce(*(F.col(f"_{i}").cast(common_type) for i in positions))

    # Reference columns by position because Spark resolves names case-insensitively.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(types))))
    return positional_df.select(
        *(coalesce_columns(positions).alias(name) for name, positions in groups.items())
    )


def _try_cast(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type in _INTEGER_TYPES:
        return parse_integer(value, target_type)
    if source_type == "string" and target_type == "double":
        return parse_double(value)
    return value if source_type == target_type else value.try_cast(target_type)


def typed_columns(df: DataFrame, types: Mapping[str, str]) -> dict[str, Column]:
    """Build expressions that cast columns to their declared types. Failed casts return null."""
    source_types = dict(df.dtypes)
    missing_columns = [name for name in types if name not in source_types]
    if missing_columns:
        raise ValueError(f"cannot type the absent columns {missing_columns}")
    return {
        name: _try_cast(named(name), source_types[name], target_type)
        for name, target_type in types.items()
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns using :func:`typed_columns`. Invalid values never fail the job."""
    return df.withColumns(typed_columns(df, types))


def cast_failures(
    df: DataFrame, types: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Count missing, castable and uncastable values per group and declared column.

    ``commonest_unreadable`` is the most frequent value that :func:`cast_columns` would silently
    convert to null. Ties go to the smallest value.
    """
    cast_results = []
    for name, cast_value in typed_columns(df, types).items():
        text = named(name).cast("string")
        is_missing = is_blank(text)
        invalid_value = F.when(~is_missing & cast_value.isNull(), text)
        cast_results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                is_missing.alias("missing"),
                invalid_value.alias("value"),
            )
        )
    counts = (
        df.select(*by, F.inline(F.array(*cast_results)))
        .groupBy(*by, "column_name", "missing", "value")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    cast_failed = F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(cast_failed, F.struct((-F.col("count")).alias("rarity"), "value"))
    )
    return counts.groupBy(*by, "column_name").agg(
        count_where(F.col("missing")).alias("missing_rows"),
        count_where(~F.col("missing") & ~cast_failed).alias("readable_rows"),
        count_where(cast_failed).alias("unreadable_rows"),
        most_frequent["value"].alias("commonest_unreadable"),
    )
