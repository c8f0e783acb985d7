"""Compare and merge schema versions. Columns are matched by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from terrace.functions.values import named

# Maps each numeric type to the types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


@dataclass(frozen=True)
class SchemaDifference:
    """Columns that are added, missing or of an incompatible type relative to the stored schema."""

    added: tuple[str, ...]
    missing: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.missing or self.retyped)


class SchemaMismatchError(ValueError):
    """Raised when the incoming schema differs from the stored schema and widening was not requested."""

    def __init__(self, difference: SchemaDifference):
        super().__init__(
            f"the columns differ and widening was not requested: {difference}"
        )
        self.difference = difference


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _can_hold_type(target: StructField, source: StructField) -> bool:
    target_type = target.dataType.simpleString()
    source_type = source.dataType.simpleString()
    return target_type == source_type or source_type in _NARROWER_TYPES.get(
        target_type, ()
    )


def compare_schemas(stored: StructType, incoming: StructType) -> SchemaDifference:
    """Return how ``incoming`` differs from ``stored``, ignoring column order and nullability."""
    stored_names = stored.names
    incoming_names = incoming.names
    return SchemaDifference(
        added=tuple(name for name in incoming_names if name not in stored_names),
        missing=tuple(name for name in stored_names if name not in incoming_names),
        retyped=tuple(
            name
            for name in stored_names
            if name in incoming_names
            and not _can_hold_type(stored[name], incoming[name])
        ),
    )


def agreed_schema(
    stored: StructType, incoming: StructType, *, widen: bool
) -> StructType:
    """Return a merged schema compatible with both ``stored`` and ``incoming``.

    Without ``widen``, any difference raises :class:`SchemaMismatchError`. With it, new columns are
    appended, and type conflicts resolve to the wider numeric type or fall back to string.
    """
    difference = compare_schemas(stored, incoming)
    if difference and not widen:
        raise SchemaMismatchError(difference)
    types = {field.name: field.dataType for field in stored}
    types |= {name: incoming[name].dataType for name in difference.added}
    for name in difference.retyped:
        types[name] = (
            incoming[name].dataType
            if _can_hold_type(incoming[name], stored[name])
            else StringType()
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with null."""
    current_types = _column_types(df.schema)
    if list(current_types.items()) == list(_column_types(schema).items()):
        return df
    columns = {
        field.name: named(field.name) if field.name in current_types else F.lit(None)
        for field in schema
    }
    return df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def union_schema_versions(dfs: Sequence[DataFrame], *, widen: bool) -> DataFrame:
    """Union DataFrames after aligning them to their :func:`agreed_schema`."""
    schema = reduce(partial(agreed_schema, widen=widen), (df.schema for df in dfs))
    return reduce(DataFrame.union, (align_to_schema(df, schema) for df in dfs))
