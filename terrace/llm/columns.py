"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once per row, even if ``body`` reuses it inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build the composite key used to identify and sort documents: the ``id``, then a hash of the text.

    Rows that match on both are the same document. Struct comparison is null-safe, so null ids also match in joins.
    """
    return F.struct(
        named(id_column).alias("id"), F.hash(named(text_column)).alias("version")
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*map(named, df.columns))


def unpack_row(row: Column, names: Sequence[str]) -> list[Column]:
    """Extract the named columns from a struct built by :func:`pack_row`."""
    return [row[name].alias(name) for name in names]


def select_as(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select, then rename, so Spark cannot mistake an earlier alias for an input column inside array functions."""
    return df.select(*columns.values()).toDF(*columns)
