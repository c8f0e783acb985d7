"""Predicate, hash and lookup helpers for column values."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Check whether ``value`` is greater than zero or NaN.

    NaN is checked explicitly because Parquet statistics exclude it: with only the comparison, predicate
    pushdown could skip a row group in which NaN is the only match.
    """
    return (value > 0) | F.isnan(value)


def isin_null_safe(value: Column, choices: Collection[str | None]) -> Column:
    """Like ``isin``, except that ``None`` in ``choices`` matches null."""
    in_choices = value.isin([choice for choice in choices if choice is not None])
    return in_choices | value.isNull() if None in choices else in_choices


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of ``columns`` that distinguishes ``(1, null)`` from ``(null, 1)``."""
    values = [named(name) for name in columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def array_literal(values: list, data_type: str) -> Column:
    """Build a large or nested array literal from one JSON string, to avoid sending each element separately."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def lookup(mapping: Mapping[int, float], key: Column, default: float) -> Column:
    """Look up a small non-negative integer key in ``mapping``, in constant time and without a join."""
    dense_values = [mapping.get(index) for index in range(max(mapping, default=0) + 1)]
    return F.coalesce(
        F.get(array_literal(dense_values, "array<double>"), key.cast("int")),
        F.lit(default),
    )
