"""Physical table layout: partitioning and sort order."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from terrace.functions.values import isin_null_safe, named

# A value of the first partition column, or a pair of values identifying a subpartition.
Partition = str | None | tuple[str | None, str | None]
Partitions = Collection[Partition]

# Spark's directory for null partition values. Here it also holds values that are not path-safe: empty, very long,
# or with characters that depend on an executor's locale. The partition ``None`` refers to the entire directory.
DEFAULT_FOLDER = "__HIVE_DEFAULT_PARTITION__"

_PATH_SAFE_PATTERN = r"[0-9A-Za-z][0-9A-Za-z._-]{0,99}"


class LayoutError(ValueError):
    """An operation is incompatible with the table's partitioning."""


def labels_of(partition: Partition) -> tuple[str | None, ...]:
    """Return a partition's values as a tuple, top level first."""
    return partition if isinstance(partition, tuple) else (partition,)


def uses_default_partition(value: str | None) -> bool:
    """Return whether a non-null value is stored in the default partition because it is not path-safe."""
    return value is not None and not re.fullmatch(_PATH_SAFE_PATTERN, value)


def safe_partition_value(value: Column) -> Column:
    """Return the partition value if it is path-safe, otherwise null."""
    return F.when(value.rlike(rf"\A{_PATH_SAFE_PATTERN}\z"), value)


@dataclass(frozen=True)
class Layout:
    """A table's partition columns and the columns each file is sorted by, in ascending order."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def folder_labels(self, partition: Partition) -> dict[str, str]:
        """Map partition columns to their values as they appear in directory names."""
        top_value, *sub_values = labels_of(partition)
        values = [None if uses_default_partition(top_value) else top_value, *sub_values]
        return {
            name: value or DEFAULT_FOLDER
            for name, value in zip(self.partition_by, values)
        }

    def path(self, partition: Partition) -> str:
        """Return a partition's path relative to the table directory."""
        return "/".join(
            f"{name}={value}" for name, value in self.folder_labels(partition).items()
        )

    def within(self, partitions: Partitions) -> Column:
        """Return a null-safe predicate that is true for rows in ``partitions`` and false for all others."""
        return self.selecting(partitions).eqNullSafe(True)

    def selecting(self, partitions: Partitions) -> Column:
        """Return a filter for rows in ``partitions`` that a catalog can use for partition pruning."""
        top_col = named(self.partition_by[0])

        def match_top_level(values: Collection[str | None]) -> Column:
            return isin_null_safe(top_col, values) | (
                safe_partition_value(top_col).isNull()
                if None in values
                else F.lit(False)
            )

        subpartitions = defaultdict(list)
        for value, sub_value in (
            partition for partition in partitions if isinstance(partition, tuple)
        ):
            subpartitions[value].append(sub_value)
        sub_filters = (
            match_top_level([value])
            & isin_null_safe(named(self.partition_by[1]), sub_values)
            for value, sub_values in subpartitions.items()
        )
        top_filter = match_top_level(
            [partition for partition in partitions if not isinstance(partition, tuple)]
        )
        return reduce(or_, sub_filters, top_filter)


@dataclass(frozen=True)
class TableDefinition:
    """The schema and layout of a table."""

    schema: StructType
    layout: Layout

    @property
    def replaceable_by(self) -> str | None:
        """The column used for partition overwrites: the first partition column, if it is a string column."""
        column = next(iter(self.layout.partition_by), None)
        return (
            column
            if column and isinstance(self.schema[column].dataType, StringType)
            else None
        )
