"""Catalog tables, addressed as ``catalog.namespace.table`` and written through Spark's table API."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.functions.values import named, quoted
from terrace.operators.bounded import distinct_labels
from terrace.operators.placement import repartition_with_salt
from terrace.operators.schema import (
    SchemaMismatchError,
    compare_schemas,
    align_to_schema,
)
from terrace.run import Run
from terrace.sources.layout import (
    TableDefinition,
    Layout,
    LayoutError,
    Partitions,
    labels_of,
)
from terrace.sources.literals import empty_frame
from terrace.sources.staging import StagedWrite, WriteResult
from terrace.sources.storage import Folder
from terrace.sources.table import Table

SORT_ORDER_PROPERTY = "terrace.sort_by"


class NameConflictError(ValueError):
    """Raised when a name is already used by an object that does not belong to this warehouse."""


def create_namespace(spark: SparkSession, namespace: str, folder: Folder) -> None:
    """Create a namespace at ``folder`` in the session's catalog if absent. Raise if it exists at another location."""
    folder.create()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION :folder",
        {"folder": folder.location},
    )
    registered = Folder(
        spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
    )
    if registered.location != folder.location:
        raise NameConflictError(
            f"the namespace {namespace} lies at {registered.location}, not {folder.location}"
        )


def _write_with_insert_fallback(
    write_v2: Callable[[], object], insert_v1: Callable[[], object]
) -> None:
    """Try ``writeTo``, falling back to an insert for built-in V1 file tables, which it rejects before execution."""
    try:
        write_v2()
    except AnalysisException as error:
        if "v1 table" not in str(error).lower():
            raise
        insert_v1()


class CatalogTable(Table):
    """A catalog table in any format. Externally created tables keep their format, location, layout and column types."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def labels(self) -> list[str | None]:
        return distinct_labels(self.read(), self._stored_layout.partition_by[0])

    def settle(self) -> None:
        """No-op: the catalog manages its own commits."""

    @cached_property
    def _stored_layout(self) -> Layout:
        columns = self.spark.catalog.listColumns(self.identifier)
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        sort_by = json.loads(properties.get(SORT_ORDER_PROPERTY, "[]"))
        return Layout(
            tuple(column.name for column in columns if column.isPartition),
            tuple(sort_by),
        )

    def _stored_definition(self) -> TableDefinition:
        return TableDefinition(
            self.spark.table(self.identifier).schema.toNullable(), self._stored_layout
        )

    def _read(
        self, definition: TableDefinition, partitions: Partitions | None
    ) -> DataFrame:
        # Refresh Spark's cached file listing so that writes from other sessions are visible.
        self.spark.catalog.refreshTable(self.identifier)
        df = self.spark.table(self.identifier)
        return (
            df
            if partitions is None
            else df.filter(definition.layout.selecting(partitions))
        )

    def _create(self, definition: TableDefinition) -> None:
        writer = empty_frame(self.spark, definition.schema).writeTo(self.identifier)
        layout = definition.layout
        if layout.partition_by:
            writer = writer.partitionedBy(*map(named, layout.partition_by))
        writer.tableProperty(SORT_ORDER_PROPERTY, json.dumps(layout.sort_by)).create()

    def _widen(
        self, stored_definition: TableDefinition, schema: StructType, run: Run
    ) -> None:
        schema_diff = compare_schemas(stored_definition.schema, schema)
        if schema_diff.retyped:
            raise SchemaMismatchError(schema_diff)
        added_fields = StructType([schema[name] for name in schema_diff.added])
        self.spark.sql(
            f"ALTER TABLE {self.identifier} ADD COLUMNS ({added_fields.toDDL()})"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = align_to_schema(df, self._stored_definition().schema)
        layout = self._stored_layout
        return (
            df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
            if layout.sort_by
            else df
        )

    def _insert(
        self, df: DataFrame, definition: TableDefinition, rebalance: bool
    ) -> WriteResult:
        partition_col = definition.replaceable_by
        partition_values = (
            F.collect_set(F.array(named(partition_col))) if partition_col else F.array()
        )
        row_count, partition_values = df.agg(F.count("*"), partition_values).first()
        df = self._arranged(
            repartition_with_salt(df, definition.layout.partition_by)
            if rebalance
            else df
        )
        _write_with_insert_fallback(
            df.writeTo(self.identifier).append,
            lambda: df.write.insertInto(self.identifier),
        )
        return WriteResult(row_count, frozenset(value for (value,) in partition_values))

    def _take_over(self, staged: StagedWrite) -> None:
        if staged.replaces is None:
            self._make_room(staged.definition, Run())
        layout = self._stored_layout
        if staged.definition.layout != layout:
            raise LayoutError(
                f"the layout of {self.identifier} is for its catalog to change"
            )
        df = self._arranged(staged.read())
        overwrite_filter = (
            F.lit(True)
            if staged.replaces is None
            else layout.selecting(staged.replaces)
        )
        _write_with_insert_fallback(
            lambda: df.writeTo(self.identifier).overwrite(overwrite_filter),
            lambda: self._overwrite(df, staged),
        )

    def _overwrite(self, df: DataFrame, staged: StagedWrite) -> None:
        """Overwrite using static partition specs, since a dynamic overwrite skips partitions that receive no rows."""
        layout = self._stored_layout
        partitions = staged.replaces
        if partitions is None and not staged.definition.replaceable_by:
            df.write.insertInto(self.identifier, overwrite=True)
            return
        for partition in (
            {*self.labels(), *staged.written.labels}
            if partitions is None
            else partitions
        ):
            sql_params = {
                f"label_{level}": value
                for level, value in enumerate(labels_of(partition))
            }
            static_specs = [
                f"{quoted(name)} = :{param}"
                for name, param in zip(layout.partition_by, sql_params)
            ]
            partition_spec = ", ".join(
                [*static_specs, *map(quoted, layout.partition_by[len(static_specs) :])]
            )
            partition_df = df.filter(layout.selecting([partition])).drop(
                *layout.partition_by[: len(static_specs)]
            )
            statement = f"INSERT OVERWRITE {self.identifier} PARTITION ({partition_spec}) TABLE {{share}}"
            self.spark.sql(statement, sql_params, share=partition_df)
