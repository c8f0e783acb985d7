"""A table stored as a plain partitioned Parquet directory, which any engine can read without a metastore::

    <namespace>/<table>/_common_metadata
    <namespace>/<table>/_partition_month=2024-01/part-....parquet

``_common_metadata`` is Parquet's standard schema file. Publishing renames the staging directory into place, so the
published files are exactly the ones that were validated. Replaced files are moved to ``_retired``, not deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from terrace.functions.values import quoted
from terrace.operators.schema import compare_schemas, align_to_schema
from terrace.run import Run
from terrace.sources.catalog import NameConflictError
from terrace.sources.commit_log import APPEND
from terrace.sources.layout import (
    DEFAULT_FOLDER,
    TableDefinition,
    Layout,
    Partitions,
    uses_default_partition,
    labels_of,
)
from terrace.sources.staging import StagedWrite, WriteResult, read_folder, write_folder
from terrace.sources.storage import Folder
from terrace.sources.table import STAGED, Table

PARKED, RETIRED = "_parked", "_retired"

_SCHEMA_FILE = "_common_metadata"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_LAYOUT_KEY = b"terrace.layout"
_RECEIPT = "_receipt.json"
_LOGGED_RECEIPT = "_logged.json"


class InterruptedSwapError(RuntimeError):
    """A file swap is in progress or was interrupted. If no job is writing, ``settle()`` recovers the table."""


def _serialize_schema(definition: TableDefinition) -> bytes:
    metadata = {
        _SPARK_SCHEMA_KEY: definition.schema.json(),
        _LAYOUT_KEY: json.dumps(asdict(definition.layout)),
    }
    buffer = pa.BufferOutputStream()
    pq.ParquetWriter(
        buffer, to_arrow_schema(definition.schema).with_metadata(metadata)
    ).close()
    return buffer.getvalue().to_pybytes()


class FolderTable(Table):
    """A table stored in its own directory. It can be queried from SQL once its view is registered."""

    @cached_property
    def folder(self) -> Folder:
        """The directory containing the table's live data."""
        return Folder(self.spark, f"{self.home.location}/{self.name}")

    def exists(self) -> bool:
        return self.folder.has(_SCHEMA_FILE) or bool(self._parked())

    def labels(self) -> list[str | None]:
        values = (name.partition("=")[2] for name in self.folder.matches("*=*"))
        return [None if value == DEFAULT_FOLDER else value for value in values]

    def settle(self) -> None:
        for backup_path, target in self._parked().items():
            self._move(
                backup_path, self._resting_place() if self.home.has(target) else target
            )

    def register_view(self) -> None:
        """Register the table as a SQL view, which reads the directory's contents at query time."""
        columns = (
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self.definition().schema
        )
        source = f"parquet.{quoted(self.folder.location)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier} AS SELECT {', '.join(columns)} FROM {source}"
        )

    def append_once(
        self, rows: DataFrame, batch_id: str, run: Run, *, rebalance: bool = False
    ) -> None:
        """Idempotently append the batch identified by ``batch_id`` to an existing table.

        The batch is fully staged before its files are moved into the table. A retry only moves the remaining files.
        """
        batch_path = f"{STAGED}/{self.name}/batch-{hashlib.sha256(batch_id.encode()).hexdigest()}"
        definition = self._next_definition(rows, widen=False)
        if not self.home.has(batch_path):
            temp_dir = self._new_folder()
            result = write_folder(
                align_to_schema(rows, definition.schema),
                definition,
                temp_dir.location,
                rebalance=rebalance,
            )
            temp_dir.create_file(
                _RECEIPT, json.dumps([list(result.labels), result.rows]).encode()
            )
            self._move(temp_dir.location, batch_path)

        staging_dir = Folder(self.spark, f"{self.home.location}/{batch_path}")
        for path in staging_dir.matches(
            "*=*/" * len(definition.layout.partition_by) + "*.parquet"
        ):
            self._move(f"{batch_path}/{path}", f"{self.name}/{path}")
        if staging_dir.has(_RECEIPT):
            latest_commit = self.log.latest()
            if latest_commit is None or latest_commit.notes.get("batch") != batch_id:
                self.log.record(
                    APPEND,
                    run.noting(batch=batch_id),
                    *json.loads(staging_dir.read_text(_RECEIPT)),
                )
            staging_dir.move(_RECEIPT, _LOGGED_RECEIPT)

    def _stored_definition(self) -> TableDefinition:
        if missing_paths := [
            path for path in self._parked().values() if not self.home.has(path)
        ]:
            raise InterruptedSwapError(
                f"{missing_paths} in {self.home.location} is being replaced, or its writer was killed"
            )
        metadata = pq.read_schema(
            pa.BufferReader(self.folder.read_bytes(_SCHEMA_FILE))
        ).metadata
        layout = {
            name: tuple(columns)
            for name, columns in json.loads(metadata[_LAYOUT_KEY]).items()
        }
        return TableDefinition(
            StructType.fromJson(json.loads(metadata[_SPARK_SCHEMA_KEY])),
            Layout(**layout),
        )

    def _read(
        self, definition: TableDefinition, partitions: Partitions | None
    ) -> DataFrame:
        return read_folder(self.spark, self.folder, definition, partitions)

    def _create(self, definition: TableDefinition) -> None:
        self._require_vacancy()
        self.folder.create_file(_SCHEMA_FILE, _serialize_schema(definition))

    def _widen(self, stored: TableDefinition, schema: StructType, run: Run) -> None:
        """Evolve the schema. Spark handles added columns and wider numerics on read; only casts to string need a rewrite."""
        retyped_columns = compare_schemas(stored.schema, schema).retyped
        if any(
            isinstance(schema[name].dataType, StringType) for name in retyped_columns
        ):
            self.rebuild(
                align_to_schema(self.read(), schema), Run(run.run_id, run.clock)
            )
            return
        temp_dir = self._new_folder()
        temp_dir.create_file(
            _SCHEMA_FILE, _serialize_schema(TableDefinition(schema, stored.layout))
        )
        self._swap(f"{temp_dir.location}/{_SCHEMA_FILE}", f"{self.name}/{_SCHEMA_FILE}")
        self._renew_view()

    def _insert(
        self, rows: DataFrame, definition: TableDefinition, rebalance: bool
    ) -> WriteResult:
        return write_folder(rows, definition, self.folder.location, rebalance=rebalance)

    def _take_over(self, staged: StagedWrite) -> None:
        if staged.replaces is None:
            self._take_over_whole(staged)
            return
        definition = staged.definition
        layout = staged.definition.layout
        # Several values can share the default partition, so copy its rows that are not being replaced into staging.
        unsafe_partitions = [
            values
            for values in map(labels_of, staged.replaces)
            if uses_default_partition(values[0])
        ]
        if unsafe_partitions:
            retained_df = self.read(
                {
                    (None, *sub_values) if sub_values else None
                    for _, *sub_values in unsafe_partitions
                }
            )
            retained_df = align_to_schema(
                retained_df.where(~layout.within(staged.replaces)), definition.schema
            )
            write_folder(retained_df, definition, staged.folder.location)
        for path in sorted({layout.path(partition) for partition in staged.replaces}):
            self._swap(f"{staged.folder.location}/{path}", f"{self.name}/{path}")

    def _take_over_whole(self, staged: StagedWrite) -> None:
        if not self.exists():
            self._require_vacancy()
        staged.folder.create_file(_SCHEMA_FILE, _serialize_schema(staged.definition))
        self._swap(staged.folder.location, self.name)
        self._renew_view()

    def _require_vacancy(self) -> None:
        if self.folder.matches("[!.]*"):
            raise NameConflictError(
                f"{self.folder.location} exists, but is no table of this warehouse"
            )

    def _renew_view(self) -> None:
        if self.spark.catalog.tableExists(self.identifier):
            self.register_view()

    def _swap(self, source: str, target: str) -> None:
        """Replace ``target`` with ``source``, or retire ``target`` if ``source`` does not exist.

        During the swap, the old data is kept at a backup path that encodes its original path, so it can be restored.
        """
        source_exists = self.home.has(source)
        target_exists = self.home.has(target)
        if source_exists and target_exists:
            backup_path = f"{PARKED}/{self.name}/{quote(target, safe='')}"
            self._move(target, backup_path)
            try:
                self._move(source, target)
            finally:
                self._move(
                    backup_path,
                    self._resting_place() if self.home.has(target) else target,
                )
        elif source_exists:
            self._move(source, target)
        elif target_exists:
            self._move(target, self._resting_place())

    def _parked(self) -> dict[str, str]:
        return {
            path: unquote(path.rpartition("/")[2])
            for path in self.home.matches(f"{PARKED}/{self.name}/*")
        }

    def _resting_place(self) -> str:
        return f"{RETIRED}/{self.name}/{uuid.uuid4().hex}"

    def _move(self, source: str, target: str) -> None:
        if not self.home.move(source, target):
            raise OSError(
                f"could not move {source} to {target} in {self.home.location}"
            )
