"""A storage-independent table interface for the write-audit-publish pattern.

New rows for a month are first written to a staging directory, where they can be validated before they are
published. A job that fails before publishing leaves the month unchanged.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.operators.schema import agreed_schema, align_to_schema
from terrace.run import Run
from terrace.sources.commit_log import (
    APPEND,
    CREATE,
    REBUILD,
    REPLACE,
    Commit,
    CommitLog,
)
from terrace.sources.layout import (
    TableDefinition,
    Layout,
    LayoutError,
    Partitions,
    labels_of,
)
from terrace.sources.staging import StagedWrite, WriteResult, write_folder
from terrace.sources.storage import Folder

# These directories sit alongside a namespace's tables and have one subdirectory per table.
STAGED, COMMITS = "_staged", "_commits"


class MissingTableError(LookupError):
    """The table has not been written yet."""


class Table(ABC):
    """A stored table that supports a single writer at a time. ``identifier`` is its SQL name.

    ``layout`` applies when a write creates the table; later writes keep the stored layout. Writes take
    two options:

    ``widen``
        allow schema evolution, see :func:`terrace.operators.schema.agreed_schema`;
    ``rebalance``
        shuffle by the partition columns first, to avoid writing one small file per task and
        partition. Spark splits a large partition across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        identifier: str,
        name: str,
        home: Folder,
        layout: Layout,
    ):
        self.spark = spark
        self.identifier = identifier
        self.name = name
        self.home = home
        self.log = CommitLog(spark, f"{home.location}/{COMMITS}/{name}")
        self._first_layout = layout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. This has no side effects and never treats an error as a missing table."""

    @abstractmethod
    def labels(self) -> list[str | None]:
        """Return the values of the non-empty top-level partitions."""

    @abstractmethod
    def settle(self) -> None:
        """Recover from a writer that was killed while publishing. Jobs that rewrite stored rows call this first."""

    @abstractmethod
    def _stored_definition(self) -> TableDefinition: ...

    @abstractmethod
    def _read(
        self, definition: TableDefinition, partitions: Partitions | None
    ) -> DataFrame: ...

    @abstractmethod
    def _create(self, definition: TableDefinition) -> None: ...

    @abstractmethod
    def _widen(self, stored: TableDefinition, schema: StructType, run: Run) -> None: ...

    @abstractmethod
    def _insert(
        self, rows: DataFrame, definition: TableDefinition, rebalance: bool
    ) -> WriteResult: ...

    @abstractmethod
    def _take_over(self, staged: StagedWrite) -> None: ...

    def definition(self) -> TableDefinition:
        """Return the table's schema and layout."""
        if not self.exists():
            raise MissingTableError(
                f"the table {self.identifier} has not been written yet"
            )
        return self._stored_definition()

    def layout(self) -> Layout:
        """Return the layout that the next write will use."""
        return self._stored_definition().layout if self.exists() else self._first_layout

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. Evaluate the DataFrame before its data is overwritten."""
        definition = self.definition()
        if partitions is not None:
            self._require_partitions(definition)
        return self._read(definition, partitions)

    def create_if_absent(self, schema: StructType, run: Run) -> None:
        """Create an empty table if none exists, so that it can be read before any data arrives."""
        self.settle()
        if not self.exists():
            self._create(TableDefinition(schema.toNullable(), self._first_layout))
            self.log.record(CREATE, run)

    def append(
        self, rows: DataFrame, run: Run, *, widen: bool = False, rebalance: bool = False
    ) -> Commit:
        """Append ``rows``, creating the table if it does not exist. Columns are matched by name."""
        definition = self._next_definition(rows, widen)
        self._make_room(definition, run)
        result = self._insert(
            align_to_schema(rows, definition.schema), definition, rebalance
        )
        return self.log.record(APPEND, run, result.labels, result.rows)

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions,
        run: Run,
        *,
        widen: bool = False,
        rebalance: bool = False,
        kind: str = REPLACE,
    ) -> Commit:
        """Overwrite ``partitions`` with ``rows``. A partition that receives no rows is emptied."""
        return self.publish(
            self.stage(rows, partitions, widen=widen, rebalance=rebalance),
            run,
            kind=kind,
        )

    def rebuild(self, rows: DataFrame, run: Run) -> Commit:
        """Overwrite the whole table, including its schema, with ``rows``."""
        return self.publish(self.stage(rows, partitions=None), run)

    def stage(
        self,
        rows: DataFrame,
        partitions: Partitions | None,
        *,
        widen: bool = False,
        rebalance: bool = False,
        layout: Layout | None = None,
    ) -> StagedWrite:
        """Stage new data for ``partitions`` without publishing it.

        If ``partitions`` is ``None``, the rows will replace the whole table. Only then may they
        have an arbitrary schema or a new ``layout``.
        """
        staging_dir = self._new_folder()
        if partitions is None:
            self.settle()
            definition = TableDefinition(
                rows.schema.toNullable(), layout or self.layout()
            )
            result = write_folder(
                rows, definition, staging_dir.location, rebalance=rebalance
            )
            return StagedWrite(self.spark, staging_dir, definition, None, result)

        if layout is not None:
            raise LayoutError(f"only a rebuild may change the layout of {self.name}")
        definition = self._next_definition(rows, widen)
        self._require_partitions(definition)
        rows = align_to_schema(rows, definition.schema)
        result = write_folder(
            rows,
            definition,
            staging_dir.location,
            rebalance=rebalance,
            expected=partitions,
        )
        if result.strays:
            raise LayoutError(
                f"{result.strays} row(s) lie outside the partitions of {self.name} to replace"
            )
        return StagedWrite(
            self.spark, staging_dir, definition, frozenset(partitions), result
        )

    def publish(
        self,
        staged: StagedWrite,
        run: Run,
        *,
        kind: str | None = None,
        removed_rows: int | None = None,
    ) -> Commit:
        """Publish a staged write, overwriting its target and creating the table if it does not exist.

        :param kind: the operation to record in the commit log, if not a plain replace or rebuild.
        :param removed_rows: the number of rows being overwritten, if the caller has already counted them.
        """
        self.settle()
        stored = self._stored_definition() if self.exists() else None
        stored_values = self.labels() if stored and stored.replaceable_by else []
        if staged.replaces is None:
            partition_values = {*stored_values, *staged.written.labels}
            may_remove_rows = stored
            kind = kind or REBUILD
        else:
            partition_values = {
                labels_of(partition)[0] for partition in staged.replaces
            }
            kind = kind or REPLACE
            may_remove_rows = (
                not partition_values.isdisjoint(stored_values) or None in stored_values
            )
            self._make_room(staged.definition, run)
        if removed_rows is None:
            removed_rows = self.read(staged.replaces).count() if may_remove_rows else 0
        self._take_over(staged)
        return self.log.record(
            kind, run, partition_values, staged.written.rows, removed_rows
        )

    def _next_definition(self, rows: DataFrame, widen: bool) -> TableDefinition:
        """Resolve the schema and layout for writing ``rows`` to the table."""
        self.settle()
        if not self.exists():
            return TableDefinition(rows.schema.toNullable(), self._first_layout)
        stored = self._stored_definition()
        return TableDefinition(
            agreed_schema(stored.schema, rows.schema, widen=widen), stored.layout
        )

    def _make_room(self, definition: TableDefinition, run: Run) -> None:
        """Create the table, or evolve its schema to include the columns of ``definition``."""
        if not self.exists():
            self._create(definition)
            return
        stored = self._stored_definition()
        schema = agreed_schema(stored.schema, definition.schema, widen=True)
        if schema.simpleString() != stored.schema.simpleString():
            self._widen(stored, schema, run)

    def _new_folder(self) -> Folder:
        return Folder(
            self.spark, f"{self.home.location}/{STAGED}/{self.name}/{uuid.uuid4().hex}"
        )

    def _require_partitions(self, definition: TableDefinition) -> None:
        if definition.replaceable_by is None:
            raise LayoutError(f"{self.name} is not partitioned by a text column")
