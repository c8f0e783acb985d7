"""Access to the bronze, silver, gold and violations tables of a trip warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from terrace.functions.values import quoted
from terrace.sources.catalog import CatalogTable, create_namespace
from terrace.sources.folder_table import FolderTable
from terrace.sources.layout import Layout
from terrace.sources.storage import Folder
from terrace.sources.table import Table
from terrace.trips import MONTH_COL, PICKUP_DAY

MONTHLY_LAYOUT = Layout(partition_by=(MONTH_COL,))
# For streaming merge targets. A trip's key determines its day, so a micro-batch rewrites days instead of months.
DAILY_LAYOUT = Layout(partition_by=(MONTH_COL, PICKUP_DAY))
UNPARTITIONED_LAYOUT = Layout()
DEFAULT_NAMESPACE = "trips"


@dataclass(frozen=True)
class TableNames:
    """Table names for each layer of the warehouse."""

    bronze: str = "trips_bronze"
    silver: str = "trips_silver"
    revenue: str = "zone_revenue"
    durations: str = "zone_duration_percentiles"
    violations: str = "gate_violations"


class Warehouse:
    """A namespace of tables, which is created if it does not exist.

    By default, tables are Parquet directories under ``<location>/<namespace>``. With a ``catalog``, they are catalog
    tables named ``<catalog>.<namespace>.<name>``, and the directory only holds staged data and commit logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = DEFAULT_NAMESPACE,
        *,
        catalog: str | None = None,
        names: TableNames = TableNames(),
    ):
        self.spark = spark
        self.location = location
        self.namespace = namespace
        self.catalog = catalog
        self.names = names
        self.identifier = ".".join(
            quoted(part) for part in (catalog, namespace) if part
        )
        self._folder = Folder(
            spark, "/".join(part for part in (location, catalog, namespace) if part)
        )
        if catalog:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.identifier}")
        else:
            create_namespace(spark, namespace, self._folder)

    def table(self, name: str, layout: Layout = MONTHLY_LAYOUT) -> Table:
        """Return the named table. ``layout`` only applies to the write that creates it."""
        table_cls = CatalogTable if self.catalog else FolderTable
        return table_cls(
            self.spark, f"{self.identifier}.{quoted(name)}", name, self._folder, layout
        )

    def folder_table(self, name: str, layout: Layout = MONTHLY_LAYOUT) -> FolderTable:
        """Like :meth:`table`, but for jobs that need direct file access, which catalog tables do not allow."""
        if self.catalog:
            raise ValueError(
                f"this job needs {name} to be a folder, not a table of the catalog {self.catalog}"
            )
        return self.table(name, layout)

    def table_names(self) -> list[str]:
        """Return the names of the existing tables."""
        if self.catalog:
            tables = self.spark.catalog.listTables(self.identifier)
            return sorted(table.name for table in tables if not table.isTemporary)
        return [
            name for name in self._folder.matches("[!_]*") if self.table(name).exists()
        ]

    def register_views(self) -> None:
        """Register each table as the SQL view ``<namespace>.<name>``. Catalog tables are already queryable."""
        for name in () if self.catalog else self.table_names():
            self.folder_table(name).register_view()

    @cached_property
    def bronze(self) -> Table:
        """Raw trips with conformed column names and lineage columns."""
        return self.table(self.names.bronze)

    @cached_property
    def silver(self) -> Table:
        """Typed, valid trips, deduplicated within each month, for months that passed the quality gate."""
        return self.table(self.names.silver)

    @cached_property
    def revenue(self) -> Table:
        """Gold: trips and revenue per pickup zone and month."""
        return self.table(self.names.revenue)

    @cached_property
    def durations(self) -> Table:
        """Gold: duration percentiles per pickup zone and month."""
        return self.table(self.names.durations)

    @cached_property
    def violations(self) -> Table:
        """All quality gate violations that have blocked a month from being published to silver."""
        return self.table(self.names.violations)
