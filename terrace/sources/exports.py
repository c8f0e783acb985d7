"""Reader for a directory of exported tables, each a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terrace.sources import schemas


@dataclass(frozen=True)
class ExportReader:
    """Reads the exported tables in ``folder``.

    Stored tables are read with explicit schemas, which pins their types and avoids schema
    inference. Source feed schemas are inferred because they differ between versions.
    """

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{table_name}.parquet")

    def feed(self) -> DataFrame:
        """Read the current source feed as one table, with each file's month in ``source_month``."""
        return self._read("trip_feed")

    def legacy_feed(self) -> DataFrame:
        """Read the legacy feed, which uses different column names and stores numbers as strings."""
        return self._read("trip_feed_legacy")

    def bronze(self) -> DataFrame:
        """Read trips as ingested, including duplicates and invalid rows."""
        return self._read("trips_bronze", schemas.BRONZE)

    def silver(self) -> DataFrame:
        """Read cleaned trips, deduplicated within each month."""
        return self._read("trips_silver", schemas.SILVER)

    def corrections(self) -> DataFrame:
        """Read late-arriving upserts and deletes for silver trips."""
        return self._read("trip_corrections", schemas.CORRECTIONS)

    def zones(self) -> DataFrame:
        """Read the lookup table of zone names and districts."""
        return self._read("zone_lookup", schemas.ZONES)

    def declared_checks(self) -> DataFrame:
        """Read the data quality check definitions for bronze."""
        return self._read("quality_checks", schemas.DECLARED_CHECKS)

    def snapshots(self) -> DataFrame:
        """Read the retained snapshots of multiple tables, with the data files each one references."""
        return self._read("table_snapshots", schemas.SNAPSHOTS)

    def file_listing(self) -> DataFrame:
        """Read the storage file listing for the tables in :meth:`snapshots`."""
        return self._read("warehouse_files", schemas.FILE_LISTING)
