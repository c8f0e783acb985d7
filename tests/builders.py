"""Test data builders. Rows are valid by default, and keyword arguments override individual fields."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.run import Run
from terrace.sources import schemas
from terrace.sources.landing import MonthlyFiles
from terrace.sources.warehouse import Warehouse
from terrace.trips import SOURCE_ALIASES

NOON = datetime(2024, 1, 10, 12)
FIXED_NOW = datetime(2024, 7, 1)
RUN = Run("first", FIXED_NOW)
RERUN = Run("second", FIXED_NOW + timedelta(days=1))

_SOURCE_COLUMN_NAMES = {
    **{target: source for source, target in SOURCE_ALIASES.items()},
    "_partition_month": "source_month",
}


def trip(number: int = 0, month: str | None = "2024-01", **changes: object) -> dict:
    """Build a ten-minute trip with bronze and silver lineage columns. Each ``number`` gives a distinct key."""
    pickup = NOON + timedelta(hours=number)
    return {
        "vendor_id": 1,
        "pickup_ts": pickup,
        "dropoff_ts": pickup + timedelta(minutes=10),
        "passenger_count": 2,
        "trip_distance": 3.0,
        "rate_code_id": 1,
        "pickup_location_id": 7,
        "dropoff_location_id": 8,
        "payment_type": 1,
        "fare_amount": 12.0,
        "total_amount": 12.0,
        "_source_uri": "landing/file.parquet",
        "_run_id": "load",
        "_ingested_at": datetime(2024, 2, 1),
        "_partition_month": month,
        "_silver_run_id": "promotion",
        "_silver_at": datetime(2024, 2, 2),
        **changes,
    }


def delivered(row: dict) -> dict:
    """Return the trip with the source feed's column names."""
    return {
        "Airport_fee": row.get("airport_fee"),
        **{_SOURCE_COLUMN_NAMES.get(name, name): v for name, v in row.items()},
    }


def make_change(
    change_id: int, kind: str | None, number: int = 0, day: int = 1, **changes: object
) -> dict:
    """Build a correction for ``trip(number)`` dated the given ``day`` of March 2024."""
    return trip(
        number,
        change_id=change_id,
        change_kind=kind,
        changed_at=datetime(2024, 3, day),
        **changes,
    )


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table with ``schema``. Extra keys are ignored and missing ones become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from dicts, or from tuples in the column order of ``schema``."""
    column_names = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet_file(path: Path, rows: Iterable[dict], schema: str) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_monthly_files(
    folder: Path, trips_by_month: Mapping[str, list[dict]]
) -> MonthlyFiles:
    """Write one file of trips per month in the source feed's format."""
    schema = schemas.FEED.replace(",\n    source_month string", "")
    for month, trips in trips_by_month.items():
        write_parquet_file(
            folder / f"trips_{month}.parquet", map(delivered, trips), schema
        )
    return MonthlyFiles(f"{folder}/trips_{{month}}.parquet")


def make_warehouse(spark: SparkSession, folder: Path) -> Warehouse:
    """Create an empty warehouse with a unique namespace for test isolation."""
    return Warehouse(spark, str(folder), f"test_{uuid.uuid4().hex}")


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Simulate a restart without a metastore by dropping the views and reopening the warehouse from its files."""
    for name in warehouse.table_names():
        warehouse.spark.sql(f"DROP VIEW IF EXISTS {warehouse.namespace}.{name}")
    return Warehouse(warehouse.spark, warehouse.location, warehouse.namespace)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]
