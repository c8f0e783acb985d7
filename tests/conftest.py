"""Shared fixtures for the Spark session and directories of exported tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from terrace.operators import joins
from terrace.session import start_session
from terrace.sources.warehouse import Warehouse
from tests.awkward_exports import write_edge_case_exports
from tests.builders import make_warehouse
from tests.comparing import create_duckdb_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session with task retries, in a daylight saving time zone to expose time zone bugs."""
    spark_conf = {
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return make_warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample exports."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case exports with nulls, NaN, ties, duplicates and malformed labels."""
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of exports with no rows."""
    return write_edge_case_exports(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty export directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def duckdb_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB session loaded with the tables in ``data_dir``."""
    return create_duckdb_session(data_dir)


@pytest.fixture(params=["small", "large"])
def delivery_size(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default broadcast threshold, then as if every delivery exceeded it."""
    if request.param == "large":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
