"""Shared scratch space, so that intermediate results survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory for local sessions. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="terrace-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_local_folder().name}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the scratch space."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch space and return it with its lineage truncated."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return frame.checkpoint()
