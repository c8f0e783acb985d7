"""SparkSession setup for the CLI. Library functions use the session supplied by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Sizing (memory, executors, shuffle partitions) is left to the cluster.
SESSION_SETTINGS = {
    # Jobs run unattended, and the event log has the same metrics as the UI.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and micro-batches reuse the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming jobs checkpoint intermediate results in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    app_name: str,
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`SESSION_SETTINGS`, applying ``settings`` as overrides."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
