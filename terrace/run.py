"""Shared job utilities: run context and concurrent execution of independent Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Long histories are published in batches to limit shuffle disk usage and the work lost in a crash.
MONTHS_PER_BATCH = 12

# Commit metadata key for the lineage timestamp shared by all rows in a write.
LINEAGE_METADATA_KEY = "lineage_at"

_MAX_CONCURRENT_ACTIONS = 8


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single job execution. Its ``run_id`` and ``clock`` timestamp are added to the rows it writes.

    ``clock`` is also the cutoff for future-dated pickups, so pinning both makes a run reproducible.
    ``notes`` holds metadata recorded in the commit log of every table the run writes to.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: datetime = field(default_factory=utc_now)
    notes: Mapping[str, str] = field(default_factory=dict)

    def noting(self, **notes: object) -> Run:
        """Return a copy of this run with additional commit metadata."""
        return replace(
            self,
            notes={**self.notes, **{key: str(value) for key, value in notes.items()}},
        )

    def noting_lineage(self) -> Run:
        """Return a copy that records ``clock`` as the lineage timestamp of all written rows, saving readers a scan."""
        return self.noting(
            **{LINEAGE_METADATA_KEY: self.clock.replace(tzinfo=None).isoformat()}
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle task slots.

    Returns results in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
