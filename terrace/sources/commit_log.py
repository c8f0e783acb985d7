"""Table audit log: an append-only JSON table with one row per successful write.

Each entry is a small, immutable file added after the write succeeds. The log is informational
only: table reads and writes do not depend on it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from terrace.run import Run, utc_now
from terrace.sources.literals import empty_frame
from terrace.sources.storage import Folder

# Commit kinds. A merge modifies some rows in its partitions; a compaction leaves all rows unchanged.
CREATE = "create"
APPEND = "append"
REPLACE = "replace"
REBUILD = "rebuild"
MERGE = "merge"
COMPACT = "compact"

_AUDIT_COLUMNS = """
    commit_number bigint, kind string, run_id string, committed_at timestamp_ntz, partitions array<string>,
    added_rows bigint, removed_rows bigint, table_rows bigint, notes map<string, string>
"""


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write. ``table_rows`` is the net row count across all logged writes."""

    commit_number: int
    kind: str
    run_id: str
    committed_at: str
    partitions: list[str | None]
    added_rows: int
    removed_rows: int
    table_rows: int
    notes: dict[str, str]


class CommitLog:
    """Reads and appends to the commit log stored in a directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._counted = 0
        self.location = self._folder.location

    def count(self) -> int:
        """Count commits by exponential search from the cached count, avoiding a directory listing."""
        commit_count = self._counted
        while self._folder.has(_file_name(commit_count + 1)):
            step = 1
            while self._folder.has(_file_name(commit_count + 2 * step)):
                step *= 2
            commit_count += step
        self._counted = commit_count
        return commit_count

    def read(self) -> DataFrame:
        """Return all commits as a DataFrame."""
        if self.count() == 0:
            return empty_frame(self._spark, _AUDIT_COLUMNS)
        return self._spark.read.schema(_AUDIT_COLUMNS).json(self.location)

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        commit_number = self.count()
        return (
            Commit(**json.loads(self._folder.read_text(_file_name(commit_number))))
            if commit_number
            else None
        )

    def record(
        self,
        kind: str,
        run: Run,
        partition_values: Iterable[str | None] = (),
        added_rows: int = 0,
        removed_rows: int = 0,
    ) -> Commit:
        """Append and return the commit entry for a successful write."""
        previous = self.latest()
        previous_number, previous_row_count = (
            (previous.commit_number, previous.table_rows) if previous else (0, 0)
        )
        commit = Commit(
            commit_number=previous_number + 1,
            kind=kind,
            run_id=run.run_id,
            committed_at=utc_now().isoformat(),
            partitions=sorted(set(partition_values), key=str),
            added_rows=added_rows,
            removed_rows=removed_rows,
            table_rows=previous_row_count + added_rows - removed_rows,
            notes=dict(run.notes),
        )
        self.add(commit)
        return commit

    def add(self, commit: Commit) -> None:
        """Write a commit entry. Existing entries are never overwritten."""
        if not self._folder.create_file(
            _file_name(commit.commit_number), f"{json.dumps(asdict(commit))}\n".encode()
        ):
            raise FileExistsError(
                f"commit {commit.commit_number} already exists in {self.location}"
            )


def _file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
