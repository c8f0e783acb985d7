"""A file stream source that processes incoming files in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terrace.sources.storage import Folder

DEFAULT_FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest one, which could skip files moved in late.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its unique name.

    After a failure Spark replays the last batch with the same ``name``, so batch writes
    must be idempotent. The name is unique across all batches of all streams.
    """

    rows: DataFrame
    name: str


@dataclass(frozen=True)
class FileStreamSource:
    """One job's streaming source for Parquet files in ``folder`` and its subdirectories.

    :param checkpoint: checkpoint location that tracks processed files. Must be unique to the job.
    :param files_per_batch: maximum number of files per micro-batch; the rest are left for later batches.
    :param poll_every: trigger interval such as ``"1 minute"`` for a long-running job. By default the job
        stops after processing all files available at startup.
    """

    folder: str
    schema: StructType | str
    checkpoint: str
    files_per_batch: int = DEFAULT_FILES_PER_BATCH
    poll_every: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the files as a streaming DataFrame with the declared schema."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _UNLIMITED_FILE_AGE,
        }
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(self.folder)
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[MicroBatch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each batch of ``stream_df``, which derives from :meth:`stream`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(stream_df.sparkSession, self.checkpoint).read_text("metadata")
            )["id"]
            write_batch(MicroBatch(batch_df, f"{query_id}#{batch_id}"))

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
