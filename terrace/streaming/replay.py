"""Replay a table through a streaming job to backfill a new job or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.sources.scratch import scratch_folder
from terrace.sources.storage import Folder
from terrace.streaming.inbox import FileStreamSource


def replay(
    df: DataFrame,
    start_job: Callable[[FileStreamSource], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Split ``df`` into several file deliveries and run a streaming job over them.

    Rows are assigned pseudo-randomly, so the job sees late rows and duplicates across batches. The job
    stops after the first half of the deliveries and restarts from its checkpoint for the rest.
    """
    folder = Folder(df.sparkSession, scratch_folder(df.sparkSession, "replay"))
    delivery_col = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_deliveries)
    )
    df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        f"{folder.location}/pending"
    )

    files_per_delivery = max(
        1,
        *(
            len(folder.matches(f"pending/delivery={n}/*.parquet"))
            for n in range(num_deliveries)
        ),
    )
    inbox = FileStreamSource(
        f"{folder.location}/inbox",
        df.schema,
        f"{folder.location}/checkpoint",
        files_per_delivery,
    )
    Folder(df.sparkSession, inbox.folder).create()
    for delivery_ids in (
        range(num_deliveries // 2),
        range(num_deliveries // 2, num_deliveries),
    ):
        for delivery_id in delivery_ids:
            if folder.has(f"pending/delivery={delivery_id}"):
                folder.move(
                    f"pending/delivery={delivery_id}", f"inbox/delivery-{delivery_id}"
                )
        start_job(inbox).awaitTermination()
