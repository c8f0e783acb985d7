"""Run a corpus through checkpointed stages, so that an interrupted run loses at most one stage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from terrace.llm.queries import read_table
from terrace.sources.storage import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

# Records the input and the stages that produced a checkpoint. Stored beside its data files; Spark's readers skip it.
_PROVENANCE_FILE = "_origin.json"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Apply ``stages`` in order to the ``documents`` table in ``data_dir``, yielding each stage's name and output.

    Output is written to a temporary directory and renamed to ``<output_dir>/<name>`` once complete. Existing
    checkpoints are reused, so the input must not change before a run is resumed. An existing directory produced
    from a different input path or different stages raises ``FileExistsError``. Nothing is overwritten or deleted.
    """
    output_root = Folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    lineage = [Folder(spark, data_dir).location]
    for name, stage in stages:
        lineage.append(name)
        provenance = json.dumps(lineage)
        if not output_root.has(name):
            temp_dir = Folder(
                spark, f"{output_root.location}/{name}-{uuid.uuid4().hex}.open"
            )
            stage(spark, docs, data_dir).write.parquet(temp_dir.location)
            temp_dir.create_file(_PROVENANCE_FILE, provenance.encode())
            if not output_root.move(temp_dir.location, name):
                raise OSError(f"could not move {temp_dir.location} to {name}")
        checkpoint_dir = Folder(spark, f"{output_root.location}/{name}")
        if (
            not checkpoint_dir.has(_PROVENANCE_FILE)
            or checkpoint_dir.read_text(_PROVENANCE_FILE) != provenance
        ):
            raise FileExistsError(
                f"{checkpoint_dir.location} exists, but is not the result of {provenance}"
            )
        docs = spark.read.parquet(checkpoint_dir.location)
        yield name, docs
