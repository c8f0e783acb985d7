"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.columns import text_or_empty
from terrace.operators.bounded import collect_small

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleBound:
    """Maximum rows and bytes of text in a training sample. Both limits are split equally across labels."""

    rows: int
    text_bytes: int


def sample_ids(
    labels: DataFrame, id_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(id, label)`` pairs by id hash, which is returned as ``draw``.

    Each label gets an equal quota, ``1 / n_labels`` of the limit. Rows with a null id or label are excluded.
    """
    pairs = labels.select(
        named(id_column).alias("id"), named(label_column).alias("label")
    ).dropna()
    counts = dict(collect_small(pairs.groupBy("label").count()))
    row_quota = max_rows // max(len(counts), 1)
    # Downsample each label to twice its quota first, so that no task has to rank all rows of a common label.
    cutoffs = F.create_map(
        *(
            F.lit(x)
            for label, n in counts.items()
            for x in (label, 2 * row_quota / n * _HASH_RANGE)
        )
    )
    hashed = pairs.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE)))
    downsampled = (
        hashed.filter(F.col("draw") < cutoffs[F.col("label")]).distinct()
        if counts
        else hashed
    )
    ranked = downsampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    )
    return ranked.filter(F.col("rank") <= row_quota).select(
        "id", "label", "draw", F.lit(len(counts)).alias("n_labels")
    )


def sample_texts(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleBound,
    *,
    id_column: str,
    text_column: str,
    label_column: str,
) -> tuple[list[bytes], list]:
    """Collect untruncated UTF-8 texts and their labels within ``limits``, in an order independent of partitioning.

    Empty texts carry no training signal and are excluded, as is any text larger than its label's byte quota.
    """
    sampled_ids = F.broadcast(sample_ids(labels, id_column, label_column, limits.rows))
    texts = docs.select(
        named(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    byte_quota = F.try_divide(F.lit(limits.text_bytes), "n_labels")
    eligible = texts.join(sampled_ids, "id").filter(
        F.length("text").between(1, byte_quota)
    )
    deduplicated = eligible.groupBy("label", "draw", "id", "n_labels").agg(
        F.min("text").alias("text")
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw", "id")
    )
    sample = (
        deduplicated.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= byte_quota)
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["text"].to_pylist(), sample["label"].to_pylist()
