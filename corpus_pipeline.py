"""Prepare a text corpus: filter toxicity, deduplicate lines and documents, decontaminate, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of exported tables. All stages except
the last preserve their input columns, regardless of name. Documents with null or empty text pass through every stage
and produce no tokens. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py --data DIR --out DIR``. Rerun the same command to resume an interrupted run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.byte_bpe import encode_texts, load_byte_bpe
from terrace.llm.columns import pack_row
from terrace.llm.decontamination import Benchmark, drop_contaminated
from terrace.llm.line_dedup import remove_duplicate_lines
from terrace.llm.near_dedup import drop_near_duplicates
from terrace.llm.queries import RANK_FILE, read_table
from terrace.llm.stages import run_stages
from terrace.llm.toxicity import drop_toxic, fit_toxicity_model
from terrace.llm.vocabulary import resolve_tokenizer_path
from terrace.session import start_session
from terrace.sources.scratch import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled documents in ``sf_dir`` and drop the documents it classifies as toxic."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = remove_duplicate_lines(
        docs.select("doc_id", "text", pack_row(docs.drop("text")).alias("others"))
    )
    is_changed = F.col("n_removed") > 0
    other_cols = F.col("others")
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(
            other_cols["n_chars"]
        ),
    }
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        *(updated_cols.get(name, other_cols[name]).alias(name) for name in docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    tokenizer = load_byte_bpe(spark, resolve_tokenizer_path(RANK_FILE))
    return encode_texts(
        docs, tokenizer, keep=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the scratch directory."""
    *_, (_, encoded_df) = run_stages(
        spark, STAGES, sf_dir, scratch_folder(spark, "corpus")
    )
    return encoded_df


def main() -> None:
    """Run or resume the pipeline in the given output directory and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="the folder that gets a table per stage"
    )
    args = parser.parse_args()
    for name, stage_df in run_stages(
        start_session("corpus pipeline"), STAGES, args.data, args.out
    ):
        print(f"{name}: {stage_df.count()} documents")


if __name__ == "__main__":
    main()
