"""Corpus queries that take ``(spark, data_dir)`` and run an operator over a full exported table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.byte_bpe import load_byte_bpe, round_trip
from terrace.llm.decontamination import Benchmark, find_contamination
from terrace.llm.html.extraction import extract_main_text, general_extractor
from terrace.llm.language_id import fit_language_model, identify_languages
from terrace.llm.line_dedup import remove_duplicate_lines
from terrace.llm.minhash import MinHash
from terrace.llm.near_dedup import near_duplicate_groups
from terrace.llm.token_counts import count_tokens, load_token_counter
from terrace.llm.toxicity import fit_toxicity_model, score_toxicity
from terrace.llm.vocabulary import resolve_tokenizer_path
from terrace.llm.warc import read_archive, write_archive
from terrace.sources.scratch import scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTED_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Exported pages have no capture timestamp, so use a fixed one.
CAPTURED_AT = datetime(2024, 7, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line exactly or differ from it by one character."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenizer = load_byte_bpe(spark, resolve_tokenizer_path(RANK_FILE))
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"), general_extractor())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch storage, then read back the record metadata."""
    location = scratch_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), location, CAPTURED_AT)
    records = read_archive(spark, location)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    scores = score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a 1,024-token context window."""
    counter = load_token_counter(spark, resolve_tokenizer_path(COUNTED_TOKENIZER))
    return count_tokens(
        read_table(spark, data_dir, "documents"), counter, CONTEXT_TOKENS
    )
