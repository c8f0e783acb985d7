"""Tests for the corpus queries and pipeline on exported, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrace.llm import queries, reference_sql
from terrace.llm.byte_bpe import decode_ids, load_byte_bpe
from terrace.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_tables_equal, create_duckdb_session
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    to_multiset,
    get_physical_plan,
    generate_text,
)

TABLES = ("documents", "labels", "benchmark", "pages")

REFERENCE_SQL_BY_QUERY = {
    queries.archived_pages: reference_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: reference_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_documents: reference_sql.NEAR_DUPLICATE_DOCUMENTS,
}
OTHER_QUERIES = (
    queries.deduplicated_lines,
    queries.token_round_trip,
    queries.page_main_texts,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.document_token_counts,
    corpus_pipeline.run,
)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = (
        create_duckdb_session(sample_dir)
        .sql(REFERENCE_SQL_BY_QUERY[query])
        .to_arrow_table()
    )
    assert_tables_equal(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("query", [*REFERENCE_SQL_BY_QUERY, *OTHER_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_token_round_trip_preserves_every_document(spark, sample_dir):
    digests = dict(
        queries.token_round_trip(spark, sample_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert digests == {
        doc_id: sha256(text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "fold", "folds"),
    [
        (queries.predicted_languages, "documents", "lang", "lang_pred", 2, 4),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0, 5),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, table, label, prediction, fold, folds
):
    labels_by_id = read_column_by_id(sample_dir, table, label)
    rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [
        row[prediction] == labels_by_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_pipeline_applies_every_stage(spark, tmp_path: Path):
    # All texts are synthetic, including the toxic word.
    clean_docs = {doc_id: generate_text(80, doc_id) for doc_id in range(60)}
    toxic_docs = {
        doc_id: f"{generate_text(40, doc_id)} grobnik {generate_text(9, -doc_id - 1000)} grobnik"
        for doc_id in range(60, 80)
    }
    benchmark_text = generate_text(20, 500)
    unique_line = generate_text(20, 501)
    edge_case_docs = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(50_000, 502)], 200)
    ) | {None: generate_text(20, 503)}
    dropped_docs = {
        100: clean_docs[1],
        101: f"{clean_docs[2]} and more",
        102: f"{generate_text(50, 504)} {benchmark_text}",
    }
    rows = [
        *(clean_docs | toxic_docs | edge_case_docs | dropped_docs).items(),
        (103, f"{clean_docs[3]}!\n{unique_line}"),
        (4, clean_docs[4]),
    ]

    ids, texts = zip(*rows)
    extra_columns = {name: [name] * len(rows) for name in CONFLICTING_COLUMN_NAMES}
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": [text and len(text) or 0 for text in texts],
            **extra_columns,
        },
        "labels": {
            "doc_id": range(80),
            "toxic": [int(doc_id in toxic_docs) for doc_id in range(80)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    text = decode_ids(
        F.col("token_ids"),
        load_byte_bpe(spark, resolve_tokenizer_path(queries.RANK_FILE)),
    ).cast("string")
    expected = [
        (doc_id, text or "")
        for doc_id, text in (clean_docs | edge_case_docs | {103: unique_line}).items()
    ]
    actual = result_df.select("doc_id", text, "n_chars", "n_removed", "`a.b`").collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, len(text), "n_removed", "a.b") for doc_id, text in expected
    )
