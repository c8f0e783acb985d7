"""Tests comparing scaled sketches with exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrace.llm.fingerprints import (
    compare_texts,
    containment,
    containment_in_corpus,
    fingerprint,
    jaccard_similarity,
    merge_sketches,
    merge_sketches_by,
    sketch,
)
from terrace.sources.literals import literal_frame
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

LEFT, RIGHT = "left", "right"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = [word.decode().lower() for word in (text or "").encode().split()]
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def make_pairs_df(spark, *rows):
    return literal_frame(spark, rows, "left string, right string")


def test_full_sketch_keeps_all_shingles_and_scaled_sketch_keeps_hashes_below_threshold(
    spark,
):
    text_col = F.col("text")
    for row in (
        make_documents_df(spark, make_edge_case_rows())
        .select(text_col, sketch(text_col, fraction=1), sketch(text_col))
        .collect()
    ):
        assert len(row[1]) == len(shingles(row.text))
        assert row[2] == sorted(value for value in row[1] if value + 2**63 < 2**64 / 8)


def test_estimates_containment_between_texts_of_very_different_lengths(spark):
    book_words = generate_words(50_000, 1)
    quoting_text = " ".join(book_words[20_000:21_000] + generate_words(1000, 2))
    left_sketch = sketch(F.col(LEFT))
    right_sketch = sketch(F.col(RIGHT))
    containment_scores = (
        make_pairs_df(spark, (quoting_text, " ".join(book_words)))
        .select(
            containment(left_sketch, right_sketch),
            containment(right_sketch, left_sketch),
        )
        .first()
    )
    assert containment_scores == (
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.02, abs=0.007),
    )


def test_jaccard_similarity_of_equal_unrelated_and_empty_texts(spark):
    cases = {
        (generate_text(300, 1), generate_text(300, 1).upper()): 1.0,
        (generate_text(300, 1), generate_text(300, 2)): 0.0,
        (None, ""): 1.0,
        ("one", "one"): 1.0,
        ("one", "two"): 0.0,
        ("", generate_text(300, 1)): 0.0,
    }
    result_df = make_pairs_df(spark, *cases).select(
        "*", jaccard_similarity(fingerprint(F.col(LEFT)), fingerprint(F.col(RIGHT)))
    )
    assert {
        (left, right): similarity for left, right, similarity in result_df.collect()
    } == cases


def test_merged_sketch_represents_union_of_texts(spark):
    first_text = generate_text(2000, 1)
    second_text = generate_text(2000, 2)
    rows = [
        (1, first_text),
        (2, second_text),
        (3, f"{first_text} {generate_text(2000, 3)}"),
        (None, None),
    ]
    sketches_df = make_documents_df(spark, rows).withColumn(
        "hash", sketch(F.col("text"))
    )
    corpus_df = merge_sketches_by(sketches_df.filter("doc_id <= 2"), "hash")
    merged_sketch = (
        make_pairs_df(spark, (first_text, second_text))
        .select(merge_sketches(sketch(F.col(LEFT)), sketch(F.col(RIGHT))))
        .first()[0]
    )
    assert sorted(row.hash for row in corpus_df.collect()) == merged_sketch
    containment_by_id = dict(
        containment_in_corpus(sketches_df, corpus_df, "doc_id", "hash").collect()
    )
    assert containment_by_id == {
        1: 1.0,
        2: 1.0,
        3: pytest.approx(0.5, abs=0.08),
        None: None,
    }


def test_full_sketch_comparison_is_exact_and_sketches_each_text_once(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows).repartition(2))
    docs_df = docs_df.withColumns(
        {
            "draft": F.left("text", F.lit(100)),
            "Near_Draft": F.lit("stale"),
            "prints": F.lit(0),
        }
    )
    result_df = compare_texts(
        docs_df, ["draft"], keep=["doc_id", "a.b", "Near_Draft", "prints"], fraction=1
    )
    assert get_physical_plan(result_df).count("regexp_extract_all") == 2

    def compute_exact_scores(text):
        text_shingles = shingles(text)
        draft_shingles = shingles((text or "")[:100])
        return (
            (
                len(text_shingles & draft_shingles)
                / len(text_shingles | draft_shingles),
                len(text_shingles & draft_shingles) / len(text_shingles),
            )
            if text_shingles
            else (1.0, None)
        )

    actual = result_df.select(
        "doc_id", "`a.b`", "prints", "near_draft", "share_in_draft"
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, "a.b", 0, *compute_exact_scores(text)) for doc_id, text in rows
    )
    assert compare_texts(make_documents_df(spark, [])).collect() == []
