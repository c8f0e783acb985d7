"""Tests for the language and toxicity classifiers on held-out data, and for training sample limits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from terrace.llm.language_id import fit_language_model, identify_languages
from terrace.llm.sampling import SampleBound, sample_texts
from terrace.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from terrace.sources.literals import literal_frame
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

# Synthetic languages. The first two share an alphabet, so only longer n-grams can distinguish them.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ba de ki lo mu".split(),
    "bb": "ab ed ik ol um".split(),
    "cc": "жа ло ми ну".split(),
}

# Synthetic insults.
TOXIC_WORDS = "grobnik snarfle twerp blighter muckworm".split()

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_multilingual_rows(
    start_id: int, num_rows: int, num_words: int
) -> list[tuple]:
    languages = [list(SYLLABLES_BY_LANGUAGE)[n % 3] for n in range(num_rows)]
    return [
        (
            start_id + n,
            generate_text(num_words, start_id + n, SYLLABLES_BY_LANGUAGE[lang]),
            lang,
        )
        for n, lang in enumerate(languages)
    ]


def comment(doc_id: int) -> tuple[int, str]:
    """Generate a (doc_id, text) row, inserting toxic words when doc_id is a multiple of 5."""
    rng = random.Random(doc_id)
    words = generate_words(rng.randint(10, 200), doc_id)
    for _ in range(0 if doc_id % 5 else 2 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS).title() + "!")
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def language_model(spark):
    edge_case_rows = [
        (900, None, "aa"),
        (901, "123", "bb"),
        (902, "ba de", None),
        (None, "ba de", "zz"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            literal_frame(
                spark,
                generate_multilingual_rows(0, 90, 40) * 2 + edge_case_rows,
                LABELLED_SCHEMA,
            )
        )
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    near_duplicates = [
        (1000 + 5 * n, f"{comment(5)[1]} harmless {n}") for n in range(100)
    ]
    rows = [*map(comment, range(400)), *near_duplicates]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (1, None),
        (None, 1),
        (9000, 0),
        (7777, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    return fit_toxicity_model(
        docs_df, literal_frame(spark, labels, "doc_id long, toxic int")
    )


def test_identifies_languages_of_held_out_documents(spark, language_model):
    held_out_df = literal_frame(
        spark, generate_multilingual_rows(1000, 60, 6), LABELLED_SCHEMA
    )
    rows = identify_languages(held_out_df, language_model, keep=["lang"]).collect()
    assert all(row.lang == row.lang_pred and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, language_model
):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3"),
        (2, "0" * 600_000 + generate_text(50, 1, SYLLABLES_BY_LANGUAGE["cc"])),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = identify_languages(docs_df, language_model, keep=docs_df.columns).collect()
    assert len(actual) == len(rows) and actual[-1].lang_pred == "cc"
    assert [(row.doc_id, row.score) for row in actual if row.lang_pred == "und"] == [
        (doc_id, 0.0) for doc_id in (9000, 9001, 9002, 9003, 1)
    ]


def test_scores_toxicity_of_held_out_documents(spark, toxicity_model):
    rows = score_toxicity(
        make_documents_df(spark, map(comment, range(2000, 2200))), toxicity_model
    ).collect()
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id % 5 == 0)
        for doc_id, score in rows
    )


def test_only_toxic_rows_are_dropped(spark, toxicity_model):
    clean_rows = [*make_edge_case_rows(), (1, "harmless harmless harmless")]
    toxic_suffix_row = (2, f"{generate_text(3000, 1)} {' '.join(TOXIC_WORDS * 10)}")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, comment(3000), toxic_suffix_row])
    )
    assert to_multiset(drop_toxic(docs_df, toxicity_model).collect()) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    )


def test_models_without_training_examples_default_to_undetermined_and_non_toxic(spark):
    docs_df = make_documents_df(spark, [comment(5)])
    untrained_model = fit_language_model(
        docs_df.withColumn("lang", F.lit(None).cast("string"))
    )
    assert identify_languages(docs_df, untrained_model).collect() == [(5, "und", 0.0)]
    assert (
        drop_toxic(
            docs_df, fit_toxicity_model(docs_df, docs_df.withColumn("toxic", F.lit(0)))
        ).count()
        == 1
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [
        (n, f"text {n:05d}", "rare" if n < 5 else "common") for n in range(3000)
    ] + [(-1, "x" * 5000, "rare")]
    df = literal_frame(spark, rows, LABELLED_SCHEMA)

    def sample(source_df, bound):
        return sample_texts(
            source_df,
            source_df,
            bound,
            id_column="doc_id",
            text_column="text",
            label_column="lang",
        )

    texts, labels = sample(df, SampleBound(rows=100, text_bytes=4000))
    assert (labels.count("common"), labels.count("rare")) == (50, 5)
    assert sample(df.repartition(3), SampleBound(rows=100, text_bytes=4000)) == (
        texts,
        labels,
    )
    assert sample(df, SampleBound(rows=100, text_bytes=400))[1].count("common") == 20
