"""Tests comparing the FM-index and benchmark decontamination with brute-force scans."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
    replace_spans,
)
from terrace.llm.fm_index import END, FmIndex
from terrace.sources.literals import literal_frame
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def make_benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(
        literal_frame(spark, items, "item_id long, text string"), **options
    )


def compute_expected_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(tokenize(item_text)), 10)
        ngrams = {
            tuple(tokenize(item_text)[start : start + ngram_size])
            for start in range(len(tokenize(item_text)) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    text=st.builds(
        lambda segment, repeats: segment * repeats,
        st.lists(st.integers(1, 3), max_size=40),
        st.integers(1, 6),
    ),
    phrases=st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), max_size=6),
    step=st.integers(1, 20),
)
def test_index_finds_every_occurrence(text, phrases, step):
    padded_phrases = np.array(
        [phrase + [END] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    actual = zip(*FmIndex(np.array(text, np.int32), step).occurrences(padded_phrases))
    expected = [
        (n, start)
        for n, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_matches_brute_force_scan_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(1)
    passages = {item_id: generate_words(25, item_id) for item_id in (2, 10, 31, 4)}
    items = [(item_id, " ".join(passage)) for item_id, passage in passages.items()]
    items += [
        (7, items[0][1]),
        items[1],
        (8, "Été 夏"),
        (None, "one"),
        (5, None),
        (6, "?!"),
        (9, "ha " * 12),
    ]

    def generate_overlapping_text() -> str:
        excerpts = [
            rng.choice(list(passages.values()))[rng.randint(0, 12) :][
                : rng.randint(8, 14)
            ]
            for _ in range(3)
        ]
        return " ".join(
            rng.choice([" ", ", ", "_"]).join(excerpt).upper() for excerpt in excerpts
        )

    split_passage_rows = [
        (100, " ".join(passages[4][:6])),
        (101, " ".join(passages[4][6:12])),
    ]
    rows = [
        *((n, generate_overlapping_text()) for n in range(40)),
        *split_passage_rows,
        (102, "ha " * 5000),
        (103, "Été 夏"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark = make_benchmark(spark, items, block_bytes=block_bytes)
    expected = [
        (doc_id, *compute_expected_overlap(text, items)) for doc_id, text in rows
    ]

    result_df = find_contamination(
        docs_df, benchmark, keep=docs_df.columns, shard_bytes=500
    )
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == to_multiset(expected)
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, overlap in zip(rows, expected)
        if not overlap[2]
    ]
    assert to_multiset(drop_contaminated(docs_df, benchmark).collect()) == to_multiset(
        clean_rows
    )


def test_spans_are_merged_and_can_be_replaced(spark):
    benchmark = make_benchmark(spark, [(1, "b c d"), (2, "d e"), (3, "f"), (4, "z")])
    docs_df = make_documents_df(
        spark, [(1, "🙂 a B, c d e; f! g z."), (2, "clean"), (3, None)]
    )
    result_df = find_contamination(docs_df, benchmark, keep=["text"])
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.select(
        "spans", replace_spans(F.col("text"), F.col("spans"), "#")
    ).collect()
    assert rows == [
        ([(2, 7, 4, 15), (8, 9, 19, 20)], "🙂 a #! g #."),
        ([], "clean"),
        ([], None),
    ]


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, generate_text(12, 1))]), make_benchmark(spark, [])
    )
    assert result_df.collect() == [(1, 12, [], [], 0)]
