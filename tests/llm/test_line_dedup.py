"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from terrace.llm.line_dedup import MIN_FUZZY_CHARS, remove_duplicate_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def is_near_duplicate(line: str, seen_line: str) -> bool:
    is_fuzzy_candidate = (
        min(len(line), len(seen_line)) >= MIN_FUZZY_CHARS
        and abs(len(line) - len(seen_line)) <= 1
    )
    return (
        line == seen_line or is_fuzzy_candidate and edit_distance(line, seen_line) <= 1
    )


def test_matches_brute_force_on_randomly_edited_lines(spark):
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices("aab é🙂", k=length))
        for length in (3, 9, 10, 11, 16, 17, 30, 51)
    ]

    def generate_edited_line() -> str:
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            position = rng.choice(
                [0, len(line) // 2, len(line), rng.randint(0, len(line))]
            )
            line = (
                line[:position]
                + rng.choice(["", "a", "é"])
                + line[position + rng.randint(0, 1) :]
            )
        return line

    rows = [
        (doc_id, [generate_edited_line() for _ in range(8)]) for doc_id in range(50)
    ]
    expected, seen_lines = [], set()
    for doc_id, lines in rows:
        retained_lines = []
        for line in lines:
            if not line.strip() or not any(
                is_near_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(line)
        expected.append((doc_id, "\n".join(retained_lines), 8, 8 - len(retained_lines)))

    docs_df = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in reversed(rows)]
    )
    assert to_multiset(remove_duplicate_lines(docs_df).collect()) == to_multiset(
        expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = generate_text(40_000, 1)
    cases = [
        ((None, "first of all\nshared"), ("first of all\nshared", 2, 0)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        ((3, "\n \nshared\n\n"), ("\n \n\n", 5, 1)),
        ((4, "twin row\ntwin row"), ("twin row", 2, 1)),
        ((4, "twin row\ntwin row"), ("twin row", 2, 1)),
        ((5, long_line), (long_line, 1, 0)),
        ((6, long_line[:-7] + "!" + long_line[-7:]), ("", 1, 1)),
        ((7, "?" + long_line + "??"), ("?" + long_line + "??", 1, 0)),
        ((8, "first of lal\nsharee"), ("first of lal\nsharee", 2, 0)),
        ((9, "shared\n" * 30_000), ("", 30_001, 30_000)),
    ]
    result = remove_duplicate_lines(
        with_conflicting_columns(make_documents_df(spark, [row for row, _ in cases]))
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in result]
    assert to_multiset(actual) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )
    assert all(
        result[0][name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name != "n_removed"
    )


def test_empty_table(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []


def test_preserves_leading_column_that_conflicts_with_internal_name(spark):
    docs_df = make_documents_df(
        spark, [(1, "own\nshared"), (2, "other\nshared")]
    ).select(F.lit([0]).alias("removed"), "*")
    assert to_multiset(remove_duplicate_lines(docs_df).collect()) == to_multiset(
        [([0], 1, "own\nshared", 2, 0), ([0], 2, "other", 2, 1)]
    )
