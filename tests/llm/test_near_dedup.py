"""Tests for near-duplicate grouping, checked against exact pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from terrace.llm.minhash import MinHash
from terrace.llm.near_dedup import TileSize, near_duplicate_groups
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def cluster_by_brute_force(rows: list[tuple[int, str]]) -> list[tuple]:
    shingles_by_id = {}
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        shingles_by_id[doc_id] = {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }
    group_by_id = {doc_id: doc_id for doc_id in shingles_by_id}
    for a, b in combinations(shingles_by_id, 2):
        if 100 * len(shingles_by_id[a] & shingles_by_id[b]) >= 80 * len(
            shingles_by_id[a] | shingles_by_id[b]
        ):
            min_label, max_label = sorted((group_by_id[a], group_by_id[b]))
            group_by_id = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in group_by_id.items()
            }
    return [
        (doc_id, len(shingles_by_id[doc_id]), label, label == doc_id)
        for doc_id, label in group_by_id.items()
    ]


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("tile_size", [TileSize(nodes=5, text_bytes=4000), TileSize()])
def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(
    spark, tile_size
):
    rng = random.Random(1)
    base_words = generate_words(200, 1)
    dense_cluster_texts = [
        " ".join("edit" if rng.random() < 0.015 else word for word in base_words)
        for _ in range(150)
    ]
    chained_texts = [
        make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(40)
    ]
    threshold_texts = [
        make_numbered_text(0, 84),
        make_numbered_text(0, 104),
        make_numbered_text(200, 283),
        make_numbered_text(200, 304),
    ]
    shared_prefix_texts = [
        f"{generate_text(100, 2)} {generate_text(rng.randint(5, 40), 100 + n)}"
        for n in range(60)
    ]
    texts = (
        dense_cluster_texts
        + chained_texts
        + threshold_texts
        + shared_prefix_texts
        + [generate_text(50, 3)] * 30
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = near_duplicate_groups(
        make_documents_df(spark, rows), tile_size=tile_size
    ).collect()
    assert to_multiset(actual) == to_multiset(cluster_by_brute_force(rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, " \n"), (0, 3, True)),
        ((4, "Two words"), (1, 4, True)),
        ((4, "Two words"), (1, 4, True)),
        ((5, " two\x0bWORDS\r\n"), (1, 4, False)),
        ((None, "two words"), (1, 4, False)),
        ((6, "words two"), (1, 6, True)),
        ((7, "É"), (1, 7, True)),
        ((8, "é"), (1, 8, True)),
        ((9, make_numbered_text(0, 80_004)), (80_000, 9, True)),
        ((10, make_numbered_text(5000, 85_004)), (80_000, 9, False)),
        ((11, "same " * 1000), (1, 11, True)),
    ]
    actual = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, [row for row, _ in cases]))
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    minhash = MinHash()

    def build_sketches(offset: int) -> np.ndarray:
        texts = (
            make_numbered_text(1000 * n + offset, 1000 * n + offset + 184)
            for n in range(500)
        )
        return minhash.sketch_words(
            [minhash.signature(text.encode())[3] for text in texts]
        )

    assert minhash.look_alike(build_sketches(0), build_sketches(20)).all()
    assert not minhash.look_alike(build_sketches(0), build_sketches(60)).any()
    hamming_distances = np.bitwise_count(build_sketches(0) ^ build_sketches(20)).sum(
        axis=1
    )
    estimates = 1 + minhash.sketch_bits / (4 * minhash.samples) * np.log(
        1 - 2 * hamming_distances / minhash.sketch_bits
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.025


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_lsh_banding_bounds_false_negative_probability(percent):
    num_bands, rows_per_band = MinHash(threshold_percent=percent).banding
    assert (1 - (percent / 100) ** rows_per_band) ** num_bands <= 1e-6
