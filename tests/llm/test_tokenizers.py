"""Tests for encoding, decoding and token counting, checked against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrace.llm.byte_bpe import (
    decode_ids,
    encode_texts,
    load_byte_bpe,
    pack_ids,
    round_trip,
)
from terrace.llm.pieces import piece_splitter
from terrace.llm.queries import COUNTED_TOKENIZER, RANK_FILE
from terrace.llm.token_counts import count_tokens, load_token_counter
from terrace.llm.vocabulary import SPLIT_PATTERN, resolve_tokenizer_path
from terrace.sources.literals import literal_frame
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\xa0\x1c'7².。夏", "  ", "'s", "ll", "the", "aaa", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]), max_size=40
).map("".join)

LONG_RUN_ROWS = [(1, "ab" * 150_000), (2, " " * 200_000 + "x")]


@pytest.fixture(scope="module")
def plain_encoding() -> tiktoken.Encoding:
    lines = map(
        str.split, Path(resolve_tokenizer_path(RANK_FILE)).read_text().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(COUNTED_TOKENIZER))


@pytest.fixture(scope="module")
def bpe(spark):
    return load_byte_bpe(spark, f"file://{resolve_tokenizer_path(RANK_FILE)}")


@pytest.fixture(scope="module")
def finely_cutting_bpe(spark):
    return load_byte_bpe(spark, resolve_tokenizer_path(RANK_FILE), chunk_chars=2)


@pytest.fixture(scope="module")
def counter(spark):
    return load_token_counter(spark, resolve_tokenizer_path(COUNTED_TOKENIZER))


@settings(max_examples=600, deadline=None, derandomize=True)
@given(text=TEXT_STRATEGY)
def test_chunking_at_safe_boundaries_preserves_token_ids(
    finely_cutting_bpe, plain_encoding, text
):
    ids = finely_cutting_bpe.encode(text)
    assert ids.tolist() == plain_encoding.encode_ordinary(text)
    assert finely_cutting_bpe.decode(ids) == text.encode()


@settings(max_examples=600, deadline=None, derandomize=True)
@given(text=TEXT_STRATEGY)
def test_token_count_matches_reference_tokenizer(counter, plain_tokenizer, text):
    assert counter.count(text) == len(
        plain_tokenizer.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize("plane", range(4))
def test_character_classes_match_reference_tokenizers(
    finely_cutting_bpe, plain_encoding, plain_tokenizer, plane
):
    code_points = (
        code_point
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [
        text[start:end]
        for _, (start, end) in plain_tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert piece_splitter().pieces(text) == expected
    assert finely_cutting_bpe.encode(text).tolist() == plain_encoding.encode_ordinary(
        text
    )


def test_encodes_whitespace_run_exceeding_library_regex_limit(bpe):
    text = "first" + " " * 1_500_000 + "last"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_round_trips_edge_case_rows(spark, bpe, plain_encoding):
    rows = make_edge_case_rows() + LONG_RUN_ROWS
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    encoded_df = encode_texts(docs_df, bpe, keep=docs_df.columns)
    actual = encoded_df.select(
        "doc_id", "token_ids", "n_tokens", decode_ids(F.col("token_ids"), bpe), "`a.b`"
    ).collect()
    expected = [
        (doc_id, plain_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, ids, len(ids), text, "a.b") for doc_id, ids, text in expected
    )
    expected_packed = (
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
        for doc_id, ids, text in expected
    )
    assert to_multiset(
        round_trip(docs_df, bpe, keep=["doc_id", "n_tokens"]).collect()
    ) == to_multiset(expected_packed)


def test_decodes_raw_bytes_and_returns_null_for_unknown_ids(spark, bpe, plain_encoding):
    partial_utf8_id = plain_encoding.encode_single_token(b"\xc3")
    ids = [[partial_utf8_id], [], None, [None], [60_000], [-1]]
    ids_df = literal_frame(spark, list(zip(ids)), "ids array<int>")
    decoded, packed = zip(
        *ids_df.select(decode_ids(F.col("ids"), bpe), pack_ids(F.col("ids"))).collect()
    )
    assert decoded == (b"\xc3", b"", None, None, None, None)
    assert packed[1:5] == (b"", None, None, struct.pack("<I", 60_000))


def test_counts_tokens_in_edge_case_rows(spark, counter, plain_tokenizer):
    rows = [*make_edge_case_rows(), *LONG_RUN_ROWS, (3, " a" * 20), (4, " a" * 21)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = count_tokens(docs_df, counter, 20, keep=["doc_id", "n_tokens"]).collect()
    expected_counts = [
        len(plain_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len((text or "").encode()), n, n > 20)
        for (doc_id, text), n in zip(rows, expected_counts)
    )


def test_token_counter_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word affixes"):
        load_token_counter(spark, resolve_tokenizer_path("word_bpe_49k.json"))
