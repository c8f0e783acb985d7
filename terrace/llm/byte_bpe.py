"""Byte-level BPE encoding and decoding with tiktoken, using a rank file instead of downloading a vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.batches import map_text_batches, decoded
from terrace.llm.vocabulary import (
    CHUNK_CHARS,
    SPLIT_PATTERN,
    read_vocabulary,
    safe_chunks,
)

# Unicode whitespace, excluding the four extra control characters that Python's \s matches.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_RUN = 64


@dataclass
class ByteBpe:
    """A BPE tokenizer using :data:`SPLIT_PATTERN`. Each line of ``rank_lines`` has a base64 token and its rank."""

    rank_lines: str
    chunk_chars: int = CHUNK_CHARS

    def __getstate__(self) -> dict:
        return {"rank_lines": self.rank_lines, "chunk_chars": self.chunk_chars}

    def _encoding_for(self, pattern: str) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._encoding_for(SPLIT_PATTERN)

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return self._encoding_for("(?s).+")

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._encoding.encode_ordinary(chunk)
        # Very long whitespace runs overflow the stack in tiktoken's regex engine, so split them out first.
        # Each run is a single pre-token, excluding its last character if more text follows.
        parts = re.split(
            rf"({_SPACE}{{{min(self.chunk_chars, _LONG_RUN)},}})(?={_SPACE}|\Z)", chunk
        )
        encodings = cycle((self._encoding, self._piece_encoding))
        return [
            token
            for part, encoding in zip(parts, encodings)
            for token in encoding.encode_ordinary(part)
        ]

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. Strings that look like special tokens are treated as ordinary text."""
        chunks = safe_chunks(text, self.chunk_chars)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to raw bytes, which may end mid-character. Return ``None`` if any id is unknown."""
        chunks = (
            ids[start : start + self.chunk_chars].tolist()
            for start in range(0, len(ids), self.chunk_chars)
        )
        try:
            return b"".join(map(self._encoding.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None


def load_byte_bpe(
    spark: SparkSession, path: str, chunk_chars: int = CHUNK_CHARS
) -> ByteBpe:
    """Load a tokenizer from a ``.tiktoken`` rank file."""
    return ByteBpe(read_vocabulary(spark, path), chunk_chars)


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row without a shuffle, returning the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    Null or empty text produces no tokens. Rows are encoded independently, so null and duplicate document ids
    are allowed. The two result columns replace any ``keep`` columns with the same names.
    """

    def encode(texts: list[bytes]) -> list[tuple]:
        return [(ids, len(ids)) for ids in map(tokenizer.encode, map(decoded, texts))]

    return map_text_batches(
        docs, text_column, encode, "token_ids array<int>, n_tokens long", keep=keep
    )


def _ids_to_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def round_trip(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and decode each text in one pass, so callers can verify that a vocabulary is lossless on a corpus.

    Return the ``keep`` columns, ``n_tokens``, ``packed_ids`` (see :func:`pack_ids`) and the ``decoded`` bytes.
    Nulls, empty texts, duplicate ids and column name collisions are handled as in :func:`encode_texts`.
    """

    def encode_decode(texts: list[bytes]) -> list[tuple]:
        return [
            (len(ids), _ids_to_bytes(ids), tokenizer.decode(ids))
            for ids in map(tokenizer.encode, map(decoded, texts))
        ]

    return map_text_batches(
        docs,
        text_column,
        encode_decode,
        "n_tokens long, packed_ids binary, decoded binary",
        keep=keep,
    )


def _id_arrays(id_lists: pa.Array) -> Iterator[np.ndarray | None]:
    return (
        ids.values.to_numpy() if ids.is_valid and not ids.values.null_count else None
        for ids in id_lists
    )


def decode_ids(token_ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if ids is None else tokenizer.decode(ids)
                for ids in _id_arrays(id_lists)
            ],
            pa.binary(),
        )

    return decode(token_ids)


def pack_ids(token_ids: Column) -> Column:
    """Pack token ids as little-endian uint32 for training data loaders. Return null if the array or any id is null."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if ids is None else _ids_to_bytes(ids)
                for ids in _id_arrays(id_lists)
            ],
            pa.binary(),
        )

    return pack(token_ids)
