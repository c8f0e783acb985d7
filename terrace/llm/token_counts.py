"""Count byte-level BPE tokens without materializing them.

The bytes of a piece form a linked list, and a heap holds the adjacent pairs that can be merged. The lowest-ranked
pair is merged until none remain. The token count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.batches import BoundedCache, map_text_batches, decoded
from terrace.llm.pieces import PreTokenizer, piece_splitter
from terrace.llm.vocabulary import read_vocabulary, safe_chunks

# Bytes that byte-level vocabularies map to their own code point. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _byte_symbols() -> dict[str, int]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "no split pattern": pre_tokenizer.get("use_regex") is False,
        "a normalizer": config.get("normalizer"),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "word affixes": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "skipped merges": model.get("dropout") or model.get("ignore_merges"),
        "added tokens that depend on their neighbours": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot count for a tokenizer with {', '.join(found)}")


@dataclass
class TokenCounter:
    """BPE token counter. ``merges`` maps adjacent symbol pairs to (rank, merged symbol); symbols 0-255 are bytes."""

    merges: dict[tuple[int, int], tuple[int, int]]
    splitter: PreTokenizer
    added_tokens: Sequence[str] = ()

    def __getstate__(self) -> dict:
        return {
            "merges": self.merges,
            "splitter": self.splitter,
            "added_tokens": self.added_tokens,
        }

    def count_piece(self, piece: str) -> int:
        """Count the tokens in a piece of n bytes in O(n log n) time. Rank ties are broken leftmost first."""
        symbols: list[int | None] = [*piece.encode(), None]
        n_tokens = len(symbols) - 1
        get_merge = self.merges.get
        # The trailing None is a sentinel both after the last symbol and, at index -1, before the first.
        prev_indices = list(range(-1, n_tokens))
        next_indices = list(range(1, n_tokens + 2))
        heap = [
            (merge, idx)
            for idx, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_indices[left]
            if get_merge((symbols[left], symbols[right])) is not merge:
                continue
            merged = merge[1]
            prev_idx = prev_indices[left]
            next_idx = next_indices[right]
            symbols[left], symbols[right] = merged, None
            next_indices[left], prev_indices[next_idx] = next_idx, left
            n_tokens -= 1
            if next_merge := get_merge((merged, symbols[next_idx])):
                heapq.heappush(heap, (next_merge, left))
            if prev_merge := get_merge((symbols[prev_idx], merged)):
                heapq.heappush(heap, (prev_merge, prev_idx))
        return n_tokens

    @cached_property
    def _piece_counts(self) -> BoundedCache:
        return BoundedCache(self.count_piece)

    @cached_property
    def _added_token(self) -> re.Pattern:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, text: str) -> int:
        """Count the tokens in ``text``. Each added token counts as one, and no BOS or EOS token is inserted."""
        segments = self._added_token.split(text)
        chunks = (chunk for segment in segments for chunk in safe_chunks(segment))
        n_bpe_tokens = sum(
            sum(map(self._piece_counts.__getitem__, self.splitter.pieces(chunk)))
            for chunk in chunks
        )
        return n_bpe_tokens + len(segments) - 1


def load_token_counter(spark: SparkSession, path: str) -> TokenCounter:
    """Load a byte-level BPE tokenizer's JSON file. Unsupported tokenizers raise ``ValueError`` to avoid miscounts."""
    config = json.loads(read_vocabulary(spark, path))
    _require_plain_byte_bpe(config)
    symbols, merges = _byte_symbols(), {}
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        left_id, right_id, merged_id = (
            symbols.setdefault(part, len(symbols))
            for part in (left, right, left + right)
        )
        merges[left_id, right_id] = rank, merged_id
    return TokenCounter(
        merges, piece_splitter(), [token["content"] for token in config["added_tokens"]]
    )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    limit: int,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag.

    No shuffle is needed. A null or empty text has zero bytes and tokens. Rows are counted independently, so null
    and duplicate ids have no effect. Output columns replace any ``keep`` columns with the same names.
    """

    def count_batch(texts: list[bytes]) -> list[tuple]:
        return [(len(text), counter.count(decoded(text))) for text in texts]

    counts = map_text_batches(
        docs, text_column, count_batch, "n_bytes long, n_tokens long", keep=keep
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
