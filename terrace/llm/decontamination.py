"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards and builds a word-level FM-index per shard. The benchmark's windows
(word n-grams) are located by backward search, and overlapping or adjacent matches are merged into spans.
The corpus is never shuffled. The benchmark is serialized with the tasks in size-bounded blocks, one pass per block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.batches import map_text_batches, decoded, filter_by_text
from terrace.llm.columns import text_or_empty
from terrace.llm.fm_index import END, FmIndex
from terrace.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

# A word is a run of ASCII alphanumerics and non-ASCII characters. Only A-Z are lowercased.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

# ID for words outside the benchmark vocabulary, also used as the document separator. Never appears in a window.
_UNKNOWN_WORD_ID = END + 1

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class _BenchmarkWindows:
    """The distinct windows of a benchmark block as rows of word IDs, with an inverted index from window to items."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.numbers: dict[bytes, int] = {}
        item_windows = [self._windows_of(text, window_words) for _, text in items]
        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32),
            [len(windows) for windows in item_windows],
        )
        all_windows = np.vstack([np.empty((0, window_words), np.int32), *item_windows])
        self.phrases, inverse, counts = np.unique(
            all_windows, axis=0, return_inverse=True, return_counts=True
        )
        self.lengths = np.count_nonzero(self.phrases != END, axis=1)
        self._owners = item_indices[np.argsort(inverse)]
        self._owners_from = np.concatenate(([0], np.cumsum(counts)))

    def _windows_of(self, text: bytes, window_words: int) -> np.ndarray:
        word_ids = [
            self.numbers.setdefault(word, _UNKNOWN_WORD_ID + 1 + len(self.numbers))
            for word in _words(text)
        ]
        padded = np.array(word_ids + [END] * (window_words - len(word_ids)), np.int32)
        return np.lib.stride_tricks.sliding_window_view(padded, window_words)[
            : len(word_ids)
        ]

    def items_with(self, windows: np.ndarray) -> set[str]:
        """Return the IDs of the items that contain any of the given windows."""
        postings = (
            self._owners[self._owners_from[i] : self._owners_from[i + 1]]
            for i in set(windows.tolist())
        )
        return {
            self.item_ids[item] for items in postings for item in items.tolist()
        } - {None}

    def search(
        self, shard: list[bytes]
    ) -> tuple[list[int], dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Return each text's word count and, per matching row, its window indices and word offsets in text order."""
        symbols = []
        for text in shard:
            words = [*_words(text), None]
            symbols.append(
                np.fromiter(
                    map(self.numbers.get, words, repeat(_UNKNOWN_WORD_ID)),
                    np.int32,
                    len(words),
                )
            )
        sizes = np.array([len(word_ids) for word_ids in symbols])
        starts = np.cumsum(sizes) - sizes

        windows, positions = FmIndex(np.concatenate(symbols)).occurrences(self.phrases)
        order = np.argsort(positions)
        windows, positions = windows[order], positions[order]
        bounds = np.searchsorted(positions, np.append(starts, sizes.sum()))
        matches = {
            row: (
                windows[bounds[row] : bounds[row + 1]],
                positions[bounds[row] : bounds[row + 1]] - starts[row],
            )
            for row in np.flatnonzero(np.diff(bounds)).tolist()
        }
        return (sizes - 1).tolist(), matches


def _merge_spans(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> list[dict[str, int]]:
    """Merge overlapping or adjacent word ranges and compute their character offsets."""
    bounds = np.fromiter(
        (word.span() for word in _WORD.finditer(decoded(text))), np.dtype((np.int64, 2))
    )
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(bounds) + 1)
        - np.bincount(ends, minlength=len(bounds) + 1)
    )
    merged = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2)
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": int(bounds[start, 0]),
            "end": int(bounds[end - 1, 1]),
        }
        for start, end in merged.tolist()
    ]


def _accumulate_matches(
    block: _BenchmarkWindows,
    shard: list[bytes],
    spans: list[list[dict]],
    items: list[list[str]],
) -> Iterator:
    """Merge one benchmark block's matches into the spans and item IDs from previous blocks."""
    n_words, matches = block.search(shard)
    for row, (windows, starts) in matches.items():
        ends = [
            *(starts + block.lengths[windows]),
            *(span["end_word"] for span in spans[row]),
        ]
        spans[row] = _merge_spans(
            shard[row], [*starts, *(span["first_word"] for span in spans[row])], ends
        )
        items[row] = sorted(block.items_with(windows).union(items[row]))
    return zip(n_words, spans, items)


def _is_clean(block: _BenchmarkWindows, shard: list[bytes]) -> list[bool]:
    _, matches = block.search(shard)
    return [row not in matches for row in range(len(shard))]


class Benchmark:
    """Test items whose windows of ``window_words`` words must not occur in training documents.

    A shorter item yields a single window; an item with null text or no words yields none. Items with a null ID
    still produce spans but are omitted from ``item_ids``. Items that share an ID are reported as one.
    """

    def __init__(
        self,
        items: DataFrame,
        *,
        id_column: str = "item_id",
        text_column: str = "text",
        window_words: int = WINDOW_WORDS,
        block_bytes: int = BENCHMARK_BLOCK_BYTES,
    ):
        item_id = named(id_column).cast("string")
        text = text_or_empty(text_column).cast("binary")
        self._items = items.select(item_id.alias("id"), text.alias("text")).distinct()
        self._window_words = window_words
        self._block_bytes = block_bytes

    def blocks(self) -> Iterator[_BenchmarkWindows]:
        """Collect the items in hash-partitioned blocks of roughly ``block_bytes``. Always yields at least one block."""
        total_bytes = self._items.agg(
            F.sum(F.length("text") + F.coalesce(F.length("id"), F.lit(0)))
        ).first()[0]
        n_blocks = math.ceil((total_bytes or 1) / self._block_bytes)
        for block in range(n_blocks):
            items = self._items.filter(
                F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block
            ).collect()
            yield _BenchmarkWindows(
                [(item_id, bytes(text)) for item_id, text in items], self._window_words
            )


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``spans``, ``item_ids`` and ``n_hit`` for each row.

    A span covers words ``[first_word, end_word)`` and characters ``[start, end)``, both zero-based.
    ``n_hit`` is the number of words in spans, and ``item_ids`` lists the matched items in lexicographic order.

    Null or empty text has no words. Matches never cross document boundaries. Rows are processed independently, so
    null and duplicate IDs have no effect. Output columns overwrite ``keep`` columns with the same name.
    """
    keep_cols = list(dict.fromkeys([*keep, text_column]))
    matches_df = docs
    prior_matches = [F.array().cast(_SPANS_TYPE), F.array().cast("array<string>")]
    for block_index, block in enumerate(benchmark.blocks()):
        source_df = materialize(matches_df) if block_index else matches_df
        search = partial(_accumulate_matches, block)
        matches_df = map_text_batches(
            source_df,
            text_column,
            search,
            _MATCHES_SCHEMA,
            keep=keep_cols,
            extras=prior_matches,
            batch_bytes=shard_bytes,
        )
        prior_matches = [F.col("spans"), F.col("item_ids")]
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches_df.withColumn("n_hit", n_hit).drop(*set(keep_cols) - set(keep))


def replace_spans(text: Column, spans: Column, replacement: str = "\n") -> Column:
    """Replace each span from :func:`find_contamination` with ``replacement``. Null text stays null."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, replacement))


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows that contain a benchmark window. Other rows, including null and empty texts, are returned unchanged."""
    for block_index, block in enumerate(benchmark.blocks()):
        source_df = materialize(docs) if block_index else docs
        docs = filter_by_text(
            source_df, text_column, partial(_is_clean, block), batch_bytes=shard_bytes
        )
    return docs
