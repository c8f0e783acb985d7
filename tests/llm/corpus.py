"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.literals import literal_frame

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "row",
    "key",
    "score",
    "spans",
    "n_tokens",
    "n_removed",
    "others",
    "node",
    "_0",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ÉTÉ été 夏 🙂\x00",
    "it's <|endoftext|>  12\x1f\x85\xa0x",
)


def generate_words(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words of one to three syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(num_words, seed, syllables))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_frame(spark, list(rows), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, blank, unusual and very long texts, plus a null ID and a duplicate row."""
    duplicate_row = (-5, generate_text(30, 1))
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, generate_text(60_000, 2)),
        (None, generate_text(30, 3)),
        duplicate_row,
        duplicate_row,
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter[tuple]:
    """Convert rows to a multiset for order-independent comparison that preserves duplicates."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
