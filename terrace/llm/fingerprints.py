"""Threshold-scaled document sketches (FracMinHash), implemented with Spark built-in functions only.

A sketch contains every shingle hash in a fixed fraction of the hash range. Unlike a fixed-size sketch, it grows
with its document, and all documents sample the same shingles. The union of sketches is therefore the sketch of
the union, and the containment of a short text in a book or a whole corpus can be estimated without bias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.columns import let, pack_row, select_as

SHINGLE_WORDS = 5
FRACTION = 1 / 8

_MIN_HASH_VALUE = -(1 << 63)


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> Column:
    """Return the sorted, distinct word-shingle hashes in the lowest ``fraction`` of the hash range.

    Words are split on whitespace and lowercased. Text with fewer than ``shingle_words`` words forms one shingle.
    Null or blank text yields an empty sketch, and short text may too.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError(
            "fraction must lie in (0, 1] and shingle_words must be positive"
        )
    max_hash = _MIN_HASH_VALUE + max(int(fraction * (1 << 64)) - 1, 0)

    def sample_shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(shingle_words))
            ),
        )
        return F.filter(hashes, lambda value: (value <= max_hash) & (F.size(words) > 0))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)
    # Lowercase per word so that a few accented characters do not take the whole text off Spark's ASCII fast path.
    word_hashes = F.transform(words, lambda word: F.xxhash64(F.lower(word)))
    return F.sort_array(F.array_distinct(let(word_hashes, sample_shingle_hashes)))


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> Column:
    """Return a struct of the text's ``sketch`` and a ``checksum`` that distinguishes texts with empty sketches."""
    checksum = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.struct(
        checksum.alias("checksum"),
        sketch(text, shingle_words, fraction).alias("sketch"),
    )


def to_hex(fingerprint_col: Column) -> Column:
    """Encode a fingerprint as a hex string, with 16 digits for the checksum and for each hash."""
    values = F.concat(F.array(fingerprint_col["checksum"]), fingerprint_col["sketch"])
    return F.array_join(
        F.transform(values, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches(*sketches: Column) -> Column:
    """Return the union of the given sketches."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def containment(query: Column, reference: Column) -> Column:
    """Estimate from two sketches the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two fingerprints. If both sketches are empty: 1 for equal texts, else 0."""
    total_size = F.size(left["sketch"]) + F.size(right["sketch"])
    intersection_size = F.size(F.array_intersect(left["sketch"], right["sketch"]))
    jaccard = let(
        intersection_size, lambda count: F.try_divide(count, total_size - count)
    )
    return F.coalesce(jaccard, (left["checksum"] == right["checksum"]).cast("double"))


def compare_texts(
    docs: DataFrame,
    other_columns: Sequence[str] = (),
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = FRACTION,
) -> DataFrame:
    """Fingerprint each row's text and compare it with the texts in ``other_columns``, such as its revisions.

    Returns the ``keep`` columns, the text's ``fingerprint`` and, for each other column, ``<name>_fingerprint``,
    ``near_<name>`` (:func:`jaccard_similarity`) and ``share_in_<name>`` (:func:`containment`). Requires no shuffle.

    Null text is treated as empty. Rows are processed independently, so null and duplicate IDs have no effect.
    Output columns overwrite ``keep`` columns with the same name.
    """
    fingerprints = F.array(
        *(
            fingerprint(named(name), shingle_words, fraction)
            for name in (text_column, *other_columns)
        )
    )
    base = F.col("prints")[0]
    others = {name: F.col("prints")[i] for i, name in enumerate(other_columns, 1)}
    result_cols = {
        "fingerprint": to_hex(base),
        **{f"{name}_fingerprint": to_hex(other) for name, other in others.items()},
        **{
            f"near_{name}": jaccard_similarity(base, other)
            for name, other in others.items()
        },
        **{
            f"share_in_{name}": containment(base["sketch"], other["sketch"])
            for name, other in others.items()
        },
    }
    keep_cols = {
        name: F.col("row")[name]
        for name in keep
        if name.lower() not in map(str.lower, result_cols)
    }
    return select_as(
        docs.select(pack_row(docs).alias("row"), fingerprints.alias("prints")),
        keep_cols | result_cols,
    )


def merge_sketches_by(
    sketches: DataFrame, sketch_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Merge sketches per group, or globally, emitting one row per ``hash`` to avoid oversized arrays."""
    return sketches.select(
        *map(named, by), F.explode(named(sketch_column)).alias("hash")
    ).distinct()


def containment_in_corpus(
    sketches: DataFrame, corpus: DataFrame, id_column: str, sketch_column: str
) -> DataFrame:
    """Estimate each ID's ``containment`` in a ``corpus`` from :func:`merge_sketches_by`; null if it has no hashes."""
    hashes_df = sketches.select(
        named(id_column).alias("id"),
        F.explode_outer(named(sketch_column)).alias("hash"),
    )
    joined_df = hashes_df.join(
        corpus.select("hash", F.lit(True).alias("found")).distinct(), "hash", "left"
    )
    containment_df = joined_df.groupBy("id").agg(
        F.try_divide(F.count("found"), F.count("hash"))
    )
    return containment_df.toDF(id_column, "containment")
