"""Deduplicate lines across a corpus, removing those within edit distance 1 of an earlier line.

Two lines are within one edit if deleting the character at one position from both, or from the longer one, makes
them equal. Each line therefore emits its deletion variants as hashed join keys. Matches are verified against the
original lines, and the first occurrence is kept. Only built-in Spark functions are used.

A line has one variant per character, and nearly all of them match nothing. Candidates are therefore pruned from
coarse to fine: delete a half of the line, then a block of that half, then a character of that block, refining only
variants whose key is shared with another line. Lines that agree outside one character also agree outside the
enclosing block and half, so pruning causes no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.columns import document_key, let, pack_row, select_as
from terrace.operators.bounded import broadcast_if_small
from terrace.sources.scratch import materialize

MIN_FUZZY_CHARS = 10

# Hash keys of a line with its first or second half deleted. The unpadded pair covers the line, so it identifies it.
_HALF_KEY_COLUMNS = ("without_head", "without_tail")
_PADDED_HALF_KEY_COLUMNS = ("padded_without_head", "padded_without_tail")


def _variant_key(
    parent_key: Column, text: Column, frame: Column, start: Column, end: Column
) -> Column:
    """Hash ``text`` with the range ``[start, end)`` deleted.

    Positions are relative to ``frame``, the length of the longer of two matching lines. Each line is keyed twice:
    unpadded, at its own length, and padded, as if one character were missing from the deleted range.
    """
    return F.xxhash64(
        parent_key, start, F.left(text, start), F.right(text, frame - end)
    )


def _midpoint(frame: Column) -> Column:
    return F.shiftright(frame + 1, 1)


def _half_keys(line: Column, frame: Column) -> list[Column]:
    return [
        _variant_key(frame, line, frame, *gap)
        for gap in ((F.lit(0), _midpoint(frame)), (_midpoint(frame), frame))
    ]


def _split_gaps(variants: DataFrame, width: Column) -> DataFrame:
    """Explode each deleted range (``gap``) into one deletion variant per segment of ``width`` positions."""
    gap = F.col("gap")
    frame = F.col("frame")
    start = F.col("start")
    end = F.least(start + width, frame)
    segments = variants.withColumn(
        "start", F.explode(F.sequence(F.lit(0), frame - 1, width))
    )
    segment_columns = {
        "key": _variant_key(F.col("key"), gap, frame, start, end),
        "gap": gap.substr(start + 1, end - start - F.col("padding")),
        "frame": end - start,
        "offset": F.col("offset") + start,
    }
    return segments.withColumns(segment_columns).drop("start")


def _filter_colliding_variants(variants: DataFrame) -> DataFrame:
    """Keep variants whose key is shared by multiple lines, at least one of them unpadded."""
    key_stats = variants.groupBy("key").agg(
        F.count("*").alias("lines"), F.min("padding").alias("padding")
    )
    # Materialize first so that Spark can split skewed keys in the join.
    keys = materialize(
        key_stats.filter((F.col("lines") > 1) & (F.col("padding") == 0)).select("key")
    )
    return variants.join(keys, "key", "left_semi")


def _within_one_edit(left: Column, right: Column, offset: Column) -> Column:
    """Verify that two lines differ at most at ``offset``. Unlike ``levenshtein`` this is linear in their length."""
    tail = F.greatest(F.length(left), F.length(right)) - offset - 1
    long_enough = F.least(F.length(left), F.length(right)) >= offset + tail
    return (
        long_enough
        & (F.left(left, offset) == F.left(right, offset))
        & (F.right(left, tail) == F.right(right, tail))
    )


def _find_candidates(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``place``, ``line`` and the matching ``keys`` for each line that shares a half with a different line."""
    half_keys = [
        F.struct(F.col(name).alias("key"), F.lit(padding).alias("padding"))
        for padding, names in enumerate((_HALF_KEY_COLUMNS, _PADDED_HALF_KEY_COLUMNS))
        for name in names
    ]
    collisions = materialize(
        _filter_colliding_variants(
            distinct_lines.select("place", F.inline(F.array(*half_keys)))
        )
    )
    per_line = collisions.groupBy("place").agg(F.collect_list("key").alias("keys"))
    per_doc = per_line.groupBy("place.document").agg(
        F.collect_list(F.struct("place", "keys")).alias("wanted")
    )
    candidate_docs = texts.join(
        broadcast_if_small(collisions.select("place.document")), "document", "left_semi"
    )

    def add_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", lines[entry["place"]["position"]]),
        )

    return materialize(
        candidate_docs.join(per_doc, "document").select(
            F.inline(let(F.split("text", "\n"), add_lines))
        )
    )


def _find_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the ``place`` of every candidate line that is one edit away from an earlier one."""
    frame = F.length("line") + F.col("padding")
    padded = candidates.withColumn("padding", F.explode(F.lit([0, 1])))
    padded = padded.withColumns(
        {"key": frame, "frame": frame, "offset": F.lit(0)}
    ).withColumnRenamed("line", "gap")
    halves = (
        _split_gaps(padded, _midpoint(F.col("frame")))
        .filter(F.array_contains("keys", F.col("key")))
        .drop("keys")
    )
    blocks = materialize(
        _filter_colliding_variants(
            _split_gaps(halves, F.ceil(F.sqrt("frame")).cast("int"))
        )
    )
    variants = _split_gaps(blocks, F.lit(1))

    # Lines that share a variant are all within one edit of each other, so compare each with the earliest only.
    key_stats = variants.groupBy("key").agg(
        F.min("place").alias("earliest"), F.count("*").alias("lines")
    )
    matches = variants.join(materialize(key_stats.filter(F.col("lines") > 1)), "key")
    lines = candidates.select("place", "line")
    pairs = matches.filter(F.col("place") != F.col("earliest")).join(lines, "place")
    pairs = pairs.join(lines.toDF("earliest", "earliest_line"), "earliest")
    return pairs.filter(
        _within_one_edit(F.col("line"), F.col("earliest_line"), F.col("offset"))
    ).select("place")


def _find_duplicate_positions(texts: DataFrame, min_fuzzy_chars: int) -> DataFrame:
    """Return the ``place`` (``document`` and ``position``) of every line to remove. May contain duplicate rows."""
    line, chars = F.col("line"), F.col("chars")
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = lines.filter(line.rlike(r"\S")).withColumn("chars", F.length(line))
    keys = dict(
        zip(
            _HALF_KEY_COLUMNS + _PADDED_HALF_KEY_COLUMNS,
            _half_keys(line, chars) + _half_keys(line, chars + 1),
        )
    )
    keyed = lines.withColumns(
        {
            **keys,
            "place": F.struct("document", "position"),
            "fuzzy": chars >= min_fuzzy_chars,
        }
    )

    aggregations = F.min("place").alias("place"), (F.count("*") > 1).alias("repeats")
    distinct_lines = materialize(keyed.groupBy(*keys, "fuzzy").agg(*aggregations))
    dup_keys = distinct_lines.filter("repeats").select(
        *_HALF_KEY_COLUMNS, F.col("place").alias("earliest")
    )
    exact_dups = (
        keyed.join(dup_keys, list(_HALF_KEY_COLUMNS))
        .filter(F.col("place") != F.col("earliest"))
        .select("place")
    )
    return exact_dups.union(
        _find_near_duplicates(_find_candidates(texts, distinct_lines.filter("fuzzy")))
    )


def remove_duplicate_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and ordered by document id (nulls first), then by position. A line is removed if
    any earlier line, kept or not, is identical, or differs by one insertion, deletion or substitution while both
    have at least ``min_fuzzy_chars`` characters. Blank lines are always kept.

    Null text stays null and has zero lines; text with all its lines removed becomes empty. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are ordered by hash.
    Other columns pass through, but existing ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    if min_fuzzy_chars < 2:
        raise ValueError("min_fuzzy_chars must be at least 2")
    doc_key = document_key(id_column, text_column).alias("document")
    duplicates = _find_duplicate_positions(
        docs.select(doc_key, named(text_column).alias("text")), min_fuzzy_chars
    )
    removals = materialize(
        duplicates.groupBy("place.document").agg(
            F.collect_set("place.position").alias("removed")
        )
    )
    joined = docs.select(doc_key, pack_row(docs).alias("row")).join(
        removals, "document", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    text = F.col("row")[text_column]
    output_columns = {
        text_column: F.when(F.isnull("removed"), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        "n_lines": F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    passthrough = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in ("n_lines", "n_removed")
    }
    return select_as(joined, passthrough | output_columns)
