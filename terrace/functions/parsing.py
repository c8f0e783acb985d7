"""Strict parsing of numeric strings. Invalid values become null.

Spark's built-in casts are both too lenient (``'1f'`` and ``'0x1p3'`` are valid doubles) and too strict
(``'2.0'`` is not a valid int), and depend on ANSI mode, so the accepted formats are defined here.
Possessive quantifiers keep matching linear on long malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WITH_INTEGER_PART = r"[0-9]++\.?+[0-9]*+"
_ONLY_FRACTION = r"\.[0-9]++"
_EXPONENT = r"[eE][+-]?+[0-9]++"


def _matches_signed_pattern(text: Column, unsigned_pattern: str) -> Column:
    """Check whether ``text`` fully matches the pattern, allowing a sign and surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*+[+-]?+(?:{unsigned_pattern})\s*+\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed decimal number, truncating the fractional part. Return null if it overflows ``data_type``."""
    integer_part = F.when(
        _matches_signed_pattern(text, _WITH_INTEGER_PART),
        F.substring_index(text, ".", 1),
    )
    return integer_part.when(
        _matches_signed_pattern(text, _ONLY_FRACTION), "0"
    ).try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a signed decimal number with an optional exponent, or NaN, Inf or Infinity (case-insensitive)."""
    number_pattern = (
        rf"(?:{_WITH_INTEGER_PART}|{_ONLY_FRACTION})(?:{_EXPONENT})?|(?i:inf|infinity)"
    )
    parsed = F.when(
        _matches_signed_pattern(text, number_pattern), text.try_cast("double")
    )
    return parsed.when(_matches_signed_pattern(text, "(?i:nan)"), float("nan"))
