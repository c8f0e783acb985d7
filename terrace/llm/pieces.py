"""Pre-tokenize text into the same pieces as the tokenizers library, without encoding them.

Which characters count as letters depends on the regex engine's Unicode version. The split pattern's character classes
are therefore resolved once with the library's own engine and converted to code point ranges for Python's ``re``.
"""

from __future__ import annotations

import functools
import re
import sys
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from terrace.llm.vocabulary import CONTRACTIONS

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010FFFF]")


@dataclass(frozen=True)
class PreTokenizer:
    """Split patterns for the Basic Multilingual Plane, where Python matches by table lookup, and for all of Unicode."""

    basic: re.Pattern
    complete: re.Pattern

    def pieces(self, text: str) -> list[str]:
        """Split ``text`` into pieces that concatenate back to the original."""
        return (
            self.basic
            if text.isascii() or not _NON_BMP_PATTERN.search(text)
            else self.complete
        ).findall(text)


def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that the tokenizers library matches for a character class."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    matched_chars = Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ]


def _compile_split_pattern(
    classes: list[list[tuple[int, int]]], max_code_point: int
) -> re.Pattern:
    letter, number, space = (
        "".join(
            rf"\U{first:08X}-\U{last:08X}"
            for first, last in ranges
            if last <= max_code_point
        )
        for ranges in classes
    )
    run_pattern = rf" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(f"{CONTRACTIONS}|{run_pattern}")


@functools.cache
def piece_splitter() -> PreTokenizer:
    """Return a byte-level pre-tokenizer that matches the installed tokenizers library."""
    classes = [_code_point_ranges(name) for name in (r"\p{L}", r"\p{N}", r"\s")]
    return PreTokenizer(
        _compile_split_pattern(classes, _MAX_BMP_CODE_POINT),
        _compile_split_pattern(classes, sys.maxunicode),
    )
