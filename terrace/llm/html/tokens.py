"""Tokenize HTML into tags and text the way browsers do, in linear time and without failing on any input.

The standard library's parser raises on some malformed declarations and, in older releases, takes quadratic time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# End-tag patterns for raw text elements, whose content is neither markup nor body text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}


def _unescape_text(raw: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw))
        if "&" in raw
        else raw
    )


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(TEXT, text, "")``, ``(START, tag, raw_attrs)`` and ``(END, tag, "")`` tokens, skipping raw text."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield TEXT, _unescape_text(html[position : match.start()]), ""
        position = match.end()
        closing_slash, name, raw_attrs = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            yield END, tag, ""
            continue
        yield START, tag, raw_attrs
        if raw_attrs.endswith("/") and tag != "a":
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
    if position < len(html):
        yield TEXT, _unescape_text(html[position:]), ""


def parse_attributes(raw: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw)
        }
        if raw
        else {}
    )
