"""Parse HTML pages, including malformed ones, into trees of block elements whose leaves are runs of visible text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from terrace.llm.batches import BoundedCache
from terrace.llm.html.tokens import END, START, parse_attributes, tokenize_html

# Training label: "1" on main-text elements and "0" on boilerplate nested inside them.
LABEL_ATTRIBUTE = "data-main-text"

# HTML block elements grouped by purpose.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset legend search",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "figure": "figure figcaption",
    "box": "div section center details summary hgroup",
}

# Keywords that identify page sections in id, class and role attributes.
ATTRIBUTE_WORDS = {
    "content": "article content main post entry story body text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar links tabs skip",
    "top": "header head hdr masthead topbar top branding logo",
    "bottom": "footer foot ftr bottom contentinfo copyright legal colophon imprint",
    "side": "sidebar side aside rail widget widgets complementary",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored offer",
    "notice": "cookie cookies consent gdpr notice alert alertdialog popup modal overlay dialog disclaimer paywall",
    "comment": "comment comments cmt reply replies respond responses discussion disqus thread feedback",
    "teaser": "related recommended popular trending teaser more share sharing social tags follow",
    "signup": "newsletter subscribe signup login search form",
}

TRAITS = [*(f"<{kind}>" for kind in TAG_KINDS), *ATTRIBUTE_WORDS]


def trait_bits(names: Iterable[str]) -> int:
    """Return the bitmask for the given :data:`TRAITS`."""
    return sum(1 << TRAITS.index(name) for name in set(names))


_BLOCK_TAG_TRAITS = {
    tag: trait_bits([f"<{kind}>"])
    for kind, tags in TAG_KINDS.items()
    for tag in tags.split()
}
_WORD_TRAITS = {
    word: name for name, words in ATTRIBUTE_WORDS.items() for word in words.split()
}
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop", "aria-label")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Void elements, elements whose content is not prose, and form controls.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "template object svg canvas audio video select textarea button".split()
)
_CONTROL_TAGS = {"input", "select", "textarea", "button"}

# Open elements that a start tag implicitly closes when their end tags are omitted. Any block closes a paragraph.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_CLOSED_BY_ANY_BLOCK = {"p"}


@dataclass(frozen=True)
class Forest:
    """The nodes of several pages in document order. A page's root is its own ``parent``.

    The subtree of node ``i`` spans ``[i, end[i])``. Only leaves have ``texts``, ``chars`` and ``link_chars``.
    ``levels`` groups the non-root nodes by depth for bottom-up and top-down traversals.
    """

    texts: list[str]
    parent: np.ndarray
    depth: np.ndarray
    traits: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    marked: np.ndarray
    end: np.ndarray
    roots: np.ndarray
    page: np.ndarray
    levels: list[np.ndarray]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-node values over each subtree."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.arange(len(mask))
        for nodes in self.levels:
            ancestors[nodes] = np.where(
                mask[nodes], nodes, ancestors[self.parent[nodes]]
            )
        return ancestors


def _name_traits(name: str) -> int:
    words = map(str.lower, _NAME_WORD.findall(name))
    return trait_bits(_WORD_TRAITS[word] for word in words if word in _WORD_TRAITS)


def _is_hidden(tag: str, attributes: Mapping[str, str]) -> bool:
    """Check whether an element is hidden. Ignores ``html`` and ``body``, which sites hide until a script has run."""
    hidden = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return bool(hidden) and tag not in ("html", "body")


class _TreeBuilder:
    """Collects nodes as ``(parent, depth, traits, chars, link_chars, label)`` rows."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, int, int, int, int, bool]] = []
        self.texts: list[str] = []
        self.control_parents: list[int] = []
        self._traits_of_name = BoundedCache(_name_traits)

    def add_page(self, html: str) -> None:
        # Stacks of open elements and their nodes. Hidden or skipped elements and their descendants have no node.
        self._open, self._open_nodes = [""], [len(self.nodes)]
        self._open_counts: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0
        # Depth at which the current link opened, or 0 outside a link. An unclosed link ends with its block.
        self._link_depth = 0
        self.nodes.append((len(self.nodes), 0, 0, 0, 0, False))
        self.texts.append("")
        for kind, value, attributes in tokenize_html(
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        ):
            if kind == START:
                self._start(value, parse_attributes(attributes))
            elif kind == END:
                self._end(value)
            elif self._in_sight():
                self._run.append(value)
                self._run_link_chars += len(value) if self._link_depth else 0
        self._end_run()

    def _in_sight(self) -> bool:
        return len(self._open) == len(self._open_nodes)

    def _add_node(
        self, traits: int, text: str = "", link_chars: int = 0, label: str | None = None
    ) -> int:
        parent = self._open_nodes[-1]
        is_main_text = self.nodes[parent][-1] if label is None else label == "1"
        self.nodes.append(
            (parent, len(self._open_nodes), traits, len(text), link_chars, is_main_text)
        )
        self.texts.append(text)
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(0, text, min(self._run_link_chars, len(text)))
            self._run, self._run_link_chars = [], 0

    def _push(self, tag: str) -> None:
        self._open.append(tag)
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        if self._in_sight():
            self._end_run()
            self._open_nodes.pop()
        tag = self._open.pop()
        self._open_counts[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _start(self, tag: str, attributes: Mapping[str, str]) -> None:
        if tag in _BLOCK_TAG_TRAITS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, _CLOSED_BY_ANY_BLOCK)
            while self._open[-1] in tags_to_close:
                self._pop()
        parent = self._open_nodes[-1]
        if tag in _CONTROL_TAGS:
            self.control_parents.append(parent)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and self._in_sight():
                self._end_run()
        elif (
            tag in _SKIPPED_TAGS
            or not self._in_sight()
            or attributes
            and _is_hidden(tag, attributes)
        ):
            self._push(tag)
        elif tag in _BLOCK_TAG_TRAITS:
            self._end_run()
            traits = _BLOCK_TAG_TRAITS[tag]
            for name in attributes.keys() & _NAMING_ATTRIBUTES:
                traits |= self._traits_of_name[attributes[name]]
            self._open_nodes.append(
                self._add_node(traits, label=attributes.get(LABEL_ATTRIBUTE))
            )
            self._push(tag)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else 0
        elif tag == "body" and attributes.get(LABEL_ATTRIBUTE) == "1":
            self.nodes[parent] = (*self.nodes[parent][:-1], True)

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1] in _HEADING_TAGS:
            self._pop()
        elif self._open_counts.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br") and self._in_sight():
            self._end_run()


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse one or more pages. HTML entities are decoded, whitespace is collapsed, and ``<br>`` ends a text run."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html)
    parent, depth, traits, chars, link_chars, labels = np.array(
        builder.nodes, np.int64
    ).T.copy()
    roots, *levels = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )
    end = np.arange(len(parent)) + 1
    for nodes in reversed(levels):
        np.maximum.at(end, parent[nodes], end[nodes])
    controls = np.bincount(
        np.array(builder.control_parents, np.int64), minlength=len(parent)
    )
    page = np.cumsum(depth == 0) - 1
    return Forest(
        builder.texts,
        parent,
        depth,
        traits,
        chars,
        link_chars,
        controls,
        labels,
        end,
        roots,
        page,
        levels,
    )
