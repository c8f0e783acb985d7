"""Compute numeric features for each DOM node from its subtree, markup, ancestors and siblings."""

from __future__ import annotations

import numpy as np

from terrace.llm.html.dom import TRAITS, Forest, trait_bits

_CONTENT_TAGS = ("<article>", "<main>")
_CONTENT_TRAITS = (*_CONTENT_TAGS, "content")
_BOILERPLATE_TRAITS = (
    *("<nav>", "<aside>", "<header>", "<footer>", "<form>"),
    *(
        "menu",
        "top",
        "bottom",
        "side",
        "advert",
        "notice",
        "comment",
        "teaser",
        "signup",
    ),
)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _has_any_trait(traits: np.ndarray, *names: str) -> np.ndarray:
    return traits & trait_bits(names) != 0


def _markup_features(forest: Forest) -> list[np.ndarray]:
    """Flag each node's own traits (its parent's for text nodes) and its inherited content and boilerplate traits."""
    node_traits = np.where(
        forest.chars > 0, forest.traits[forest.parent], forest.traits
    )
    inherited = forest.traits.copy()
    for nodes in forest.levels:
        inherited[nodes] |= inherited[forest.parent[nodes]]
    return [
        *(_has_any_trait(node_traits, name) for name in TRAITS),
        *(
            _has_any_trait(inherited, name)
            for name in _CONTENT_TRAITS + _BOILERPLATE_TRAITS
        ),
    ]


def _sibling_features(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute sibling counts, text length relative to the longest sibling, and relative text offset in the parent."""
    parent, is_child = forest.parent, forest.depth > 0
    max_chars = np.zeros_like(chars)
    np.maximum.at(max_chars, parent, chars * is_child)
    offsets = np.cumsum(forest.chars) - forest.chars
    count = np.bincount(parent, is_child, len(parent))[parent]
    return [
        count,
        count[parent],
        _ratio(chars, max_chars[parent]),
        _ratio(offsets - offsets[parent], chars[parent]),
    ]


def _sibling_similarity_features(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute the count and text share of structurally similar siblings, such as paragraphs or comments."""
    height = np.zeros_like(chars)
    for nodes in reversed(forest.levels):
        np.maximum.at(height, forest.parent[nodes], height[nodes] + 1)
    _, markup_id = np.unique(forest.traits, return_inverse=True)
    _, structure_id = np.unique(markup_id * len(chars) + height, return_inverse=True)
    _, group_id, count = np.unique(
        forest.parent * len(chars) + structure_id,
        return_inverse=True,
        return_counts=True,
    )
    features = [
        height,
        count[group_id],
        _ratio(np.bincount(group_id, chars)[group_id], chars[forest.parent]),
    ]
    return [*features, *(values[forest.parent] for values in features)]


def _heading_features(forest: Forest) -> list[np.ndarray]:
    """Count headings per subtree and page, and sibling sections. A section is a node that starts with a heading."""
    node = np.arange(len(forest.parent))
    is_heading = _has_any_trait(forest.traits, "<headline>", "<heading>")
    text_nodes = np.append(np.flatnonzero(forest.chars), len(node))
    first_text = text_nodes[np.searchsorted(text_nodes, node)]
    first_text_parent = forest.parent[np.minimum(first_text, len(node) - 1)]
    is_section = (
        (first_text < forest.end) & is_heading[first_text_parent] & (forest.depth > 0)
    )
    n_sections = np.bincount(forest.parent, is_section, len(node))[forest.parent]
    max_sections = n_sections * is_section
    for nodes in forest.levels:
        max_sections[nodes] = np.maximum(
            max_sections[nodes], max_sections[forest.parent[nodes]]
        )
    n_headings = forest.subtree_sums(is_heading)
    return [
        is_section,
        n_sections,
        max_sections,
        n_headings,
        n_headings[forest.roots[forest.page]],
    ]


def _common_ancestor_features(
    anchor: np.ndarray, forest: Forest, *subtree_stats: np.ndarray
) -> list[np.ndarray]:
    """Compute distances to the lowest common ancestor with ``anchor``, and statistics for it and its two branches."""
    node, depth = np.arange(len(anchor)), forest.depth
    on_anchor_path = (node <= anchor) & (anchor < forest.end)
    lca = forest.nearest(on_anchor_path)
    node_branch = forest.nearest(on_anchor_path[forest.parent])
    next_on_path = node.copy()
    path_nodes = np.flatnonzero(on_anchor_path & (depth > 0))
    next_on_path[forest.parent[path_nodes]] = path_nodes
    texts_before = np.cumsum(forest.chars > 0)
    distances = [
        depth - depth[lca],
        depth[anchor] - depth[lca],
        texts_before[anchor] - texts_before[lca],
    ]
    branch_stats = [
        values[subtree]
        for subtree in (lca, node_branch, next_on_path[lca])
        for values in subtree_stats
    ]
    return [node >= anchor, *distances, *branch_stats]


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node on its page. Ties go to the first in document order."""
    return np.lexsort((-scores, forest.page))[forest.roots][forest.page]


def node_features(forest: Forest) -> np.ndarray:
    """Build the ``(n_features, n_nodes)`` feature matrix. Each page's features are independent of other pages."""
    subtree_sums = forest.subtree_sums
    depth = forest.depth
    traits = forest.traits
    root = forest.roots[forest.page]
    parent = forest.parent
    is_text = forest.chars > 0
    chars = subtree_sums(forest.chars)
    text_runs = subtree_sums(is_text)
    controls = subtree_sums(forest.controls)
    text_share = _ratio(chars, chars[root])
    link_density = _ratio(subtree_sums(forest.link_chars), chars)
    text_density = _ratio(chars, forest.end - np.arange(len(chars)))

    is_headline = _has_any_trait(traits, "<headline>")
    is_content = _has_any_trait(traits, *_CONTENT_TRAITS)
    headlines = subtree_sums(is_headline)
    content_tags = subtree_sums(_has_any_trait(traits, *_CONTENT_TAGS))
    headlines_before = np.cumsum(is_headline)
    subtree_stats = [
        text_share,
        link_density,
        text_density,
        text_runs,
        controls,
        headlines,
    ]
    features = [is_text, depth, chars, content_tags, *subtree_stats]
    features += [
        values[ancestor]
        for ancestor in (parent, parent[parent])
        for values in subtree_stats
    ]
    features += [headlines[root], content_tags[root], subtree_sums(is_content)[root]]
    features += [headlines_before - headlines_before[root]]

    # Names can mislead: a layout wrapper may be named after its sidebar. Add its content statistics to disambiguate.
    is_boilerplate = _has_any_trait(traits, *_BOILERPLATE_TRAITS)
    nearest_boilerplate = forest.nearest(is_boilerplate)
    nearest_content = forest.nearest(is_content)
    for nearest in (nearest_boilerplate, nearest_content):
        features += [
            np.where(depth[nearest] > 0, values[nearest], -1)
            for values in (text_share, headlines, content_tags)
        ]
    features += [np.sign(depth[nearest_content] - depth[nearest_boilerplate])]
    features += [depth[forest.nearest(is_boilerplate & (headlines == 0))] > 0]

    # Without naming hints, the main text is near the last headline and the container with the most non-link text.
    last_headline = _argmax_per_page(forest, is_headline * np.arange(len(depth)))
    largest_container = _argmax_per_page(
        forest,
        np.bincount(parent[parent], forest.chars - forest.link_chars, len(depth)),
    )
    for anchor in (last_headline, largest_container):
        features += _common_ancestor_features(
            anchor, forest, text_share, link_density, text_runs
        )
    features += [
        *_markup_features(forest),
        *_sibling_features(forest, chars),
        *_sibling_similarity_features(forest, chars),
        *_heading_features(forest),
    ]
    return np.array(features, np.float32)
