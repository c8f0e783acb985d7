"""Extract the main text of web pages and remove boilerplate.

Boosted trees predict, for each node, the log-odds that its subtree contains main text. Classifying nodes independently
could keep a paragraph inside a dropped comment section, so each page's labels are decoded jointly: the result is the
most likely labelling in which every kept node has a kept parent.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from terrace.llm.batches import map_text_batches, decoded
from terrace.llm.html.boosting import BoostedTrees, fit_boosted_trees
from terrace.llm.html.dom import Forest, parse_pages
from terrace.llm.html.features import node_features
from terrace.llm.html.layouts import generate_training_pages

TRAINING_PAGES = 3_200

# Small batches keep the feature matrix in the CPU cache.
_BATCH_BYTES = 1 << 19


def fit_extractor(labelled_pages: Sequence[str]) -> BoostedTrees:
    """Fit an extractor on pages whose main-text blocks are labelled ``data-main-text="1"``."""
    forest = parse_pages(labelled_pages)
    return fit_boosted_trees(
        node_features(forest), forest.subtree_sums(forest.marked * forest.chars) > 0
    )


@functools.cache
def general_extractor(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Return a site-agnostic model fitted on ``pages`` synthetic layouts. The model is cached per process."""
    return fit_extractor(generate_training_pages(pages))


def decode_hierarchy(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to every kept node having a kept parent."""
    gain = log_odds.astype(float)
    for nodes in reversed(forest.levels):
        np.add.at(gain, forest.parent[nodes], np.maximum(gain[nodes], 0))
    keep_mask = gain > 0
    for nodes in forest.levels:
        keep_mask[nodes] &= keep_mask[forest.parent[nodes]]
    return keep_mask


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return each page's predicted main-text blocks in document order, joined by newlines."""
    forest = parse_pages(pages)
    keep_mask = decode_hierarchy(forest, model.log_odds(node_features(forest)))
    leaves = np.flatnonzero(keep_mask & (forest.chars > 0))
    blocks: list[list[str]] = [[] for _ in pages]
    for page, leaf in zip(forest.page[leaves].tolist(), leaves.tolist()):
        blocks[page].append(forest.texts[leaf])
    return ["\n".join(texts) for texts in blocks]


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    *,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` and its ``n_chars`` for each row, without a shuffle.

    Pages are parsed in full, however long, deeply nested or malformed. Null or empty pages and pages without main
    text yield an empty string. Rows are processed independently, so null and duplicate IDs have no effect.
    Output columns overwrite ``keep`` columns with the same name.
    """

    def extract_batch(batch: list[bytes]) -> list[tuple]:
        return [
            (text, len(text))
            for text in predict_main_texts([decoded(html) for html in batch], model)
        ]

    return map_text_batches(
        pages,
        html_column,
        extract_batch,
        "text string, n_chars long",
        keep=keep,
        batch_bytes=_BATCH_BYTES,
    )
