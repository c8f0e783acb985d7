"""Gradient-boosted trees for binary classification, stored as arrays so a task can score the nodes it just parsed.

Spark ML's boosted trees only predict on DataFrame rows, which would send every node of every page through
the JVM and require a shuffle to regroup the nodes by page.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """A complete binary tree stored level by level. A sample goes right when its feature exceeds the threshold."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample. ``values`` has shape ``(n_features, n_samples)``."""
        flat = values.ravel()
        samples = np.arange(values.shape[1])
        node = np.zeros(len(samples), np.intp)
        for features, thresholds in zip(self.features, self.thresholds):
            node = 2 * node + (
                flat.take((features * len(samples)).take(node) + samples)
                > thresholds.take(node)
            )
        return self.leaves.take(node)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: list[Tree]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample. ``values`` has shape ``(n_features, n_samples)``."""
        return sum(tree.apply(values) for tree in self.trees)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
) -> Tree:
    """Grow one tree from gradient and Hessian histograms."""
    n_features = len(bins)
    samples = np.arange(bins.shape[1])
    global_bins = bins + _BINS * np.arange(n_features)[:, None]
    weights = [np.tile(derivative, n_features) for derivative in (gradient, hessian)]
    node, features, thresholds = np.zeros(len(samples), np.intp), [], []
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        hist_indices = (global_bins + node * n_features * _BINS).ravel()
        g, h = (
            np.bincount(hist_indices, weight, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weight in weights
        )
        gain = g**2 / (h + _L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_REGULARIZATION
        )
        feature, last_left_bin = np.divmod(
            gain.reshape(len(gain), -1).argmax(axis=1), _BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, last_left_bin])
        node = 2 * node + (bins[feature[node], samples] > last_left_bin[node])
    g, h = (
        np.bincount(node, derivative, 1 << depth) for derivative in (gradient, hessian)
    )
    return Tree(features, thresholds, -g / (h + _L2_REGULARIZATION))


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
    samples_per_tree: int = 8_000,
) -> BoostedTrees:
    """Minimize the logistic loss. Each tree uses about ``samples_per_tree`` samples, drawn by gradient magnitude."""
    rng = np.random.default_rng(0)
    edges = np.quantile(
        values, np.arange(1, _BINS + 1) / _BINS, axis=1, method="lower"
    ).T
    edges[:, 0], edges[:, -1] = values.min(axis=1), np.inf
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values)], np.uint8)

    ensemble, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        predicted = (1 + np.tanh(log_odds / 2)) / 2
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        importance = np.abs(gradient) + 1e-9
        sample_prob = np.minimum(importance * samples_per_tree / importance.sum(), 1)
        sampled = np.flatnonzero(rng.random(len(sample_prob)) < sample_prob)
        tree = _grow_tree(
            bins[:, sampled],
            edges,
            gradient[sampled] / sample_prob[sampled],
            hessian[sampled] / sample_prob[sampled],
            depth,
        )
        ensemble.append(tree._replace(leaves=learning_rate * tree.leaves))
        log_odds += ensemble[-1].apply(values)
    return BoostedTrees(ensemble)
