"""Score toxicity by comparing a text's compressed size under toxic and non-toxic Zstandard dictionaries.

A toxic document is mostly non-toxic prose, so the few bytes saved on an insult are negligible over the full
text. Each word is therefore compressed as a separate window. A window is a hit if the toxic dictionary saves at least
a calibrated number of bytes, and a logistic regression maps hit count and text length to a probability.

For the same reason, the toxic dictionary is trained on discriminative windows rather than whole documents.
The non-toxic dictionary is trained on hard negatives: the non-toxic windows most similar to the toxic ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from statistics import median_high

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.batches import BoundedCache, map_text_batches, decoded, filter_by_text
from terrace.llm.minhash import MinHash
from terrace.llm.sampling import SampleBound, sample_texts

TRAINING_SAMPLE = SampleBound(rows=8_000, text_bytes=32 << 20)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Zstandard stores very short input uncompressed. Compressible padding forces it to compress the window too.
_PADDING = bytes(24)

# Delimit both ends of a window so that a full dictionary match saves clearly more than a partial match.
_WINDOW_TEMPLATE = b"<[(%b)]>"

_DICTIONARY_BYTES = 120_000
_COMMON_WINDOWS = 200
_SIMILAR_WINDOWS = 2_000
_STEM_BYTES = (5, 6, 7, 8)
_FOLDS = 4
_MARGINS = range(1, 9)

# A discriminative window is at least _MIN_LIFT times as frequent in toxic documents. _SIGNIFICANCE_LEVEL
# bounds the probability that any window qualifies by chance (Bonferroni correction).
_MIN_LIFT = 16
_SIGNIFICANCE_LEVEL = 0.01


def _split_windows(text: bytes) -> list[bytes]:
    return decoded(text).lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


class _Compressor:
    """Measures the compressed size of windows using a given dictionary."""

    def __init__(self, dictionary: bytes):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=6,
            search_log=6,
            hash_log=16,
            chain_log=17,
            window_log=17,
        )
        dict_data = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            dict_data=dict_data, compression_params=params
        ).compress

    def length(self, window: bytes) -> int:
        return len(self._compress(_WINDOW_TEMPLATE % window + _PADDING))


def _build_dictionary(windows: Sequence[bytes]) -> bytes:
    """Build a dictionary from ranked windows, placing the most important last, where references are cheapest."""
    return (
        b"".join(_WINDOW_TEMPLATE % window for window in reversed(windows))[
            -_DICTIONARY_BYTES:
        ]
        + b"\n" * 8
    )


def _build_features(hits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length, the last column, only discounts hits and has no effect on texts without any."""
    return np.column_stack(
        [
            np.ones(len(hits)),
            np.log1p(hits),
            hits > 0,
            np.log1p(window_counts) * (hits > 0),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass
class ToxicityModel:
    """Two compression dictionaries, the ``margin`` in bytes required for a hit, and the logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    margin: int = 1
    weights: Sequence[float] = (-10.0, 0.0, 0.0, 0.0)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "savings"}

    @cached_property
    def savings(self) -> BoundedCache:
        """Per-window cache of the bytes saved by the toxic dictionary relative to the non-toxic one."""
        toxic = _Compressor(self.toxic_dictionary)
        non_toxic = _Compressor(self.ordinary_dictionary)
        return BoundedCache(
            lambda window: non_toxic.length(window) - toxic.length(window)
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each full text is toxic, or 0 for a text with no words."""
        hits = np.zeros(len(texts))
        window_counts = np.zeros(len(texts))
        for i, windows in enumerate(map(_split_windows, texts)):
            bytes_saved = np.fromiter(
                map(self.savings.__getitem__, windows), np.int64, len(windows)
            )
            hits[i], window_counts[i] = np.count_nonzero(
                bytes_saved >= self.margin
            ), len(windows)
        return np.where(
            window_counts > 0,
            _logistic(_build_features(hits, window_counts) @ self.weights),
            0.0,
        ).round(6)


def _log_likelihood_ratio(
    toxic: np.ndarray, non_toxic: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the counts where the toxic lift is at least ``_MIN_LIFT``, and 0 elsewhere."""
    total = np.maximum(toxic + non_toxic, 1)
    ratio = toxic * np.log(np.maximum(toxic, 1) / total / toxic_share)
    ratio += non_toxic * np.log(np.maximum(non_toxic, 1) / total / (1 - toxic_share))
    return np.where(
        toxic * (1 - toxic_share) >= _MIN_LIFT * non_toxic * toxic_share, ratio, 0
    )


class _TrainingSet:
    """Labelled documents as a sparse count matrix: ``document`` id, ``window`` id and occurrence count (``times``)."""

    def __init__(self, texts: Sequence[bytes], toxic: Sequence[bool]):
        window_ids: dict[bytes, int] = {}
        entries = [np.empty((0, 3), np.int32)]
        for doc_id, counts in enumerate(map(Counter, map(_split_windows, texts))):
            rows = [
                (doc_id, window_ids.setdefault(window, len(window_ids)), count)
                for window, count in counts.items()
            ]
            entries.append(np.array(rows, np.int32).reshape(-1, 3))
        self.document, self.window, self.times = np.vstack(entries).T
        self.windows = list(window_ids)
        self.toxic = np.array(toxic, bool)
        # Group by stem to pool rare variants of an insult. A window no longer than the stem forms its own group.
        self.stems = []
        for length in _STEM_BYTES:
            stem_ids: dict[tuple[bytes, bool], int] = {}
            keys = ((window[:length], len(window) > length) for window in self.windows)
            self.stems.append(
                np.array(
                    [stem_ids.setdefault(key, len(stem_ids)) for key in keys], np.int32
                )
            )

    def per_document(self, window_values: np.ndarray) -> np.ndarray:
        """Sum ``window_values`` per document, weighted by each window's occurrence count."""
        return np.bincount(
            self.document, self.times * window_values[self.window], len(self.toxic)
        )

    def train(self, train_mask: np.ndarray) -> ToxicityModel:
        """Train both dictionaries on the documents selected by ``train_mask``."""
        toxic, non_toxic = (
            np.bincount(
                self.window[(train_mask & class_mask)[self.document]],
                minlength=len(self.windows),
            )
            for class_mask in (self.toxic, ~self.toxic)
        )
        toxic_share = (toxic.sum() + 1) / (toxic.sum() + non_toxic.sum() + 2)
        llr = _log_likelihood_ratio(toxic, non_toxic, toxic_share)
        stem_llrs = [
            _log_likelihood_ratio(
                np.bincount(s, toxic), np.bincount(s, non_toxic), toxic_share
            )[s]
            for s in self.stems
        ]
        is_significant = (llr > 0) & (
            np.max([llr, *stem_llrs], axis=0)
            >= np.log(len(self.windows) / _SIGNIFICANCE_LEVEL)
        )
        toxic_dictionary = _build_dictionary(
            self._ranked(np.where(is_significant, llr, 0))
        )

        # Start with the most frequent non-toxic windows, then add those the toxic dictionary still compresses better.
        common = self._ranked(np.where(is_significant, 0, non_toxic))
        savings = ToxicityModel(
            toxic_dictionary, _build_dictionary(common[:_COMMON_WINDOWS])
        ).savings
        hard_negatives = islice(
            (window for window in common if savings[window] > 1), _SIMILAR_WINDOWS
        )
        return ToxicityModel(
            toxic_dictionary,
            _build_dictionary([*hard_negatives, *common[:_COMMON_WINDOWS]]),
        )

    def _ranked(self, importance: np.ndarray) -> list[bytes]:
        order = np.argsort(-importance, kind="stable")[: np.count_nonzero(importance)]
        return [self.windows[window_id] for window_id in order.tolist()]


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a logistic regression with a small L2 penalty by Newton's method, and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.05
    for _ in range(30):
        predicted = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - toxic)) + l2_penalty * weights
        )
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    loss = sample_weights @ np.logaddexp(
        0, np.where(toxic, -1, 1) * (features @ weights)
    )
    return float(loss), weights.tolist()


def _calibrate(
    hits: np.ndarray, window_counts: np.ndarray, *fit_args: np.ndarray
) -> tuple[float, list[float]]:
    """Fit the calibration curve, dropping the length feature if the same hits would score higher in a longer text."""
    loss, weights = _fit_logistic_regression(
        _build_features(hits, window_counts), *fit_args
    )
    if weights[-1] <= 0:
        return loss, weights
    loss, weights = _fit_logistic_regression(
        _build_features(hits, window_counts)[:, :-1], *fit_args
    )
    return loss, [*weights, 0.0]


def _drop_near_duplicates(
    texts: Sequence[bytes], labels: Sequence[bool]
) -> tuple[list[bytes], list[bool]]:
    """Deduplicate texts that have the same label and share either of their two smallest shingle hashes.

    Otherwise every word of a heavily duplicated text would look discriminative.
    """
    seen: set[tuple[bool, int]] = set()
    unique_indices = []
    minhash = MinHash(shingle_words=8)
    for i, (text, label) in enumerate(zip(texts, labels)):
        keys = {(label, shingle) for shingle in minhash.shingles(text)[:2].tolist()}
        if seen.isdisjoint(keys):
            unique_indices.append(i)
        seen |= keys
    return [texts[i] for i in unique_indices], [labels[i] for i in unique_indices]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: SampleBound = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Fit a model on a ``sample`` of the documents labelled 1 or 0 in ``labels``; other labels are ignored.

    The margin and regression weights are calibrated by cross-validation, with classes reweighted to match the toxic
    rate across all labels. If either class is missing, the model classifies everything as non-toxic.
    """
    label = named(label_column).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        named(id_column), (label == 1).alias(label_column)
    )
    sampled = sample_texts(
        docs,
        valid_labels,
        sample,
        id_column=id_column,
        text_column=text_column,
        label_column=label_column,
    )
    training = _TrainingSet(*_drop_near_duplicates(*sampled))
    toxic = training.toxic
    if toxic.all() or not toxic.any() or not training.windows:
        return ToxicityModel(_build_dictionary([]), _build_dictionary([]))

    hits = {margin: np.zeros(len(toxic)) for margin in _MARGINS}
    for fold in range(_FOLDS):
        holdout_mask = np.arange(len(toxic)) % _FOLDS == fold
        savings, bytes_saved = training.train(~holdout_mask).savings, np.zeros(
            len(training.windows)
        )
        holdout_window_ids = np.flatnonzero(
            np.bincount(training.window[holdout_mask[training.document]])
        ).tolist()
        bytes_saved[holdout_window_ids] = [
            savings[training.windows[window_id]] for window_id in holdout_window_ids
        ]
        for margin, counts in hits.items():
            counts[holdout_mask] = training.per_document(bytes_saved >= margin)[
                holdout_mask
            ]

    prior = valid_labels.agg(F.avg(named(label_column).cast("int"))).first()[0]
    sample_weights = np.where(
        toxic, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean())
    )
    window_counts = training.per_document(np.ones(len(training.windows)))
    fits = {
        margin: _calibrate(counts, window_counts, toxic, sample_weights)
        for margin, counts in hits.items()
    }
    model = training.train(np.ones(len(toxic), bool))
    # Choose the median of the near-optimal margins to leave tolerance in both directions.
    min_loss, _ = min(fits.values())
    model.margin = median_high(
        margin for margin, (loss, _) in fits.items() if loss <= min_loss + 1
    )
    model.weights = fits[model.margin][1]
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``score`` from 0 to 1 for each row, without a shuffle.

    The score depends only on the text, which is not truncated. Null texts and texts with no words score 0.
    The score overwrites any ``keep`` column of the same name.
    """
    return map_text_batches(
        docs,
        text_column,
        lambda texts: zip(model.scores(texts).tolist()),
        "score double",
        keep=keep,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    cutoff: float = 0.5,
) -> DataFrame:
    """Return the rows scoring below ``cutoff`` unchanged, including those with null or empty text."""
    return filter_by_text(docs, text_column, lambda texts: model.scores(texts) < cutoff)
