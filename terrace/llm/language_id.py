"""Identify languages by kernel ridge regression over a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. The full kernel matrix is approximated from a small set of landmark texts (the Nystroem
method), and a one-vs-rest ridge regression is fitted for each language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from terrace.llm.batches import map_text_batches, decoded
from terrace.llm.sampling import SampleBound, sample_texts

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleBound(rows=6_000, text_bytes=24 << 20)

_SLOT_BITS = 18
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 18
_MATRIX_CELLS = 1 << 22

# Short texts are hardest to classify, so each training text is augmented with an excerpt of one of these lengths.
_EXCERPT_CHARS = (8, 16, 32, 64, 128)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _ngram_presence(text: str, max_n: int) -> np.ndarray:
    """Return a boolean mask of the hash slots of all 1- to ``max_n``-character n-grams in the full lowercased text."""
    present = np.zeros(1 << _SLOT_BITS, bool)
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHUNK_CHARS):
        code_points = np.frombuffer(
            padded[start : start + _CHUNK_CHARS + max_n - 1].encode("utf-32-le"),
            np.uint32,
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(max_n, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_FACTOR
            present[(hashes >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)] = True
    return present


def _feature_matrices(
    texts: Sequence[str], slots: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield size-bounded matrices whose rows are L2-normalized presence vectors restricted to ``slots``."""
    for batch in batched(texts, max(_MATRIX_CELLS // len(slots), 1)):
        matrix = np.empty((len(batch), len(slots)), np.float32)
        for row, text in zip(matrix, batch):
            present = _ngram_presence(text, max_n)
            np.multiply(
                present.view(np.uint8).take(slots),
                np.float32(np.count_nonzero(present) ** -0.5),
                out=row,
            )
        yield matrix


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with the landmark kernel and ridge coefficients combined into per-slot ``weights``."""

    languages: Sequence[str]
    slots: np.ndarray
    weights: np.ndarray
    longest_gram: int

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the top-scoring language for each text, with its regression score clipped to [0, 1]."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        raw_scores = np.vstack(
            [
                x @ self.weights
                for x in _feature_matrices(texts, self.slots, self.longest_gram)
            ]
        )
        scores = raw_scores.max(axis=1).astype(float).clip(0, 1).round(4)
        return [
            (
                (self.languages[best_index], score)
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, raw_scores.argmax(axis=1), scores.tolist()
            )
        ]


def _build_training_examples(
    texts: Sequence[str], languages: Sequence[str]
) -> list[tuple[str, str]]:
    """Deduplicate labelled texts, add excerpts and interleave the languages so that any prefix is balanced."""
    counts: Counter[str] = Counter()
    examples = []
    for text, language in dict.fromkeys(zip(texts, languages)):
        counts[language] += 1
        middle, length = (
            len(text) // 2,
            _EXCERPT_CHARS[counts[language] % len(_EXCERPT_CHARS)],
        )
        examples += [
            (counts[language], example, language)
            for example in (text, text[middle : middle + length])
        ]
    return [
        (text, language) for _, text, language in sorted(examples) if _has_letter(text)
    ]


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample: SampleBound = TRAINING_SAMPLE,
    num_landmarks: int = 384,
    max_ngram: int = 4,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Fit a model on a ``sample`` of the rows with an id, a label and at least one letter.

    Ids are used only for sampling. If no rows qualify, the model predicts ``und`` for every text.
    """
    texts, labels = sample_texts(
        labelled_docs,
        labelled_docs,
        sample,
        id_column=id_column,
        text_column=text_column,
        label_column=label_column,
    )
    examples = _build_training_examples([decoded(text) for text in texts], labels)
    if not examples:
        return LanguageModel(
            (), np.empty(0, np.intp), np.empty((0, 0), np.float32), max_ngram
        )
    texts, labels = zip(*examples)
    languages = sorted(set(labels))
    targets = np.array(labels)[:, None] == np.array(languages)

    # N-grams absent from every landmark do not contribute to any kernel value.
    slots = np.flatnonzero(
        sum(_ngram_presence(text, max_ngram) for text in texts[:num_landmarks])
    )
    basis = np.vstack(
        list(_feature_matrices(texts[:num_landmarks], slots, max_ngram))
    ).T
    kernel = np.vstack(
        [matrix @ basis for matrix in _feature_matrices(texts, slots, max_ngram)]
    ).astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh(kernel[:num_landmarks])
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel @ whitening
    coefficients = np.linalg.solve(
        features.T @ features + reg_param * np.eye(features.shape[1]),
        features.T @ targets,
    )
    return LanguageModel(
        languages,
        slots,
        basis @ (whitening @ coefficients).astype(np.float32),
        max_ngram,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and a ``score`` in [0, 1] for each row, without a shuffle.

    Predictions use only the text, untruncated. Text that is null or has no letters gets ``und`` with score 0. Ties
    are broken alphabetically. The two output columns overwrite ``keep`` columns of the same names.
    """

    def predict(texts: list[bytes]) -> list[tuple]:
        return model.predict([decoded(text) for text in texts])

    return map_text_batches(
        docs, text_column, predict, "lang_pred string, score double", keep=keep
    )
