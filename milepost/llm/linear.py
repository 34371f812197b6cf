"""Bag-of-words features and logistic regression on terms associated with the positive class.

Terms are scaled by their log-count ratios and have a shared weight in addition to their own, as in
Wang and Manning, "Baselines and Bigrams" (2012), so a rare term contributes after few examples.
"""

import re
import zlib
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

_WORD, _STEM_LETTERS = re.compile(r"\w+"), 5
# Smoothing added to each text's length so that words in very short texts are not overweighted.
_PRIOR_WORDS = 20
# Feature selection thresholds: a term needs both significance (z-score) and effect size (ratio).
_MIN_LEANING, _MIN_RATIO = 4.5, 2.0
_STEPS, _LEARNING_RATE, _PENALTY = 300, 0.5, 0.1

Counts = TypeVar("Counts", Column, np.ndarray)


class Terms(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Compute square-root term frequencies of UTF-8 texts. Terms are hashed words and stems."""
        words = [_WORD.findall(text.decode().lower()) for text in texts.to_pylist()]
        lengths = np.array([len(text_words) for text_words in words], np.int64)
        codes = pa.array(
            list(chain.from_iterable(words)), pa.large_string()
        ).dictionary_encode()
        vocabulary = codes.dictionary.to_numpy(zero_copy_only=False)
        forms = (vocabulary, [f"{word[:_STEM_LETTERS]}*" for word in vocabulary])
        hashes = np.array(
            [[*map(zlib.crc32, map(str.encode, form))] for form in forms], np.int64
        )
        keys = (
            np.repeat(np.arange(len(texts)), lengths) << 32
            | hashes[:, codes.indices.to_numpy()]
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        row = unique_keys >> 32
        return cls(
            row,
            unique_keys & 0xFFFFFFFF,
            np.sqrt(counts / (lengths[row] + _PRIOR_WORDS)),
        )

    def where(self, mask: np.ndarray) -> "Terms":
        """Filter the entries with a boolean mask."""
        return Terms(*(column[mask] for column in self))

    def among(self, vocabulary: pd.Index) -> "Terms":
        """Map terms to their index in ``vocabulary``, dropping out-of-vocabulary terms."""
        indices = vocabulary.get_indexer(self.term)
        return self._replace(term=indices).where(indices >= 0)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A logistic regression model over indexed terms and a few dense features."""

    term_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def predict(self, terms: Terms, inputs: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``inputs``."""
        scores = np.bincount(
            terms.row, terms.value * self.term_weights[terms.term], len(inputs)
        )
        return _sigmoid(scores + inputs @ self.input_weights + self.intercept)


@dataclass(frozen=True, eq=False)
class TrainingTexts:
    """Texts restricted to ``width`` candidate terms; ``sizes`` holds their original term counts."""

    terms: Terms
    width: int
    sizes: np.ndarray

    def fit(
        self, inputs: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> LinearModel:
        """Fit a model to binary labels on the rows selected by ``mask``, ignoring all others."""
        row, term, value = self.terms.where(mask[self.terms.row])
        share = expected_positive_share(self.sizes[mask], labels[mask])
        totals = np.bincount(term, minlength=self.width)
        positives = np.bincount(term, labels[row], self.width)
        ratios = np.log(
            (positives / share + 1) / ((totals - positives) / (1 - share) + 1)
        )
        ratios *= (leaning(positives, totals, share) > _MIN_LEANING) & (
            ratios > np.log(_MIN_RATIO)
        )
        scaled = Terms((np.cumsum(mask) - 1)[row], term, value * ratios[term])
        scaled = scaled.where(scaled.value != 0)
        row_sums = np.bincount(scaled.row, scaled.value, mask.sum())
        dense = np.column_stack([row_sums, inputs[mask], np.ones(mask.sum())])
        w_term, (w_shared, *w_input, intercept) = _fit_adam(
            scaled, self.width, dense, labels[mask]
        )
        return LinearModel((w_term + w_shared) * ratios, np.array(w_input), intercept)


def expected_positive_share(sizes: np.ndarray, labels: np.ndarray) -> float:
    """Return the highest expected positive rate among texts containing an uninformative term.

    A common term is equally likely in every text; a rare one occurs in proportion to text size.
    """
    weightings = (np.ones(len(sizes)), sizes)
    return float(
        max((weights @ labels + 1) / (weights.sum() + 2) for weights in weightings)
    )


def leaning(positives: Counts, totals: Counts, share: float) -> Counts:
    """Return the z-score of a term's positive text count against the expected ``share``."""
    return (positives - totals * share) / ((totals + 2) * share * (1 - share)) ** 0.5


def _fit_adam(
    sparse: Terms, width: int, dense: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Fit sparse (L2-penalised) and dense weights with Adam. The last dense column is constant."""
    weights, momentum, mean_sq = np.zeros((3, width + dense.shape[1]))
    weights[-1] = np.log((labels.sum() + 0.01) / ((1 - labels).sum() + 1))
    for step in range(1, _STEPS + 1):
        text_scores = np.bincount(
            sparse.row, sparse.value * weights[sparse.term], len(labels)
        )
        errors = _sigmoid(text_scores + dense @ weights[width:]) - labels
        term_gradient = np.bincount(
            sparse.term, sparse.value * errors[sparse.row], width
        )
        gradient = np.append(term_gradient + _PENALTY * weights[:width], errors @ dense)
        momentum += 0.1 * (gradient - momentum)
        mean_sq += 0.01 * (gradient**2 - mean_sq)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return np.split(weights, [width])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
