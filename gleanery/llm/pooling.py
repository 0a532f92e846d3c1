"""Learned pooling of word-level toxicity probabilities into a text-level score.

Words that are usually toxic also have benign uses, and longer texts are more likely to contain one.
A single flagged word is therefore weak evidence in a long text, while two are strong evidence in a
short one. A logistic regression learns this from three features of each labelled text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gleanery.llm.span_crf import minimize

# Quantization step per feature. Binning bounds the training set size for any number of texts.
STEPS = np.array([0.5, 0.1, 0.5])

_MIN_UNCERTAINTY = 1e-4

# Bias and weights for which the score equals ``suspicion``. L2 regularization shrinks towards them.
_DEFAULT_WEIGHTS = np.array([0.0, 1.0, 0.0, 0.0])


class Evidence(NamedTuple):
    """Per-text aggregates of word-level toxicity probabilities.

    ``suspicion`` is a noisy-OR score that any word is toxic, ``suspects`` is a soft count of toxic
    words, and ``words`` is the word count. Probabilities are squared so that the many small values
    in a long text contribute little.
    """

    suspicion: np.ndarray
    suspects: np.ndarray
    words: np.ndarray

    def figures(self) -> np.ndarray:
        """Return per-text features: log odds, log soft count and suspicion-weighted log length."""
        prob = self.suspicion.clip(_MIN_UNCERTAINTY, 1 - _MIN_UNCERTAINTY)
        weighted_length = self.suspicion * np.log1p(self.words)
        return np.column_stack(
            [np.log(prob / (1 - prob)), np.log1p(self.suspects), weighted_length]
        )


def aggregate_evidence(
    word_probs: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> Evidence:
    """Aggregate word probabilities per text. ``text_indices`` maps each word to its text."""
    squared_probs = word_probs**2
    clean_probs = np.ones(num_texts)
    np.multiply.at(clean_probs, text_indices, 1 - squared_probs)
    toxic_counts, word_counts = (
        np.bincount(text_indices, weights, num_texts)
        for weights in (squared_probs, None)
    )
    return Evidence(np.sqrt(1 - clean_probs), toxic_counts, word_counts)


@dataclass(frozen=True)
class PoolingModel:
    """Logistic regression bias and weights for the text-level features."""

    bias: float
    weights: np.ndarray

    def score(self, evidence: Evidence) -> np.ndarray:
        """Return a score in [0, 1] per text. Texts whose word probabilities are all 0 score 0."""
        probs = _logistic(self.bias + (evidence.figures() * self.weights).sum(axis=1))
        return np.where(evidence.suspicion > 0, probs, 0.0)


def fit_pooling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> PoolingModel:
    """Fit the model to weighted toxic and clean examples, using balanced class weights.

    Balancing makes scores independent of the ratio of clean to toxic texts in the training data.
    """
    balanced_weights = (
        weights * (weights.sum() / 2 / np.bincount(labels, weights))[labels]
    )
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        delta = params - _DEFAULT_WEIGHTS
        loss = (
            balanced_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty * delta @ delta / 2
        )
        return (
            loss,
            balanced_weights * (_logistic(logits) - labels) @ design_matrix
            + penalty * delta,
        )

    best_params = minimize(
        loss_and_gradient,
        _DEFAULT_WEIGHTS,
        np.ones(len(_DEFAULT_WEIGHTS)),
        max_steps=200,
    )
    return PoolingModel(best_params[0], best_params[1:])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
