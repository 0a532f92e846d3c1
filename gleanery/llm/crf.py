"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the weighted features of every element labelled 1, plus
a transition weight for each pair of adjacent labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class ChainCrf:
    """Feature weights for label 1, and transition weights indexed by previous and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        score_0 = 0.0
        score_1 = first_emission
        backpointers = []
        for emission in emissions:
            to_0 = (score_0 + trans_00, score_1 + trans_10)
            to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 > score_0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: Sequence[int],
    penalty: float = 0.05,
    num_steps: int = 200,
    learning_rate: float = 0.4,
) -> ChainCrf:
    """Maximise the L2-regularised conditional log-likelihood of concatenated sequences with Adam.

    With no training sequences all weights are 0, so the model always predicts label 0.
    """
    parameters = np.zeros(features.shape[1] + 4)
    if len(labels):
        lengths = np.asarray(lengths)
        starts = np.cumsum(lengths) - lengths
        rows_by_position = [
            starts[lengths > position] + position
            for position in range(1, lengths.max())
        ]
        non_start_rows = np.setdiff1d(np.arange(len(labels)), starts)
        transition_counts = np.bincount(
            2 * labels[non_start_rows - 1] + labels[non_start_rows], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)
        first_moment = second_moment = 0.0
        for step in range(1, num_steps + 1):
            expected = _expected_counts(
                _unpack_parameters(parameters),
                features,
                rows_by_position,
                non_start_rows,
            )
            gradient = observed - expected - penalty * parameters
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
            second_moment = (
                _SQUARES_MOMENTUM * second_moment
                + (1 - _SQUARES_MOMENTUM) * gradient**2
            )
            scale = np.sqrt(second_moment / (1 - _SQUARES_MOMENTUM**step)) + 1e-9
            parameters += (
                learning_rate
                * (1 - step / (num_steps + 1))
                * first_moment
                / (1 - _MOMENTUM**step)
                / scale
            )
    return _unpack_parameters(parameters)


def _unpack_parameters(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _expected_counts(
    model: ChainCrf,
    features: np.ndarray,
    rows_by_position: list[np.ndarray],
    non_start_rows: np.ndarray,
) -> np.ndarray:
    """Compute expected counts with the forward-backward algorithm, vectorised across sequences."""
    odds = np.exp((features @ model.weights).clip(-200, 200))
    emissions = np.column_stack([np.ones_like(odds), odds])
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    for rows in rows_by_position:
        forward[rows] *= _normalize_pairs(forward[rows - 1]) @ transitions
    for rows in reversed(rows_by_position):
        backward[rows - 1] *= _normalize_pairs(backward[rows]) @ transitions.T
    marginals = _normalize_pairs(forward / emissions * backward)[:, 1]
    prev_forward = forward[non_start_rows - 1]
    next_backward = backward[non_start_rows]
    normalizers = ((prev_forward @ transitions) * next_backward) @ np.ones((2, 1))
    return np.append(
        marginals @ features,
        transitions * (prev_forward.T @ (next_backward / normalizers)),
    )


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
