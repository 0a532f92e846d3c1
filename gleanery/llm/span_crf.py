"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

A tag sequence's score is the sum of the feature weights of its inside tokens, plus a transition
weight for each pair of adjacent tags. The forward and backward passes are prefix products of 2x2
matrices, computed with a parallel scan so that a million tokens take twenty rounds of vectorized
operations instead of a million sequential steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE, INSIDE, UNKNOWN = 0, 1, 2

# Clip scores so products of their exponentials cannot overflow. Probabilities saturate by then.
_MAX_LOG_ODDS = 100.0
_LBFGS_HISTORY_SIZE = 10


class Sequences(NamedTuple):
    """Concatenated sequences of tagged tokens, each token carrying its sequence's sample weight.

    ``features`` has one row of feature ids per token, where 0 means no feature. ``starts`` marks
    the first token of each sequence.
    """

    features: np.ndarray
    tags: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SpanCrf:
    """CRF parameters: feature weights, a bias for the inside tag, and tag transition weights."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its sequence."""
        emissions = self._emissions(features)
        forward, backward = _forward_backward(
            emissions, np.exp(self.transitions), starts
        )
        return _normalize_pairs(forward * emissions * backward)[INSIDE]

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = sum((self.weights.take(column) for column in features.T), self.bias)
        return np.stack(
            [
                np.ones(len(features)),
                np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
            ]
        )


def fit_span_crf(
    examples: Sequences, num_features: int, l2_penalty: float, max_steps: int = 120
) -> SpanCrf:
    """Fit a CRF by L2-regularized maximum likelihood, marginalizing over ``UNKNOWN`` tags.

    This allows training on partial annotations (Tsuboi et al., 2008). Feature ids start at 1.
    """
    tag_mask = np.stack([examples.tags != INSIDE, examples.tags != OUTSIDE])

    def unpack(params: np.ndarray) -> SpanCrf:
        transitions = params[-4:].clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS).reshape(2, 2)
        return SpanCrf(np.append(0.0, params[:-5]), params[-5], transitions)

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        emissions = model._emissions(examples.features)
        (log_z, expected), (constrained_log_z, observed) = (
            _log_partition_and_gradient(model, factors, examples)
            for factors in (emissions, emissions * tag_mask)
        )
        loss = log_z - constrained_log_z + l2_penalty * params @ params / 2
        return loss, expected - observed + l2_penalty * params

    inside, outside = (
        examples.weights @ (examples.tags == tag) + 1 for tag in (INSIDE, OUTSIDE)
    )
    initial_params = np.zeros(num_features + 5)
    initial_params[-5] = np.log(inside / outside)
    # Precondition by frequency on inside tokens so rare and common features train at similar rates.
    counts = np.append(
        _feature_sums(examples, examples.tags == INSIDE, num_features), [inside] * 5
    )
    return unpack(minimize(loss_fn, initial_params, 1 / (counts + 1) ** 0.5, max_steps))


def _log_partition_and_gradient(
    model: SpanCrf, emissions: np.ndarray, examples: Sequences
) -> tuple[float, np.ndarray]:
    """Return the sample-weighted log partition function and its gradient."""
    transitions = np.exp(model.transitions)
    starts = examples.starts
    forward, backward = _forward_backward(emissions, transitions, starts)
    alpha = _normalize_pairs(forward * emissions)[:, :-1]
    beta = (emissions * backward)[:, 1:]
    predicted = transitions.T @ alpha
    unnormalized = (
        np.where(starts, 1.0, np.insert(predicted, 0, 1.0, axis=1)) * emissions
    )
    pair_weights = (examples.weights * ~starts)[1:] / (predicted * beta).sum(axis=0)
    inside_probs = _normalize_pairs(forward * emissions * backward)[INSIDE]
    gradient = (
        _feature_sums(examples, inside_probs, len(model.weights) - 1),
        [examples.weights @ inside_probs],
        (transitions * (alpha * pair_weights @ beta.T)).ravel(),
    )
    return examples.weights @ np.log(unnormalized.sum(axis=0)), np.concatenate(gradient)


def _feature_sums(
    examples: Sequences, values: np.ndarray, num_features: int
) -> np.ndarray:
    weighted = examples.weights * values
    return sum(
        np.bincount(ids, weighted, num_features + 1) for ids in examples.features.T
    )[1:]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each token, excluding its own emission."""
    backward = _messages(emissions[:, ::-1], transitions.T, np.roll(starts, -1)[::-1])
    return _messages(emissions, transitions, starts), backward[:, ::-1]


def _messages(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    matrices = np.roll(emissions, 1, axis=1)[:, None] * transitions[..., None]
    # A matrix with identical rows resets the prefix product at the start of each sequence.
    matrices[..., starts] = 1.0
    return _running_products(matrices)


def _running_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product, normalized to sum to 1."""
    size = matrices.shape[-1]
    rows = np.empty((2, size))
    rows[:, :1] = matrices[0, :, :1]
    if size > 1:
        left = matrices[..., 0:-1:2]
        right = matrices[..., 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        rows[:, 1::2] = _running_products(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        rows[:, 2::2] = (rows[:, None, 1:-1:2] * matrices[..., 2::2]).sum(axis=0)
    return _normalize_pairs(rows)


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[0] + pairs[1])


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    scales: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS (Nocedal, 1980) with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history, scales)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * loss:
            break
    return params


def _newton_step(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    if not history:
        return scales * gradient / max(np.abs(scales * gradient).max(), 1)
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= scales * (param_delta @ grad_delta) / (grad_delta @ (scales * grad_delta))
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step
