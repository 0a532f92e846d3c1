"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit is
linear. Each partition computes a fixed-size partial sum of the normal equations, so training can
use every labelled document. Isotonic regression on out-of-fold predictions then maps scores to the
probability of a positive label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches, map_texts, sum_vectors
from gleanery.llm.text_statistics import TextStatistics, compute_text_statistics
from gleanery.operators.joins import fits_broadcast, join_on_keys
from gleanery.storage.scratch import temporary_table

_NUM_STATISTICS = len(TextStatistics._fields)
_FOLDS = 3

# Prevent a low-variance statistic from turning a slightly unusual text into an extreme outlier.
_MIN_STDDEV = 0.1
_MAX_Z_SCORE = 5

# Calibration aggregates labels by score bin. Scores far outside [0, 1] are clipped to the edge bins.
_SCORE_STEPS = 1000
_SCORE_RANGE = (-1, 2)


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample ``num_features`` random features as cosine/sine pairs."""
        shape = len(mean), num_features // 2
        return cls(
            mean, stddev, np.random.default_rng(seed).normal(0, 1 / bandwidth, shape)
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, followed by a 1 for the intercept."""
        z_scores = (statistics - self.centre) / self.spread
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with a score-to-probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null or blank texts score 0.

        Each text is processed whole and needs roughly 40 times its size in memory.
        """
        return map_texts(self._score, text, "DOUBLE")

    def _score(self, texts: list[bytes]) -> np.ndarray:
        statistics = compute_text_statistics(texts)
        raw_scores = self.features(np.column_stack(statistics)) @ self.weights
        return np.where(
            statistics.log_words > 0, np.interp(raw_scores, *self.curve.T), 0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 192,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Scores depend only on the text, so identical texts score the same. Null or invalid labels, null
    ids and blank texts are skipped. Multiple labels for a document are averaged, and duplicate
    documents count as separate examples. With no training examples, every non-blank text scores 1.
    Other columns are ignored.
    """
    if num_features < 2 or bandwidth <= 0 or penalty <= 0:
        raise ValueError(
            "num_features must be at least 2, and bandwidth and penalty positive"
        )
    with temporary_table(
        _build_training_examples(docs, labels), "quality-examples"
    ) as examples:
        features = FourierFeatures.draw(
            *_compute_moments(examples), num_features, bandwidth, seed
        )
        equations = _normal_equations(examples, features)
        total = equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(total - fold, penalty) for fold in equations]
        )
        score_bins = _aggregate_labels_by_score(examples, features, out_of_fold_weights)
    curve = fit_isotonic_curve(score_bins) if score_bins else np.array([[0.0, 1.0]])
    return QualityModel(features, _solve_ridge(total, penalty), curve)


def fit_isotonic_curve(score_bins: list[tuple[float, float, float]]) -> np.ndarray:
    """Fit an isotonic calibration curve to ``(score, label_sum, count)`` rows.

    Uses the pool adjacent violators algorithm and returns the endpoints of each pool.
    """
    pools = []
    for score, label_sum, count in sorted(score_bins):
        min_score = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            min_score, _, pooled_sum, pooled_count = pools.pop()
            label_sum, count = label_sum + pooled_sum, count + pooled_count
        pools.append((min_score, score, label_sum, count))
    points = [
        (bound, label_sum / count)
        for *bounds, label_sum, count in pools
        for bound in bounds
    ]
    return np.unique(points, axis=0)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    labels_by_doc = valid_labels.groupBy("doc_id")
    labelled_ids = valid_labels.select("doc_id")
    # If the ids are too large to broadcast, featurizing every text is cheaper than shuffling texts.
    if fits_broadcast(labelled_ids):
        docs = docs.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
    doc_stats = docs.filter(
        F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S")
    ).select(
        "doc_id",
        # Assign duplicate texts to the same fold to prevent label leakage.
        F.pmod(F.xxhash64("text"), _FOLDS).alias("fold"),
        map_texts(_compute_text_statistics, "text", "ARRAY<DOUBLE>").alias(
            "statistics"
        ),
    )
    return join_on_keys(
        doc_stats, labels_by_doc.agg(F.avg("quality").alias("label")), ["doc_id"]
    )


def _compute_text_statistics(texts: list[bytes]) -> list[list[float]]:
    return np.column_stack(compute_text_statistics(texts)).tolist()


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[index] for index in range(_NUM_STATISTICS)]
    moments = examples.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    return mean, np.maximum(stddev, _MIN_STDDEV)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's normal equations as the augmented matrix ``[X^T X | X^T y]``."""
    sum_partition = partial(_sum_products, features=features)
    partial_sums = map_batches(
        examples, sum_partition, "fold INT, feature INT, vector ARRAY<DOUBLE>"
    )
    equations = _zero_equations(features)
    for fold, feature, vector in sum_vectors(partial_sums, "fold", "feature").collect():
        equations[fold, feature] = vector
    return equations


def _zero_equations(features: FourierFeatures) -> np.ndarray:
    size = 2 * features.frequencies.shape[1] + 1
    return np.zeros((_FOLDS, size, size + 1))


def _sum_products(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[Columns]:
    equations = _zero_equations(features)
    for folds, design_matrix, labels in _featurize_batches(batches, features):
        for fold, products in enumerate(equations):
            mask = folds == fold
            products += design_matrix[mask].T @ np.column_stack(
                [design_matrix[mask], labels[mask]]
            )
    nonzero_rows = np.nonzero(equations.any(axis=2))
    yield *nonzero_rows, list(equations[nonzero_rows])


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights. A negligible intercept penalty keeps empty input solvable."""
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _aggregate_labels_by_score(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list:
    scorer = partial(_score_out_of_fold, features=features, weights=weights)
    scored = map_batches(examples, scorer, "score DOUBLE, label DOUBLE")
    return scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()


def _score_out_of_fold(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, weights: np.ndarray
) -> Iterator[Columns]:
    for folds, design_matrix, labels in _featurize_batches(batches, features):
        scores = (design_matrix * weights[folds]).sum(axis=1).clip(*_SCORE_RANGE)
        yield np.round(scores * _SCORE_STEPS) / _SCORE_STEPS, labels


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
        )
        yield batch["fold"].to_numpy(), features(statistics), batch["label"].to_numpy()
