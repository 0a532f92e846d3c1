"""Test the quality classifier against reference solutions and on unseen texts."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from gleanery.llm.quality_model import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from gleanery.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    make_article,
    documents,
    make_df,
    make_junk_text,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

EXAMPLES = [
    (n, make_article(n, 1 + n % 5) if n % 3 else make_junk_text(n))
    for n in range(100, 220)
]
LABELS = [(n, int(n % 3 > 0)) for n, _ in EXAMPLES]


def fit(spark, rows, labels):
    labels_df = with_conflicting_columns(
        make_df(spark, labels, "doc_id BIGINT, quality INT")
    )
    return fit_quality_model(documents(spark, rows), labels_df)


def score_documents(spark, model, rows):
    return collect_rows(documents(spark, rows).select("doc_id", model.score("text")))


def test_text_statistics_match_hand_computed_values():
    actual = np.column_stack(compute_text_statistics(["É É É a1, $".encode(), b""]))
    expected = [
        np.log(6),
        np.log(1 + 7 / 5),
        4 / 7,
        3 / 4,
        1 / 7,
        1 / 7,
        1 / 7,
        2 / 5,
        1 / 5,
        2 / 5,
    ]
    assert actual == pytest.approx(np.array([expected, [0] * 10]))


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0, 1, 30))
    curve = fit_isotonic_curve(list(zip(range(30), positives, counts)))

    def mean(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    assert np.interp(range(30), *curve.T) == pytest.approx(expected)


def test_fit_solves_ridge_regression_and_classifies_unseen_texts(spark):
    model = fit(spark, EXAMPLES, LABELS[:90])
    statistics = np.column_stack(
        compute_text_statistics([text.encode() for _, text in EXAMPLES[:90]])
    )
    features = model.features(statistics)
    labels = np.array(LABELS[:90])[:, 1]
    gradient = features.T @ (features @ model.weights - labels) + 0.1 * np.append(
        model.weights[:-1], 0
    )
    assert gradient == pytest.approx(0, abs=1e-6)
    predictions = [
        (n, int(score >= 0.7))
        for n, score in score_documents(spark, model, EXAMPLES[90:])
    ]
    assert sorted(predictions) == LABELS[90:]


def test_scores_match_single_process_fit_and_calibration(spark):
    labels = [(n, label ^ (n % 7 == 0)) for n, label in LABELS]
    texts = [text.encode() for _, text in EXAMPLES]
    targets = np.array(labels)[:, 1]
    statistics = np.column_stack(compute_text_statistics(texts))
    scale = np.maximum(statistics.std(axis=0), 0.1)
    features = FourierFeatures.draw(statistics.mean(axis=0), scale, 192, 3.0, seed=0)(
        statistics
    )

    def fit_ridge(mask):
        subset = features[mask]
        penalties = np.diag([0.1] * 192 + [1e-9])
        return np.linalg.solve(subset.T @ subset + penalties, targets[mask] @ subset)

    hashes = np.array([xxhash.xxh64_intdigest(text, 42) for text in texts], np.uint64)
    folds = hashes.view(np.int64) % 3
    out_of_fold = (
        features * np.array([fit_ridge(folds != fold) for fold in range(3)])[folds]
    ).sum(axis=1)
    bins, bin_ids, counts = np.unique(
        out_of_fold.round(3), return_inverse=True, return_counts=True
    )
    curve = fit_isotonic_curve(list(zip(bins, np.bincount(bin_ids, targets), counts)))
    actual = sorted(score_documents(spark, fit(spark, EXAMPLES, labels), EXAMPLES))
    expected = np.interp(features @ fit_ridge(folds >= 0), *curve.T)
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-6)


def test_edge_case_rows(spark):
    edge_case_labels = [
        (1, 1),
        (2, 1),
        (None, 0),
        (4, 1),
        (4, 1),
        (4, None),
        (6, 0),
        (6, 1),
        (-5, 7),
    ]
    model = fit(spark, make_edge_case_rows() + EXAMPLES, LABELS + edge_case_labels)
    actual = score_documents(spark, model, make_edge_case_rows())
    assert_rows_equal(
        [row[:1] for row in actual], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 <= score <= 1 for _, score in actual)
    assert {score for doc_id, score in actual if doc_id in (1, 2, 3)} == {0}
    assert min(score for doc_id, score in actual if doc_id in (4, -5)) >= 0.7


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(100, 0)], 0.0), ([(100, 1)], 1.0)]
)
def test_fit_with_zero_or_one_label(spark, labels, score):
    model = fit(spark, EXAMPLES[:1], labels)
    assert sorted(score_documents(spark, model, [(1, make_article(1)), (2, "")])) == [
        (1, score),
        (2, 0.0),
    ]


def test_empty_table(spark):
    assert score_documents(spark, fit(spark, [], LABELS), []) == []
