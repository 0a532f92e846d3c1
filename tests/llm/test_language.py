"""Test language profiles against a reference computation and predictions on held-out texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from gleanery.llm.language import (
    LanguageModel,
    bundle,
    fit_language_model,
    letter_vector,
    trigrams,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def fit(spark, rows):
    return fit_language_model(
        with_conflicting_columns(make_df(spark, rows, "text STRING, lang STRING"))
    )


def predict_languages(spark, model, rows):
    predictions = documents(spark, rows).select(
        "doc_id", model.predict("text").alias("language")
    )
    return collect_rows(predictions.select("doc_id", "language.*"))


def test_profile_is_weighted_sum_of_trigram_vectors():
    normalized = " été été ты k "
    expected = np.zeros(64)
    for trigram, count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        signs = [1 - 2.0 * letter_vector(ord(letter), 64) for letter in trigram]
        expected += np.roll(signs[0], 2) * np.roll(signs[1], 1) * signs[2] * count**0.5
    (actual,) = bundle([trigrams("Été, ÉTÉ!\n42 ты-k".encode())], np.array([0]), 64)
    assert actual == pytest.approx(expected, abs=1e-4)


def test_predicts_language_of_short_unseen_texts(spark):
    model = fit(
        spark,
        [(make_prose(n, 50, lang), lang) for lang in SYLLABLES for n in range(10)],
    )
    labels = [lang for lang in SYLLABLES for _ in range(30)]
    rows = [(n, make_prose(100 + n, 4, lang)) for n, lang in enumerate(labels)]
    predictions = predict_languages(spark, model, rows)
    assert [lang for _, lang, _ in sorted(predictions)] == labels
    assert all(0 < score <= 1 for *_, score in predictions)


def test_scores_match_reference_cosine_similarity(spark):
    def build_profile(text):
        normalized = f" {text.lower().replace('.', '')} "
        total = np.zeros(2048)
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            signs = [1 - 2.0 * letter_vector(ord(letter), 2048) for letter in trigram]
            total += np.roll(signs[0], 2) * np.roll(signs[1], 1) * signs[2] * count**0.5
        return total / (len(normalized) - 2) ** 0.5

    def cosine_similarity(text, language):
        profile = build_profile(text)
        prototype = sum(build_profile(t) for t, lang in train_rows if lang == language)
        return profile @ prototype / np.linalg.norm(profile) / np.linalg.norm(prototype)

    train_rows = [
        (make_prose(n, 10 * n, lang), lang) for lang in SYLLABLES for n in (1, 2, 3)
    ]
    texts = [f"{make_prose(9, 12, lang)} {make_prose(8, 3)}" for lang in SYLLABLES]
    for doc_id, language, score in predict_languages(
        spark, fit(spark, train_rows), enumerate(texts)
    ):
        best = max((cosine_similarity(texts[doc_id], lang), lang) for lang in SYLLABLES)
        assert (pytest.approx(score, abs=1e-5), language) == best


def test_edge_case_rows(spark):
    invalid_rows = [
        (None, "none"),
        ("12 !", "digits"),
        ("\u0301", "accent"),
        (make_prose(1, 9, "bb"), None),
    ]
    model = fit(
        spark, [(text, "aa") for _, text in make_edge_case_rows()] + invalid_rows
    )
    assert model.languages == ("aa",)
    predictions = predict_languages(spark, model, make_edge_case_rows())
    expected = [
        (doc_id, "aa" if (text or "").strip() else "und")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal([row[:2] for row in predictions], expected)
    assert all(0 <= score <= (lang != "und") for _, lang, score in predictions)


def test_ties_resolve_to_first_language(spark):
    model = LanguageModel(("one", "two"), np.ones((2, 64)) / 8)
    assert predict_languages(spark, model, [(1, "word")])[0][1] == "one"


def test_empty_tables(spark):
    model = fit(spark, [])
    assert predict_languages(spark, model, [(1, "word")]) == [(1, "und", 0.0)]
    assert predict_languages(spark, model, []) == []
