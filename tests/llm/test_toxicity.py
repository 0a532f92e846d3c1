"""Test the toxic span tagger against brute force and on unseen texts, using made-up insults."""

from __future__ import annotations

import math
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.pooling import fit_pooling
from gleanery.llm.span_crf import UNKNOWN, Sequences, SpanCrf, fit_span_crf
from gleanery.llm.toxic_labels import mark_toxic_words
from gleanery.llm.toxicity import SPANS_TYPE, calibrate, fit_toxicity_model
from gleanery.llm.words import STEM_LENGTHS, find_words
from tests.llm.corpus import (
    documents,
    make_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

INSULTS = ["grubwick", "snarfle", "zhöx", "жмых", "blightworm"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
ANNOTATIONS_SCHEMA = (
    f"text STRING, spans {SPANS_TYPE}, unsure {SPANS_TYPE}, weight DOUBLE"
)
WORD = re.compile(r"[^\W_]+")


def make_toxic_text(seed, num_insults=2):
    rng = Random(seed)
    words = make_prose(seed, 50).split()
    for _ in range(num_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def enumerate_tag_sequences(model, features):
    """Map every possible tag sequence for one input to its unnormalized probability."""
    scores = model.bias + model.weights[features].sum(axis=1)
    return {
        tags: math.exp(
            scores @ tags + sum(model.transitions[pair] for pair in pairwise(tags))
        )
        for tags in product((0, 1), repeat=len(features))
    }


def reference_assessment(model, text):
    """Compute the expected toxicity score and spans with a word-by-word forward-backward pass."""
    weights = dict(zip(model.forms.to_pylist(), model.field.weights[1:]))
    words = list(WORD.finditer((text or "").lower()))
    transitions = np.exp(model.field.transitions)
    emissions = []
    for word in (match[0] for match in words):
        forms = [
            word,
            *(f"{word[:size]}-" for size in STEM_LENGTHS if len(word) > size),
        ]
        emissions.append(
            [1, math.exp(model.field.bias + sum(weights.get(f, 0) for f in forms))]
        )

    def pass_messages(emissions, transitions):
        message = np.ones(2)
        for emission in emissions:
            yield message
            message = message * emission @ transitions / (message @ emission)

    backward = reversed(list(pass_messages(emissions[::-1], transitions.T)))
    beliefs = [
        f * e * b
        for f, e, b in zip(pass_messages(emissions, transitions), emissions, backward)
    ]
    probs = [float(belief[1] / belief.sum()) for belief in beliefs]
    spans = []
    for word, prev_prob, prob in zip(words, [0, *probs], probs):
        if prob >= 0.5:
            start = spans.pop()["start"] if prev_prob >= 0.5 else word.start()
            spans.append({"start": start, "end": word.end()})
    score = math.sqrt(1 - math.prod(1 - prob**2 for prob in probs))
    if model.pooling and score:
        clipped = min(max(score, 1e-4), 1 - 1e-4)
        sum_squares = sum(p**2 for p in probs)
        length_interaction = score * math.log1p(len(words))
        features = [
            math.log(clipped / (1 - clipped)),
            math.log1p(sum_squares),
            length_interaction,
        ]
        score = 1 / (
            1 + math.exp(-model.pooling.bias - model.pooling.weights @ features)
        )
    return score, spans


def assess_documents(spark, model, rows):
    result_df = documents(spark, rows).select(
        "doc_id", model.assess("text").alias("found")
    )
    return collect_rows(result_df.select("doc_id", "found.*"))


@pytest.fixture(scope="module")
def marked(spark):
    words = f"{make_toxic_text(999)} quillwort {make_prose(998, 80)}".split()
    near_duplicates = [
        " ".join([*words[:n], "edited", *words[n + 1 :]]) for n in range(60, 120)
    ]
    texts = [
        (make_toxic_text(n), 1) if n % 6 == 0 else (make_prose(n, 50), 0)
        for n in range(360)
    ]
    texts += [(text, 1) for text in near_duplicates]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(texts)])
    labels_df = make_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(texts)], LABELS_SCHEMA
    )
    return mark_toxic_words(docs_df, with_conflicting_columns(labels_df))


@pytest.fixture(scope="module")
def model(marked):
    return fit_toxicity_model(marked)


@pytest.fixture(scope="module", params=["plain", "calibrated"])
def either_model(request, marked, model):
    return model if request.param == "plain" else calibrate(model, marked)


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 7, 2, 1, 1, 8, 3]
    crf = SpanCrf(rng.normal(0, 3, 6), -1.0, rng.normal(size=(2, 2)))
    features = rng.integers(6, size=(sum(lengths), 2))
    offsets = np.cumsum([0, *lengths])
    expected = []
    for start, end in pairwise(offsets):
        potentials = enumerate_tag_sequences(crf, features[start:end])
        expected += np.average(
            list(potentials), axis=0, weights=list(potentials.values())
        ).tolist()
    starts = np.isin(np.arange(len(features)), offsets)
    assert crf.marginals(features, starts) == pytest.approx(expected)


def test_fit_span_crf_maximizes_penalized_likelihood_of_partial_tags():
    rng = np.random.default_rng(2)
    lengths = [1, 2, 3, 4, 5] * 4
    offsets = np.cumsum([0, *lengths])
    weights = rng.uniform(0.5, 3, len(lengths))
    features = rng.integers(4, size=(offsets[-1], 2))
    tags = rng.integers(3, size=offsets[-1])
    starts = np.isin(np.arange(offsets[-1]), offsets)
    crf = fit_span_crf(
        Sequences(features, tags, starts, np.repeat(weights, lengths)), 3, 0.5
    )

    def objective(params):
        candidate = SpanCrf(
            np.append(0, params[:3]), params[3], params[4:].reshape(2, 2)
        )
        total = -0.25 * params @ params
        for weight, (start, end) in zip(weights, pairwise(offsets)):
            potentials, observed = (
                enumerate_tag_sequences(candidate, features[start:end]),
                tags[start:end],
            )
            consistent = (
                potentials[path]
                for path in potentials
                if ((observed == path) | (observed == UNKNOWN)).all()
            )
            total += weight * math.log(sum(consistent) / sum(potentials.values()))
        return total

    optimum = np.concatenate([crf.weights[1:], [crf.bias], crf.transitions.ravel()])
    gradient = [
        (objective(optimum + step) - objective(optimum - step)) / 2e-4
        for step in np.eye(8) * 1e-4
    ]
    assert gradient == pytest.approx([0] * 8, abs=0.02)


@settings(deadline=None)
@given(st.lists(st.text(" \n.-_aB7éЖ漢😀", max_size=14), min_size=1))
def test_words_and_spans_match_regex_tokenization(texts):
    words = find_words([text.encode() for text in texts])
    actual = zip(
        words.row, words.start, words.end, words.distinct.take(words.number).to_pylist()
    )
    matches = [
        (row, match) for row, text in enumerate(texts) for match in WORD.finditer(text)
    ]
    assert list(actual) == [
        (row, *match.span(), match[0].lower()) for row, match in matches
    ]
    mask = words.look_up(pa.array(["a", "b", "7"], pa.large_string())).any(axis=1)
    assert words.within(words.spans(mask)).tolist() == mask.tolist()


def test_labels_only_insults_despite_near_duplicates(marked):
    rows = collect_rows(marked.select("text", "spans", "weight"))
    span_texts = [
        text[span["start"] : span["end"]] for text, spans, _ in rows for span in spans
    ]
    assert set(" ".join(span_texts).split()) == set(INSULTS)
    assert sum(weight for text, _, weight in rows if "quillwort" in text) < 1.5


def test_scores_unseen_texts_and_locates_insults(spark, either_model):
    texts = [make_toxic_text(n, n % 3) for n in range(2000, 2060)]
    texts += [
        f"{make_prose(1, 20_000)} 😀 GRUBWICK!!",
        make_prose(2, 20_000),
        f"{make_prose(3)} quillwort",
    ]
    for doc_id, score, spans in assess_documents(spark, either_model, enumerate(texts)):
        expected = [
            word for word in WORD.findall(texts[doc_id].lower()) if word in INSULTS
        ]
        actual = " ".join(texts[doc_id][span["start"] : span["end"]] for span in spans)
        assert (score >= 0.7) == bool(expected) and actual.lower().split() == expected


def test_edge_case_scores_match_reference(spark, either_model):
    rows = [
        *make_edge_case_rows(),
        (8, make_toxic_text(5000, 20)),
        (9, "snarfle"),
        (9, "snarfle, snarfles"),
    ]
    expected = [
        (doc_id, *reference_assessment(either_model, text)) for doc_id, text in rows
    ]
    assert_rows_equal(assess_documents(spark, either_model, rows), expected)


def test_fit_on_sampled_sequences_approximates_full_model(marked, model):
    sampled_model = fit_toxicity_model(marked.repartition(5), max_sequences=30)
    assert sampled_model.forms == model.forms
    assert sampled_model.field.bias == pytest.approx(model.field.bias, abs=1)
    assert np.corrcoef(sampled_model.field.weights, model.field.weights)[0, 1] > 0.9


def test_tags_context_dependent_word_only_in_toxic_phrase(spark):
    phrase_spans = [{"start": 4, "end": 18}]
    rows = [
        ("you grubwick eater now", phrase_spans, None, 30.0),
        ("a slow eater now", [], [], 30.0),
    ]
    rows += [
        (None, phrase_spans, None, 1.0),
        ("now", phrase_spans, None, None),
        ("now", [None], None, 1.0),
    ]
    train_df = make_df(spark, rows, ANNOTATIONS_SCHEMA)
    actual = assess_documents(
        spark, fit_toxicity_model(train_df), enumerate(text for text, *_ in rows[:2])
    )
    assert [spans for *_, spans in sorted(actual)] == [phrase_spans, []]


def test_fit_pooling_maximizes_class_balanced_likelihood():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(200, 3))
    weights = rng.uniform(0.1, 2, 200)
    labels = (features @ [1, 2, -1] + rng.normal(size=200) > 2).astype(int)
    pooling = fit_pooling(features, labels, weights, 0.5)

    def objective(params):
        total = -0.25 * sum((params - [0, 1, 0, 0]) ** 2)
        for row, label, weight in zip(features, labels, weights):
            prob = 1 / (1 + math.exp(-params[0] - row @ params[1:]))
            balanced_weight = (
                weight * weights.sum() / 2 / weights[labels == label].sum()
            )
            total += balanced_weight * math.log(prob if label else 1 - prob)
        return total

    optimum = np.append(pooling.bias, pooling.weights)
    gradient = [
        (objective(optimum + step) - objective(optimum - step)) / 2e-4
        for step in np.eye(4) * 1e-4
    ]
    assert gradient == pytest.approx([0] * 4, abs=0.02)


def test_calibration_avoids_false_positive_on_long_text_with_one_flagged_word(spark):
    def make_abusive(seed):
        return " snarfle ".join(
            make_prose(4 * seed + part, 5 + seed % 8) for part in range(4)
        )

    def make_benign(seed):
        return (
            f"{make_prose(seed, 300 + seed % 8)} snarfle {make_prose(seed + 5000, 300)}"
        )

    def find_spans(text):
        return [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer("snarfle", text)
        ]

    rows = [
        (make_abusive(n), find_spans(make_abusive(n)), None, 1.0) for n in range(60)
    ]
    rows += [
        (make_benign(n) if n < 112 else make_prose(n, 60), [], None, 1.0)
        for n in range(100, 220)
    ]
    train_df = make_df(spark, rows, ANNOTATIONS_SCHEMA)
    texts = list(enumerate([make_abusive(900), make_benign(901)]))
    base_model = fit_toxicity_model(train_df)
    before, after = (
        assess_documents(spark, m, texts)
        for m in (base_model, calibrate(base_model, train_df))
    )
    assert [score >= 0.7 for _, score, _ in sorted(before)] == [True, True]
    assert [score >= 0.7 for _, score, _ in sorted(after)] == [True, False]
    assert [spans for *_, spans in sorted(after)] == [
        spans for *_, spans in sorted(before)
    ]


def test_calibration_requires_both_classes_and_ignores_uninformative_rows(
    spark, marked, model
):
    for subset_df in (marked.limit(0), marked.filter("size(spans) > 0")):
        assert calibrate(model, subset_df).pooling is None
    spans = [{"start": 0, "end": 4}]
    ignored_rows = [
        (None, spans, None, 1.0),
        ("?!", None, None, 1.0),
        ("word", spans, None, None),
    ]
    combined_df = marked.unionByName(
        make_df(spark, ignored_rows, ANNOTATIONS_SCHEMA)
    ).repartition(5)
    actual = calibrate(
        model, combined_df.selectExpr("*", "1 AS toxic", "2 AS cell")
    ).pooling
    assert actual.weights == pytest.approx(calibrate(model, marked).pooling.weights)


def test_edge_case_rows_and_labels(spark):
    labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, 1),
        (4, 0),
        (4, 1),
        (-5, None),
        (6, 2),
        (7, 0),
    ]
    train_df = mark_toxic_words(
        documents(spark, make_edge_case_rows()), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert sorted(collect_rows(train_df.select("weight"))) == [
        (0.5,),
        (0.5,),
        (1.0,),
        (1.0,),
    ]
    actual = assess_documents(
        spark, calibrate(fit_toxicity_model(train_df), train_df), make_edge_case_rows()
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in actual
    )


def test_empty_tables(spark):
    empty_model = fit_toxicity_model(
        mark_toxic_words(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    )
    assert assess_documents(spark, empty_model, []) == []
    assert assess_documents(spark, empty_model, [(1, make_toxic_text(1))]) == [
        (1, 0.0, [])
    ]
