"""Test the line CRF, base rule counts and quality filter against reference implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.errors import PythonException

from gleanery.llm.crf import ChainCrf, fit_crf
from gleanery.llm.quality_rules import (
    apply_quality_rules,
    fit_line_labeller,
    recurring_lines,
    generate_weak_labels,
)
from gleanery.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    make_article,
    documents,
    make_df,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
)
from tests.support import assert_rows_equal, collect_rows

FOOTER = "All rights reserved."


def feature_counts(features, labels):
    transitions = Counter(pairwise(labels))
    return np.append(
        np.array(labels) @ features,
        [transitions[pair] for pair in product((0, 1), (0, 1))],
    )


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def reference_filter_results(rows, labeller):
    """Yield the expected (doc_id, kept, content_share) for each document."""
    line_docs = defaultdict(dict)
    for doc_id, text in sorted(rows):
        for line in text.encode().split(b"\n"):
            line_docs[line].setdefault(text, doc_id)
    for doc_id, text in rows:
        lines, best = [line for line in text.encode().split(b"\n") if line.split()], [
            (0.0, ())
        ]
        for i, line in enumerate(lines):
            is_repeat = len(line_docs[line]) >= 5 and doc_id != min(
                line_docs[line].values()
            )
            boundary_flags = (
                len(lines) > 1 and i == boundary for boundary in (0, len(lines) - 1)
            )
            context = [
                *boundary_flags,
                line in lines[:i],
                is_repeat * np.log(len(line_docs[line])),
                1,
            ]
            emission = (
                np.append(compute_text_statistics([line]), context) @ labeller.weights
            )
            transitions = {
                (): (0, 0),
                (0,): labeller.transitions[0],
                (1,): labeller.transitions[1],
            }
            best = [
                max(
                    (score + transitions[path[-1:]][tag] + tag * emission, (*path, tag))
                    for score, path in best
                )
                for tag in (0, 1)
            ]
        content_bytes = sum(
            len(line) for line, label in zip(lines, max(best)[1]) if not label
        )
        content_share = content_bytes / max(sum(map(len, lines)), 1)
        yield doc_id, content_share >= 0.5 and not base_counts(text)[-1], content_share


@pytest.mark.parametrize("length", range(8))
def test_decode_matches_exhaustive_search(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        features, weights = rng.normal(size=(length, 3)), rng.normal(size=7)
        label_sequences = product((False, True), repeat=length)
        best = max(
            label_sequences,
            key=lambda labels: feature_counts(features, labels) @ weights,
        )
        assert ChainCrf(weights[:3], weights[3:].reshape(2, 2)).decode(
            features
        ) == list(best)


def test_fit_crf_maximizes_penalized_likelihood():
    rng = np.random.default_rng(1)
    lengths = [1, 2, 3, 4, 5, 6] * 5
    features = rng.normal(size=(sum(lengths), 2))
    labels = (features[:, 0] + np.roll(features[:, 0], 1) > 0).astype(int)
    model = fit_crf(features, labels, lengths, penalty=1.0)
    weights = np.append(model.weights, model.transitions)
    gradient = -weights
    for start, end in pairwise(np.cumsum([0, *lengths])):
        sequence = features[start:end]
        counts = np.array(
            [
                feature_counts(sequence, tags)
                for tags in product((0, 1), repeat=len(sequence))
            ]
        )
        potentials = np.exp(counts @ weights)
        gradient += (
            feature_counts(sequence, labels[start:end])
            - potentials @ counts / potentials.sum()
        )
    assert gradient == pytest.approx(0, abs=0.05)


def test_sampled_weak_labels_use_full_corpus_counts(spark):
    texts = [
        f"{make_prose(n)}\n\n{make_junk_text(n)}\n{make_prose(n)}\n{make_prose(0)}\n{FOOTER}"
        for n in range(1, 9)
    ]
    labelled_df = generate_weak_labels(
        documents(spark, enumerate(texts * 2)), max_documents=4
    )
    assert (
        collect_rows(labelled_df.select("boilerplate"))
        == [([False, True, True, True, True],)] * 4
    )


def test_recurring_line_of_any_length_is_boilerplate(spark):
    notice = make_prose(20, 400)
    footers = [notice] * 5 + [f"{notice} Amended."] * 4
    texts = [f"{make_prose(n)}\n{footer}" for n, footer in enumerate(footers)]
    labelled_df = generate_weak_labels(documents(spark, enumerate(texts * 2)))
    labels = dict(collect_rows(labelled_df.select("text", "boilerplate")))
    assert labels == {text: [False, n < 5] for n, text in enumerate(texts)}


def test_filters_unseen_texts_by_content_share(spark):
    corpus = [f"{make_article(n, 1 + n % 4)}\n{FOOTER}" for n in range(40)]
    corpus += [
        f"{make_junk_text(n)}\n{make_junk_text(n + 4)}\n{make_article(50 + n, n % 3)}"
        for n in range(24)
    ]
    train_df = documents(spark, enumerate(corpus))
    recurring = recurring_lines(train_df)
    labeller = fit_line_labeller(generate_weak_labels(train_df, recurring))
    article = make_article(200)
    menus = "\n".join(make_junk_text(202 + 4 * n) for n in range(3))
    texts = [
        article,
        f"{make_junk_text(302)}\n{article}\n{FOOTER}",
        f"{make_prose(7)}\n{menus}",
        make_prose(8, 19),
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(texts)), labeller, recurring
    )
    assert sorted(
        collect_rows(result_df.select("doc_id", "base_failed", "kept", "content"))
    ) == [
        (0, False, True, article),
        (1, False, True, article),
        (2, False, False, make_prose(7)),
        (3, True, False, make_prose(8, 19)),
    ]


def test_flags_recurring_prose_in_unseen_texts_but_keeps_first_copy(spark):
    def generate_corpus(start_seed):
        for n in range(start_seed, start_seed + 60):
            lines = make_article(n, 6).split("\n")
            lines.insert(n % 7, make_prose(start_seed + n % 10, 40))
            yield "\n".join(lines)

    labeller = fit_line_labeller(
        generate_weak_labels(documents(spark, enumerate(generate_corpus(1))))
    )
    copies = [f"{make_article(500)}\n{make_prose(600 + n, 40)}" for n in range(6)]
    rows = list(enumerate([*generate_corpus(100), *copies]))
    result_df = apply_quality_rules(documents(spark, rows), labeller)
    labels = dict(collect_rows(result_df.select("doc_id", "boilerplate")))
    for n in range(60):
        assert labels[n] == [n >= 10 and i == (100 + n) % 7 for i in range(7)]
    expected = list(reference_filter_results(rows, labeller))
    assert [kept for _, kept, _ in expected] == [True] * 61 + [False] * 5
    assert_rows_equal(result_df.select("doc_id", "kept", "content_share"), expected)


def test_edge_case_rows_and_base_rule_thresholds(spark):
    phrase = make_prose(1, 9)
    texts = [
        make_prose(2, 20),
        f"{phrase} {make_prose(3, 42)} {phrase}",
        f"{phrase} {make_prose(3, 41)} {phrase}",
    ]
    texts += ["a " * 8, "a " * 9, "<a>\n<a>\r\n<a>\n \n \n#*$%&|\x1c\v\f!"]
    rows = [*make_edge_case_rows(), *enumerate(texts, 10)]
    docs_df = documents(spark, rows)
    result_df = apply_quality_rules(
        docs_df, fit_line_labeller(generate_weak_labels(docs_df))
    )
    expected = [(doc_id, *base_counts(text or "")) for doc_id, text in rows]
    assert_rows_equal(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_fit_requires_one_label_per_line(spark):
    labelled_df = make_df(
        spark, [("a\nb", [True])], "text STRING, boilerplate ARRAY<BOOLEAN>"
    )
    with pytest.raises(PythonException, match="one mark for each line"):
        fit_line_labeller(labelled_df)


def test_empty_table(spark):
    labeller = fit_line_labeller(generate_weak_labels(documents(spark, [])))
    assert apply_quality_rules(documents(spark, []), labeller).isEmpty()
    assert (
        apply_quality_rules(documents(spark, [(1, make_junk_text(1))]), labeller)
        .first()
        .kept
    )
