"""Test table-backed lexicons against brute force and inlined lexicons. All data is synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.functions.sentiment import Lexicon
from gleanery.models.lexicon import lexicon_expansion
from gleanery.models.sentiment import sentiment_from_context_model
from gleanery.operators import terms
from gleanery.operators.terms import TermTable, as_lexicon, flag_phrases
from gleanery.plans import sentiment, sentiment_sql, topics, topics_sql
from gleanery.sources.datasets import (
    load_lexicon_from_folder,
    resolve_dataset_path,
    table,
)
from gleanery.streaming import posts
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

TERM_CATEGORIES = ["positive", "negative", "intensifier", "negation"]


@pytest.fixture
def by_join(monkeypatch):
    """Return a callable that forces lexicons loaded afterwards to use join-based lookups."""
    return lambda: monkeypatch.setattr(terms, "MAX_TERMS_IN_PLAN", 0)


def spelled(number):
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_lexicon_size_determines_representation(spark, monkeypatch):
    terms_df = spark.createDataFrame(
        [("a", "topic"), ("b", "other")], "term string, kind string"
    )
    assert as_lexicon(terms_df) == Lexicon(topic=frozenset({"a"}))
    monkeypatch.setattr(terms, "MAX_PHRASES_IN_PLAN", 0)
    assert collect_rows(as_lexicon(terms_df).topic) == [("a",)]


def test_million_term_lexicon_scores_match_python_reference(spark):
    term = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias(
        "term"
    )
    kind = F.lit(TERM_CATEGORIES)[F.col("id").cast("int") % 4].alias("kind")
    lexicon = as_lexicon(spark.range(1_000_000).select(term, kind))
    rng = Random(1)
    expected = [(None, None), ("", 0.0)]
    for _ in range(300):
        term_ids = [rng.randrange(1_500_000) for _ in range(rng.randrange(1, 40))]
        score, modifiers = 0.0, []
        for category in (
            TERM_CATEGORIES[term_id % 4] if term_id < 1_000_000 else None
            for term_id in term_ids
        ):
            sign = {"positive": 1, "negative": -1}.get(category, 0)
            score += (
                sign
                * (1 + modifiers.count("intensifier"))
                * (-0.5) ** modifiers.count("negation")
            )
            modifiers = (
                [*modifiers, category] if category in TERM_CATEGORIES[2:] else []
            )
        expected.append((" ".join(map(spelled, term_ids)), score))
    texts = spark.createDataFrame([row[:1] for row in expected * 2], "text STRING")
    assert isinstance(lexicon, TermTable)
    assert_rows_equal(
        sentiment.score_posts(texts, lexicon).select("text", "score"), expected * 2
    )


def test_phrases_with_special_characters_match_only_at_word_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr("gleanery.operators.joins.MAX_BROADCAST_BYTES", 0)
    rng, phrases = Random(2), ["ab", "a b", "b+", "#a", "é", "a\nb", "b 😀", "+ +"]
    texts = [
        "".join(rng.choices("aAb_  +#é\n😀", k=rng.randrange(9))) for _ in range(2000)
    ]
    pattern = re.compile(rf"(?a)(?<!\w)({'|'.join(map(re.escape, phrases))})(?!\w)")
    df = spark.createDataFrame(zip([None, *texts]), "text STRING")
    actual = flag_phrases(
        df, "text", spark.createDataFrame(zip(phrases), "term STRING"), "hit"
    )
    assert_rows_equal(
        actual, [(None, False), *((t, bool(pattern.search(t.lower()))) for t in texts)]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            sentiment.sentiment_word_associations,
            sentiment_sql.SENTIMENT_WORD_ASSOCIATIONS,
        ),
        (sentiment.post_sentiment_scores, sentiment_sql.POST_SENTIMENT_SCORES),
        (topics.topic_share_by_state_compat, topics_sql.TOPIC_SHARE_BY_STATE_COMPAT),
        (topics.topic_word_associations, topics_sql.TOPIC_WORD_ASSOCIATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_with_term_table_match_sql(spark, awkward_folder, by_join, query, sql):
    by_join()
    assert assert_matches_sql(query(spark, awkward_folder), sql, awkward_folder)


@pytest.mark.parametrize("query", [sentiment_from_context_model, lexicon_expansion])
def test_models_with_term_table_match_inlined_lexicon(
    spark, awkward_folder, by_join, query
):
    def collect_rounded_results():
        result = query(spark, awkward_folder).drop("rank")
        return collect_rows(
            result.withColumn(result.columns[-1], F.round(result.columns[-1], 3))
        )

    expected = collect_rounded_results()
    by_join()
    assert_rows_equal(collect_rounded_results(), expected)


def test_streams_with_term_table_match_batch(spark, awkward_folder, by_join, tmp_path):
    posts_df = table(spark, awkward_folder, "posts")
    lexicon = load_lexicon_from_folder(spark, awkward_folder)
    posts_df.repartition(2).write.parquet(f"{tmp_path}/inbox")
    stream_args = (
        spark,
        f"{tmp_path}/inbox",
        resolve_dataset_path(spark, awkward_folder, "lexicon"),
    )
    by_join()
    sentiment_df = posts.run_mood_stream(
        *stream_args, f"{tmp_path}/mood", files_per_batch=1
    )
    assert_rows_equal(sentiment_df, posts.compute_sliding_sentiment(posts_df, lexicon))
    shares_df = posts.run_topic_share_stream(
        *stream_args, f"{tmp_path}/topic", files_per_batch=1
    )
    assert_rows_equal(
        shares_df, posts.compute_distinct_topic_share(posts_df, lexicon.topic)
    )
