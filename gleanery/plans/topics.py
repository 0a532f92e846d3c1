"""Topic share by location and topic word associations, based on phrase matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.operators.frequencies import association_sort_order, word_associations
from gleanery.operators.ranking import match_rate, top_k
from gleanery.operators.terms import Terms, flag_phrases, flag_terms, split_terms
from gleanery.plans.posts import filter_city_posts
from gleanery.plans.vocabulary import MIN_FREQUENCY_FOR_SMALL_SUBSETS, MIN_WORD_LENGTH
from gleanery.sources.datasets import (
    load_lexicon_from_folder,
    load,
    load_lexicon,
    resolve_dataset_path,
    table,
)
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize


def topic_share(
    posts: DataFrame, group_col: str, phrases: Terms, compat: bool = False
) -> DataFrame:
    """Count each group's ``posts`` with non-null text and how many match a topic phrase.

    ``compat`` enables legacy matching, where a phrase must equal a whitespace-delimited token.
    Multi-word phrases and phrases with adjacent punctuation do not match in that mode.
    """
    flagged = flag_phrases(
        posts.select(group_col, "text"), "text", phrases, "on_topic", compat
    )
    nullable_flags = flagged.withColumn(
        "on_topic", F.when(F.isnotnull("text"), F.col("on_topic"))
    )
    return match_rate(nullable_flags, [group_col], "on_topic", total="posts")


def rank_topic_words(
    posts: DataFrame,
    phrases: Terms,
    min_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY_FOR_SMALL_SUBSETS,
    list_size: int = 100,
) -> DataFrame:
    """Rank the words most over-represented in on-topic posts, excluding words in ``phrases``."""
    text = F.col("text")
    flagged = flag_phrases(posts.select("text"), "text", phrases, "on_topic")
    associations = word_associations(
        flagged, words(text, min_length), "on_topic", min_frequency
    )
    flagged_words = flag_terms(associations, "word", split_terms(phrases), "is_known")
    candidates = flagged_words.filter("on_topic AND NOT is_known")
    sort_order = [association_sort_order(), F.desc("subset_occurrences"), "word"]
    return top_k(candidates, sort_order, list_size).select(
        "rank", "word", "subset_occurrences", "corpus_occurrences", "rel_frequency"
    )


def run_topic_share(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    output_path: str,
    country: str = "US",
    place_type: str = "city",
    compat: bool = False,
) -> DataFrame:
    """Read posts from JSON Lines and write each state's share of on-topic posts, highest first."""
    geotagged_posts = filter_city_posts(
        load(spark, "posts", input_path), country, place_type
    )
    phrases = load_lexicon(spark, lexicon_path).topic
    shares = materialize(topic_share(geotagged_posts, "state", phrases, compat))
    write_outputs({"topic_share": shares.orderBy(F.desc("pct"), "state")}, output_path)
    return shares


def _run_on_tables(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    input_paths = resolve_dataset_path(spark, folder, "posts"), resolve_dataset_path(
        spark, folder, "lexicon"
    )
    return run_topic_share(
        spark, *input_paths, new_scratch_path(spark, "topic-share"), compat=compat
    )


def topic_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic share job and return each state's share of on-topic posts."""
    return _run_on_tables(spark, folder)


def topic_share_by_state_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic share job with legacy single-token matching."""
    return _run_on_tables(spark, folder, compat=True)


def topic_word_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 words most associated with the topic, as candidates for new phrases."""
    return rank_topic_words(
        table(spark, folder, "posts"), load_lexicon_from_folder(spark, folder).topic
    )
