"""Word frequencies in posts and documents, and the most distinctive words per group of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.operators.frequencies import (
    relative_frequencies,
    association_sort_order,
    word_associations,
    word_frequencies,
    word_totals,
)
from gleanery.operators.ranking import top_k
from gleanery.plans.books import book_word_totals
from gleanery.plans.posts import filter_city_posts
from gleanery.sources.datasets import table
from gleanery.storage.scratch import materialize

MIN_WORD_LENGTH = 5

# Minimum corpus frequency for a word to be compared. Small subsets need a higher threshold
# because a single occurrence would make a rare word look over-represented.
MIN_FREQUENCY = 0.00000125
MIN_FREQUENCY_FOR_SMALL_SUBSETS = 0.0001


def count_text_words(texts: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Count the occurrences of each word in the ``text`` column."""
    return word_totals(texts, words(F.col("text"), min_length))


def compare_with_books(
    texts: DataFrame,
    ngrams: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY,
) -> DataFrame:
    """Divide each word's frequency in the texts by its frequency in recent books."""
    text_counts = count_text_words(texts, min_length)
    book_counts = book_word_totals(ngrams, min_length=min_length)
    return relative_frequencies(
        word_frequencies(materialize(text_counts)),
        word_frequencies(materialize(book_counts)),
        min_frequency,
    )


def compute_group_word_frequencies(
    texts: DataFrame,
    group_col: str,
    min_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY,
) -> DataFrame:
    """Compute each word's frequency per group and its ratio to the corpus frequency."""
    return word_associations(
        texts, words(F.col("text"), min_length), group_col, min_frequency
    ).select(
        group_col,
        "word",
        F.col("subset_occurrences").alias("occurrences"),
        F.col("subset_frequency").alias("frequency"),
        "rel_frequency",
    )


def rank_distinctive_words(
    texts: DataFrame,
    group_col: str,
    min_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY_FOR_SMALL_SUBSETS,
    list_size: int = 10,
) -> DataFrame:
    """Rank the words most over-represented in each group of texts."""
    associations = word_associations(
        texts, words(F.col("text"), min_length), group_col, min_frequency
    )
    sort_order = [association_sort_order(), F.desc("subset_occurrences"), "word"]
    occurrences = F.col("subset_occurrences").alias("occurrences")
    return top_k(associations, sort_order, list_size, by=[group_col]).select(
        group_col, "rank", "word", occurrences, "corpus_occurrences", "rel_frequency"
    )


def post_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and frequency of every word of five or more characters in the posts."""
    return word_frequencies(count_text_words(table(spark, folder, "posts")))


def post_words_against_books(spark: SparkSession, folder: str) -> DataFrame:
    """Compare word frequencies in posts with those in recent books."""
    return compare_with_books(
        table(spark, folder, "posts"), table(spark, folder, "ngrams")
    )


def document_words_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compare word frequencies in each source's documents with those in the whole corpus."""
    return compute_group_word_frequencies(table(spark, folder, "documents"), "source")


def distinctive_words_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten words most over-represented in each state's city-tagged posts."""
    return rank_distinctive_words(
        filter_city_posts(table(spark, folder, "posts")), "state"
    )
