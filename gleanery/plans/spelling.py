"""Spelling corrections for search query words that are missing from the book dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.operators.frequencies import word_totals
from gleanery.operators.spelling import correct_spelling
from gleanery.plans.books import END_YEAR, START_YEAR, book_word_totals
from gleanery.sources.datasets import load, resolve_dataset_path
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize


def count_query_words(searches: DataFrame, min_length: int = 5) -> DataFrame:
    """Count the occurrences (``uses``) of each alphabetic ``word`` across all queries."""
    word_counts = word_totals(searches, words(F.col("query"), min_length))
    return word_counts.filter(~F.col("word").contains("'")).withColumnRenamed(
        "occurrences", "uses"
    )


def run_spelling_corrections(
    spark: SparkSession,
    input_path: str,
    ngrams_path: str,
    output_path: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    min_word_length: int = 5,
    max_distance: int = 2,
) -> DataFrame:
    """Write each query word missing from the book dictionary with its most likely correction."""
    query_counts = count_query_words(
        load(spark, "searches", input_path), min_word_length
    )
    book_counts = book_word_totals(
        load(spark, "ngrams", ngrams_path), start_year, end_year
    )
    dictionary = materialize(book_counts.filter("occurrences > 0"))
    corrections = materialize(correct_spelling(query_counts, dictionary, max_distance))
    write_outputs(
        {"corrections": corrections.orderBy(F.desc("uses"), "word")}, output_path
    )
    return corrections


def search_spelling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the spelling job and return each out-of-vocabulary word with its correction."""
    input_paths = resolve_dataset_path(spark, folder, "searches"), resolve_dataset_path(
        spark, folder, "ngrams"
    )
    return run_spelling_corrections(
        spark, *input_paths, new_scratch_path(spark, "spelling")
    )
