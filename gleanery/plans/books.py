"""Word usage in books, computed from yearly n-gram counts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import is_full_match
from gleanery.operators.frequencies import word_frequencies
from gleanery.operators.sketches import (
    cumulative_distinct,
    estimate_distinct,
    distinct_sketch,
)
from gleanery.operators.trends import rank_trending
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.sources.text_files import read_tsv
from gleanery.storage.scratch import new_scratch_path, materialize

START_YEAR = 2004
END_YEAR = 9999

_DICTIONARY_SCHEMA = "word STRING, occurrences BIGINT, frequency DOUBLE"
_HISTORY_SCHEMA = (
    "word STRING, total BIGINT, history ARRAY<STRUCT<year: INT, count: BIGINT>>"
)


class Dictionary(NamedTuple):
    """Per-word occurrences and frequencies, plus a single row of summary statistics."""

    words: DataFrame
    stats: DataFrame


def clean_words(ngrams: DataFrame, min_length: int = 1) -> DataFrame:
    """Keep words made up of ``min_length`` or more ASCII letters, and lowercase them."""
    is_alphabetic = is_full_match(F.col("word"), f"[A-Za-z]{{{min_length},}}")
    return ngrams.filter(is_alphabetic).withColumn("word", F.lower("word"))


def book_word_totals(
    ngrams: DataFrame,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    min_length: int = 1,
) -> DataFrame:
    """Sum each word's occurrences over an inclusive range of years."""
    filtered = clean_words(
        ngrams.filter(F.col("year").between(start_year, end_year)), min_length
    )
    return filtered.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _yearly_totals(ngrams: DataFrame, min_length: int = 1) -> DataFrame:
    cleaned = clean_words(
        ngrams.filter("year IS NOT NULL AND occurrences IS NOT NULL"), min_length
    )
    return cleaned.groupBy("word", "year").agg(
        F.sum("occurrences").alias("occurrences")
    )


def dictionary(totals: DataFrame) -> Dictionary:
    """Compute word frequencies, the distinct word count and total occurrences from word totals."""
    stats = totals.agg(
        F.count("*").alias("num_unique_words"),
        F.sum("occurrences").alias("total_num_words"),
    )
    return Dictionary(word_frequencies(totals), stats)


def rising_words(
    ngrams: DataFrame, min_length: int = 5, list_size: int = 25
) -> DataFrame:
    """Rank the words whose frequency rose fastest in each year."""
    totals = _yearly_totals(ngrams.filter(F.col("occurrences") > 0), min_length)
    frequencies = word_frequencies(materialize(totals), by=["year"])
    ranked = rank_trending(
        frequencies, "word", "year", F.col("year").cast("long"), list_size
    )
    return ranked.select("year", "rank", "word", "frequency", "velocity")


def word_histories(ngrams: DataFrame) -> DataFrame:
    """Return each word's ``total`` and ``history``, an array of counts for the years it occurs."""
    yearly_counts = F.collect_list(
        F.struct("year", F.col("occurrences").alias("count"))
    )
    return (
        _yearly_totals(ngrams)
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("total"),
            F.sort_array(yearly_counts).alias("history"),
        )
    )


def vocabulary_growth(ngrams: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct word counts."""
    yearly_sketches = (
        clean_words(ngrams.filter(F.col("year").isNotNull()))
        .groupBy("year")
        .agg(
            F.sum("occurrences").alias("total_words"),
            distinct_sketch("word").alias("words"),
        )
    )
    return yearly_sketches.select(
        "year",
        "total_words",
        estimate_distinct("words").alias("unique_words"),
        cumulative_distinct("year", "words").alias("unique_words_so_far"),
    )


def run_dictionary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> Dictionary:
    """Build a dictionary of word frequencies over a range of years, from yearly word counts."""
    totals = book_word_totals(load(spark, "ngrams", input_path), start_year, end_year)
    result = dictionary(materialize(totals))
    sorted_words = result.words.orderBy("occurrences", "word")
    write_outputs({"dictionary": sorted_words, "stats": result.stats}, output_path)
    return result


def read_dictionary(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the dictionary written by :func:`run_dictionary`."""
    return read_tsv(spark.read, f"{output_path}/dictionary", _DICTIONARY_SCHEMA)


def run_word_history(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Export the n-gram data as one line per word, with its yearly counts as a JSON array."""
    write_outputs(
        {"word_history": word_histories(load(spark, "ngrams", input_path))}, output_path
    )
    return read_tsv(spark.read, f"{output_path}/word_history", _HISTORY_SCHEMA)


def word_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dictionary job and return each word's occurrences and frequency since 2004."""
    output_path = new_scratch_path(spark, "dictionary")
    return run_dictionary(
        spark, resolve_dataset_path(spark, folder, "ngrams"), output_path
    ).words


def dictionary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct words and total occurrences since 2004."""
    return dictionary(book_word_totals(table(spark, folder, "ngrams"))).stats


def word_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each word's yearly counts and return the data read back from the output files."""
    output_path = new_scratch_path(spark, "word-history")
    return run_word_history(
        spark, resolve_dataset_path(spark, folder, "ngrams"), output_path
    ).select(
        "word",
        "total",
        F.col("history.year").alias("years"),
        F.col("history.count").alias("counts"),
    )


def rising_book_words_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 fastest-rising words per year."""
    return rising_words(table(spark, folder, "ngrams"))


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative vocabulary size."""
    return vocabulary_growth(table(spark, folder, "ngrams"))
