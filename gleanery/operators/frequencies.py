"""Word counts, word frequencies, and frequencies relative to a reference corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import fraction_sort_key
from gleanery.operators.joins import attach_totals, join_on_keys
from gleanery.storage.scratch import materialize


def word_totals(
    texts: DataFrame, words: Column, min_length: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in an array column, overall or per group."""
    # A plain explode makes Spark add a size filter, which would tokenize each text twice.
    tokens = texts.select(*by, F.explode_outer(words).alias("word"))
    valid_tokens = tokens.filter(F.length("word") >= min_length)
    return valid_tokens.groupBy(*by, "word").agg(F.count("*").alias("occurrences"))


def word_frequencies(
    word_counts: DataFrame, by: Sequence[str] = (), count: str = "occurrences"
) -> DataFrame:
    """Add ``frequency``: each count divided by the overall total, or by its group's total.

    With ``by``, the counts are read twice, so materialize them if they are expensive to compute.
    """
    totals = word_counts.groupBy(*by).agg(F.sum(count).alias("_total"))
    frequency = F.try_divide(F.col(count), F.col("_total"))
    return (
        attach_totals(word_counts, totals, by)
        .withColumn("frequency", frequency)
        .drop("_total")
    )


def relative_frequencies(
    subset: DataFrame, corpus: DataFrame, min_corpus_frequency: float
) -> DataFrame:
    """Divide each word's frequency in a subset by its frequency in a corpus.

    Both inputs come from :func:`word_frequencies`. Only words whose corpus frequency is strictly
    above the minimum are compared, as the ratios of rarer words are too noisy.
    """

    def add_prefix(frequencies: DataFrame, prefix: str) -> DataFrame:
        renames = {name: f"{prefix}_{name}" for name in ("occurrences", "frequency")}
        return frequencies.withColumnsRenamed(renames)

    common = corpus.filter(F.col("frequency") > min_corpus_frequency)
    return join_on_keys(
        add_prefix(subset, "subset"), add_prefix(common, "corpus"), ["word"]
    ).select(
        *(name for name in subset.columns if name not in ("occurrences", "frequency")),
        "subset_occurrences",
        "corpus_occurrences",
        "subset_frequency",
        "corpus_frequency",
        F.try_divide("subset_frequency", "corpus_frequency").alias("rel_frequency"),
    )


def word_associations(
    texts: DataFrame,
    words: Column,
    label: str,
    min_corpus_frequency: float,
    min_length: int = 1,
) -> DataFrame:
    """Compute :func:`relative_frequencies` for each label's texts against the full corpus.

    The texts are read and tokenized once; subset and corpus totals are both aggregated from one
    table of counts per label and word.
    """
    word_counts = materialize(word_totals(texts, words, min_length, by=[label]))
    corpus = word_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    return relative_frequencies(
        word_frequencies(word_counts, [label]),
        word_frequencies(corpus),
        min_corpus_frequency,
    )


def association_sort_order() -> Column:
    """Return a descending ``rel_frequency`` sort key for one subset, free of rounding errors."""
    return fraction_sort_key(
        F.col("subset_occurrences"), F.col("corpus_occurrences")
    ).desc()
