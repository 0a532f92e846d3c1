"""Spelling correction by edit distance, using the symmetric delete (SymSpell) algorithm.

If two words are k edits apart, deleting at most k characters from each gives a common string. Both
sides are therefore exploded into their deletion variants and joined on them, and only matching
pairs are compared. The same holds for prefixes, which bounds the variants for words of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on_keys
from gleanery.storage.scratch import materialize

_KEY_LETTERS = 24


def correct_spelling(
    words: DataFrame, dictionary: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the rows whose ``word`` is not in the dictionary, with the most likely ``correction``.

    ``dictionary`` has one row per ``word`` with its ``occurrences``, and should be materialized.
    The correction is the word with the smallest Levenshtein ``distance``. Ties are broken by the
    highest ``correction_occurrences``, then alphabetically. All three columns are null if no word
    is within ``max_distance``. The search is exhaustive up to that distance.
    """
    if max_distance < 1:
        raise ValueError(f"max_distance must be at least 1, not {max_distance}")
    unknown = materialize(words.join(dictionary, "word", "left_anti"))
    unmatched = unknown.select("word").distinct()
    corrections = None
    # Most misspellings are one edit away and can be excluded from searches at larger distances.
    for distance in range(1, max_distance + 1):
        matches = materialize(_find_best_corrections(unmatched, dictionary, distance))
        unmatched = unmatched.join(matches, "word", "left_anti")
        corrections = matches if corrections is None else corrections.union(matches)
    return unknown.join(corrections, "word", "left")


def _find_best_corrections(
    words: DataFrame, dictionary: DataFrame, distance: int
) -> DataFrame:
    word_keys = words.select("word", _deletion_keys("word", distance))
    dictionary_keys = dictionary.select(
        F.col("word").alias("correction"),
        "occurrences",
        _deletion_keys("word", distance),
    )
    candidates = join_on_keys(word_keys, dictionary_keys, ["key"]).filter(
        F.levenshtein("word", "correction", distance) >= 0
    )
    best = F.min(F.struct((-F.col("occurrences")).alias("rarity"), "correction")).alias(
        "best"
    )
    return (
        candidates.groupBy("word")
        .agg(best)
        .select(
            "word",
            "best.correction",
            F.lit(distance).alias("distance"),
            (-F.col("best.rarity")).alias("correction_occurrences"),
        )
    )


def _deletion_keys(word_col: str, max_deletions: int) -> Column:
    """Generate a hashed ``key`` per variant of a word's prefix with up to ``max_deletions``."""

    def expand_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array(F.substring(word_col, 1, _KEY_LETTERS))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, expand_deletions)))
    return F.explode(F.transform(variants, lambda variant: F.xxhash64(variant))).alias(
        "key"
    )
