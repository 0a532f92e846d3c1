"""Lexicon-based sentiment scoring with support for chained intensifiers and negations."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import is_in, is_in_sql

SENTIMENT_TAGS = {"positive": "+", "negative": "-", "intensifier": "i", "negation": "n"}


@dataclass(frozen=True)
class Lexicon:
    """Lowercase word lists used to configure the post analyses.

    The lists are embedded in the query plan as hash sets, so scoring runs map-side and needs no
    join or shuffle.
    """

    positive: frozenset[str] = frozenset()
    negative: frozenset[str] = frozenset()
    intensifier: frozenset[str] = frozenset()
    negation: frozenset[str] = frozenset()
    topic: frozenset[str] = frozenset()

    @classmethod
    def kinds(cls) -> list[str]:
        """Return the names of the word lists."""
        return [field.name for field in fields(cls)]

    def terms(self, *kinds: str) -> frozenset[str]:
        """Return the union of the given word lists."""
        unknown = sorted(set(kinds) - set(self.kinds()))
        if unknown:
            raise ValueError(
                f"unknown kinds of term {unknown}; choose from {self.kinds()}"
            )
        return frozenset().union(*(getattr(self, kind) for kind in kinds))

    def has(self, column: str, *kinds: str) -> Column:
        """Check whether a column's value is in any of the given word lists."""
        return is_in(column, self.terms(*kinds))


def extract_sentiment_phrases(words_col: str, lexicon: Lexicon) -> Column:
    """Extract each positive or negative word with the consecutive modifiers that precede it.

    ``words_col`` is the name of an array column. Phrases are encoded with one tag per word:
    ``not very good`` is ``ni+``, and ``bad`` is ``-``.
    """
    # Most words are not in the lexicon, so the first branch short-circuits with a single lookup.
    cases = f"WHEN NOT {is_in_sql('word', lexicon.terms(*SENTIMENT_TAGS))} THEN '.'"
    for kind, tag in SENTIMENT_TAGS.items():
        cases += f" WHEN {is_in_sql('word', lexicon.terms(kind))} THEN '{tag}'"
    return find_phrases(
        F.expr(f"array_join(transform(`{words_col}`, word -> CASE {cases} END), '')")
    )


def find_phrases(tags: Column) -> Column:
    """Extract phrases from a string with one ``SENTIMENT_TAGS`` value, or a dot, per word."""
    return F.regexp_extract_all(tags, F.lit("(?<![in])[in]*[+-]"), 0)


def score_phrases(phrases: Column, compat: bool = False) -> Column:
    """Sum ``sign * (1 + i) * (-0.5)^n`` over phrases with ``i`` intensifiers and ``n`` negations.

    ``compat`` reproduces the scoring of legacy reports: each intensifier adds one regardless of
    sign, so ``very bad`` is neutral, and one or more negations flip the sign only once.
    """

    def add_phrase_score(acc: Column, phrase: Column) -> Column:
        sign = F.when(phrase.endswith("+"), 1.0).otherwise(-1.0)
        num_intensifiers = F.length(F.replace(phrase, F.lit("n"))) - 1
        num_negations = F.length(F.replace(phrase, F.lit("i"))) - 1
        if compat:
            damping = F.when(num_negations > 0, -F.pow(0.5, num_negations)).otherwise(
                1.0
            )
            return acc + (sign + num_intensifiers) * damping
        return acc + sign * (num_intensifiers + 1) * F.pow(-0.5, num_negations)

    return F.aggregate(phrases, F.lit(0.0), add_phrase_score)


def sentiment_score(words_col: str, lexicon: Lexicon, compat: bool = False) -> Column:
    """Score an array of words: above 0 is positive, below 0 negative. An empty array scores 0."""
    return score_phrases(extract_sentiment_phrases(words_col, lexicon), compat)


def sentiment_label(score: Column) -> Column:
    """Label a score as ``positive`` or ``negative``. Returns null for a neutral score."""
    return F.when(score > 0, "positive").when(score < 0, "negative")
