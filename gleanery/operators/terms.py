"""Match text against term lists of any size.

Small lists are inlined into the query plan, so matching needs no shuffle. Large lists are kept as
lookup tables: words are exploded with their positions and joined to the table, and only the matches
are aggregated. Every function here accepts either form and returns the same result for both.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.sentiment import (
    SENTIMENT_TAGS,
    Lexicon,
    find_phrases,
    extract_sentiment_phrases,
)
from gleanery.functions.text import (
    contains_phrase,
    contains_piece,
    is_in,
    is_in_sql,
    pieces,
)
from gleanery.operators.columns import compute_once, let
from gleanery.operators.joins import broadcast_if_small, join_on_keys
from gleanery.storage.scratch import materialize, save_table

# Limits on terms inlined into a plan. Topic phrases are checked one by one, so their limit is lower.
MAX_TERMS_IN_PLAN = 20_000
MAX_PHRASES_IN_PLAN = 500

# A phrase can start or end at any token boundary, unless the token just outside it is a word.
_ATOM_PATTERN = r"\w+|\W"

# A small in-memory collection of terms, or a DataFrame of any size with a ``term`` column.
Terms = Collection[str] | DataFrame


@dataclass(frozen=True)
class TermTable:
    """A lexicon backed by a DataFrame with ``term`` and ``kind`` columns."""

    rows: DataFrame

    @property
    def topic(self) -> DataFrame:
        """The topic phrases."""
        return self.terms("topic")

    def terms(self, *kinds: str) -> DataFrame:
        """Return the terms of the given kinds."""
        return self.rows.filter(F.col("kind").isin(*kinds)).select("term")


AnyLexicon = Lexicon | TermTable


def as_lexicon(terms: DataFrame) -> AnyLexicon:
    """Build a lexicon from ``term`` and ``kind`` rows: in memory if small, else table-backed."""
    valid_terms = terms.select("term", "kind").dropna()
    rows = valid_terms.take(MAX_TERMS_IN_PLAN + 1)
    terms_by_kind = {
        k: frozenset(term for term, kind in rows if kind == k) for k in Lexicon.kinds()
    }
    if (
        len(rows) > MAX_TERMS_IN_PLAN
        or len(terms_by_kind["topic"]) > MAX_PHRASES_IN_PLAN
    ):
        return TermTable(save_table(valid_terms, "lexicon"))
    return Lexicon(**terms_by_kind)


def split_terms(terms: Terms) -> Terms:
    """Split terms on spaces into individual words."""
    if isinstance(terms, DataFrame):
        return terms.select(F.explode(F.split("term", " ")).alias("term"))
    return {word for term in terms for word in term.split(" ")}


def flag_terms(df: DataFrame, column: str, terms: Terms, name: str) -> DataFrame:
    """Add a boolean column that is true where the value of ``column`` is in ``terms``."""
    if not isinstance(terms, DataFrame):
        return df.withColumn(name, F.coalesce(is_in(column, terms), F.lit(False)))
    lookup = broadcast_if_small(
        terms.distinct().select(F.col("term").alias(column), _found())
    )
    return _add_match_flag(join_on_keys(df, lookup, [column], "left"), name)


def classify_words(
    df: DataFrame, words: str, groups: Sequence[Terms], name: str
) -> DataFrame:
    """Add an array column with the index of each word's first matching group, or null if none."""
    if not isinstance(groups[0], DataFrame):
        cases = (
            f"WHEN {is_in_sql('word', terms)} THEN {i}"
            for i, terms in enumerate(groups)
        )
        case_expr = f"CASE {' '.join(cases)} END"
        return df.withColumn(name, F.expr(f"transform(`{words}`, word -> {case_expr})"))

    group_dfs = (
        terms.select("term", F.lit(i).alias("group")) for i, terms in enumerate(groups)
    )
    lookup = (
        reduce(DataFrame.union, group_dfs)
        .groupBy("term")
        .agg(F.min("group").alias("group"))
    )
    indexed = _add_row_id(df)
    exploded = indexed.select("_row", F.posexplode(words).alias("place", "term"))
    matches = join_on_keys(exploded, broadcast_if_small(lookup), ["term"]).groupBy(
        "_row"
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("place", "group"))).alias(
        "_matches"
    )
    joined = indexed.join(matches.agg(sorted_matches), "_row", "left")
    group_ids = _to_dense_array(F.coalesce("_matches", F.array()), F.col(words))
    return joined.select(
        *(indexed[column] for column in df.columns), group_ids.alias(name)
    )


def with_sentiment_phrases(df: DataFrame, words: str, lexicon: AnyLexicon) -> DataFrame:
    """Add a ``phrases`` column for a word array, in the ``extract_sentiment_phrases`` format."""
    if isinstance(lexicon, Lexicon):
        return df.withColumn("phrases", extract_sentiment_phrases(words, lexicon))
    classified = classify_words(
        df, words, [lexicon.terms(kind) for kind in SENTIMENT_TAGS], "phrases"
    )
    group_codes = F.array_join(F.col("phrases").cast("array<string>"), "", ".")
    tags = F.translate(group_codes, "0123", "".join(SENTIMENT_TAGS.values()))
    return classified.withColumn("phrases", find_phrases(tags))


def flag_phrases(
    df: DataFrame, text: str, phrases: Terms, name: str, whole_pieces: bool = False
) -> DataFrame:
    """Add a match flag using ``contains_phrase``, or ``contains_piece`` if ``whole_pieces``."""
    if not isinstance(phrases, DataFrame):
        contains = contains_piece if whole_pieces else contains_phrase
        return compute_once(df, name, contains(F.col(text), phrases))
    indexed = _add_row_id(df)
    candidates = (
        pieces(F.col(text))
        if whole_pieces
        else _candidate_phrases(F.col(text), phrases)
    )
    matches = (
        _match_terms(indexed, candidates, phrases).select("_row", _found()).distinct()
    )
    return _add_match_flag(indexed.join(matches, "_row", "left"), name).drop("_row")


def repeat_if_phrase(df: DataFrame, text: str, phrases: Terms, name: str) -> DataFrame:
    """Emit each row with a false flag, and again with a true flag if its text contains a phrase.

    Intended for streams, which cannot aggregate matches per row. True rows may be duplicated.
    """
    if not isinstance(phrases, DataFrame):
        flags = F.when(contains_phrase(F.col(text), phrases), F.lit([False, True]))
        return df.withColumn(name, F.explode(flags.otherwise(F.lit([False]))))
    matches = _match_terms(df, _candidate_phrases(F.col(text), phrases), phrases)
    return df.withColumn(name, F.lit(False)).union(
        matches.withColumn(name, F.lit(True))
    )


def _add_row_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


def _found() -> Column:
    return F.lit(True).alias("_found")


def _add_match_flag(joined: DataFrame, name: str) -> DataFrame:
    return joined.withColumn(name, F.isnotnull("_found")).drop("_found")


def _match_terms(df: DataFrame, candidates: Column, terms: DataFrame) -> DataFrame:
    exploded = df.withColumn("_term", F.explode(candidates))
    lookup = broadcast_if_small(terms.toDF("_term"))
    return join_on_keys(exploded, lookup, ["_term"], "left_semi").drop("_term")


def _candidate_phrases(text: Column, phrases: DataFrame) -> Column:
    """Return the n-grams that match some phrase's token count and have no adjacent word token."""
    token_counts = (
        phrases.select(F.regexp_count("term", F.lit(_ATOM_PATTERN)))
        .distinct()
        .collect()
    )
    sizes = F.lit(sorted(size for (size,) in token_counts)).cast("array<int>")

    def build_ngrams(tokens: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.coalesce(F.get(tokens, index).rlike(r"\w"), F.lit(False))

        def get_ngrams_at(start: Column) -> Column:
            valid_sizes = F.filter(
                sizes, lambda n: (start + n <= F.size(tokens)) & is_boundary(start + n)
            )
            return F.transform(
                valid_sizes, lambda n: F.array_join(F.slice(tokens, start + 1, n), "")
            )

        starts = F.filter(
            F.sequence(F.lit(0), F.size(tokens)), lambda start: is_boundary(start - 1)
        )
        return F.when(tokens.isNotNull(), F.flatten(F.transform(starts, get_ngrams_at)))

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_ATOM_PATTERN), 0), build_ngrams
    )


def _to_dense_array(matches: Column, words: Column) -> Column:
    """Return a null-padded array the size of ``words`` with each ``group`` at index ``place``."""

    def pad_with_nulls(match: Column, index: Column) -> Column:
        gap = match.place - F.coalesce(F.get(matches, index - 1).place + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(None).cast("int"), gap), match.group)

    return F.zip_with(
        F.flatten(F.transform(matches, pad_with_nulls)), words, lambda group, _: group
    )
