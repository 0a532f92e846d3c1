"""Lexicon expansion: find words and phrases whose contexts resemble those of known terms."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.models.classifiers import fit_logistic
from gleanery.operators.frequencies import word_totals
from gleanery.operators.joins import attach_totals, broadcast_if_small, join_on_keys
from gleanery.operators.ranking import top_k
from gleanery.operators.terms import AnyLexicon, classify_words, flag_terms, split_terms
from gleanery.sources.datasets import load_lexicon_from_folder, table
from gleanery.storage.scratch import materialize

KINDS = ("positive", "negative", "topic")
_MODIFIERS = ("intensifier", "negation")

_RESULT_SCHEMA = "kind STRING, rank INT, word STRING, occurrences BIGINT, score DOUBLE"

# Context types in the ``view`` column: the preceding word, the rest of the post, the word itself.
_BEFORE, _POST, _SELF = range(3)

# Minimum Dice coefficient for a bigram to count as a collocation.
_MIN_COHESION = 0.5

# Smoothing pseudo-counts that keep rare contexts and rare words from scoring highly by chance.
_CONTEXT_PRIOR = 3.0
_WORD_PRIOR = 5.0


def propose_terms(
    posts: DataFrame,
    lexicon: AnyLexicon,
    terms_per_kind: int = 25,
    reach: int = 30,
    min_count: int = 3,
) -> DataFrame:
    """Rank out-of-lexicon words and phrases by contextual similarity to each kind's known terms.

    Known two-word terms and detected collocations are treated as single tokens. A token's features
    measure how strongly its contexts are associated with each kind's known terms. The context
    window spans ``reach`` words on each side, which by default covers a typical post. A logistic
    regression is trained over the vocabulary, and ``score`` is its predicted probability. Each
    token is proposed for at most one kind. Texts are deduplicated first.
    """
    texts = materialize(
        posts.select("text").distinct().select(words(F.col("text")).alias("words"))
    )
    tokens = _uses(texts, _find_collocations(texts, lexicon, min_count), lexicon, reach)
    counts = _add_labels(_context_counts(tokens), lexicon)
    frequent = _build_word_features(materialize(counts)).filter(
        F.col("occurrences") >= min_count
    )
    flagged = flag_terms(frequent, "word", lexicon.terms(*_MODIFIERS), "is_modifier")
    features_df = materialize(flagged.filter("NOT is_modifier"))
    if features_df.select("label").distinct().count() < 2:
        return posts.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    model = fit_logistic(features_df, family="multinomial", regParam=1e-4, tol=1e-4)
    probabilities = F.slice(vector_to_array(F.col("probability")), 2, len(KINDS))
    scored = model.transform(features_df.filter("label = 0")).withColumn(
        "chances", probabilities
    )
    score = F.array_max("chances")
    kind = F.element_at(
        F.lit(list(KINDS)), F.array_position("chances", score).cast("int")
    )
    candidates = scored.withColumns({"kind": kind, "score": score})
    ranked = top_k(candidates, [F.desc("score"), "word"], terms_per_kind, by=["kind"])
    return ranked.select("kind", "rank", "word", "occurrences", "score")


def _add_labels(df: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    """Add ``label``: the one-based index of a known word's kind, or 0 for other words."""
    for kind in KINDS:
        df = flag_terms(df, "word", lexicon.terms(kind), kind)
    labels = (F.when(F.col(kind), class_id) for class_id, kind in enumerate(KINDS, 1))
    return df.withColumn("label", F.coalesce(*labels, F.lit(0))).drop(*KINDS)


def _bigram_at(pos: Column) -> Column:
    return F.concat(F.get("words", pos), F.lit(" "), F.get("words", pos + 1))


def _find_collocations(
    texts: DataFrame, lexicon: AnyLexicon, min_count: int
) -> DataFrame:
    """Return the bigrams to treat as single tokens."""
    unigrams = word_totals(texts, F.col("words"))
    bigrams = word_totals(texts, F.transform("words", lambda _, pos: _bigram_at(pos)))
    bigrams = flag_terms(bigrams, "word", lexicon.terms(*KINDS), "known")
    is_known = F.col("known")
    bigrams = bigrams.filter(is_known | (F.col("occurrences") >= min_count))
    for side, index in (("first", 1), ("second", -1)):
        keyed_bigrams = bigrams.withColumn(side, F.substring_index("word", " ", index))
        bigrams = join_on_keys(
            keyed_bigrams, unigrams.toDF(side, f"{side}_uses"), [side]
        )
    dice_score = 2 * F.col("occurrences") / (F.col("first_uses") + F.col("second_uses"))
    return bigrams.filter(is_known | (dice_score >= _MIN_COHESION)).select("word")


def _uses(
    texts: DataFrame, phrases: DataFrame, lexicon: AnyLexicon, reach: int
) -> DataFrame:
    """Return each ``word`` occurrence with its ``before`` (nearest first) and ``after`` contexts.

    All modifiers share one context id, as do the words of each kind's terms. This distinguishes
    terms from words that merely co-occur with them. Contexts are only compared for equality, so
    hashes are sufficient.
    """
    groups = [
        lexicon.terms(*_MODIFIERS),
        *(split_terms(lexicon.terms(kind)) for kind in KINDS),
    ]
    contexts = F.zip_with(
        "groups", "words", lambda group, word: F.coalesce(group, F.xxhash64(word))
    )
    pos = F.col("place")
    exploded_words = F.posexplode_outer("words").alias("place", "word")
    window_start = F.greatest(pos - reach, F.lit(0))
    tokens = (
        classify_words(texts, "words", groups, "groups")
        .withColumn("contexts", contexts)
        .select("words", "contexts", exploded_words)
        .select(
            "word",
            _bigram_at(pos - 1).alias("closed"),
            _bigram_at(pos).alias("opened"),
            F.reverse(F.slice("contexts", window_start + 1, pos - window_start)).alias(
                "before"
            ),
            F.slice("contexts", pos + 2, reach).alias("after"),
        )
    )
    phrase = F.col("phrase")
    phrases = broadcast_if_small(phrases.toDF("phrase"))
    right_context = F.when(phrase.isNull(), F.col("after")).otherwise(
        F.slice("after", 2, reach)
    )
    return (
        tokens.join(phrases, F.col("closed") == phrase, "left_anti")
        .join(phrases, F.col("opened") == phrase, "left")
        .select(
            F.coalesce(phrase, "word").alias("word"),
            "before",
            right_context.alias("after"),
        )
    )


def _context_counts(tokens: DataFrame) -> DataFrame:
    pos = F.col("place")
    is_preceding = (pos == 1) & (F.size("before") > 0)
    view = (
        F.when(pos == 0, _SELF)
        .when(is_preceding, _BEFORE)
        .otherwise(_POST)
        .alias("view")
    )
    contexts = F.concat(F.array(F.lit(0).cast("long")), "before", "after")
    return (
        tokens.select(
            "word", "before", F.posexplode(contexts).alias("place", "context")
        )
        .groupBy("word", view, "context")
        .agg(F.count("*").alias("uses"))
    )


def _build_word_features(pairs: DataFrame) -> DataFrame:
    """Build each word's ``features``: mean context log-lift per view and kind, and log count.

    A known term's own occurrences are excluded from its lift to avoid target leakage.
    """
    count = F.col("uses")
    own_counts = {
        kind: F.when(F.col("label") == n, count).otherwise(0)
        for n, kind in enumerate(KINDS, 1)
    }
    totals = pairs.groupBy("view", "context").agg(
        F.sum(count).alias("all_uses"),
        *(F.sum(own_counts[kind]).alias(f"{kind}_uses") for kind in KINDS),
    )
    base_rates = totals.groupBy("view").agg(
        *(
            (F.sum(f"{kind}_uses") / F.sum("all_uses")).alias(f"{kind}_share")
            for kind in KINDS
        )
    )
    joined = join_on_keys(
        pairs, attach_totals(totals, base_rates, ["view"]), ["view", "context"]
    )

    def sum_view(view: int, value: Column) -> Column:
        return F.sum(F.when(F.col("view") == view, value))

    def compute_smoothed_lift(view: int, kind: str) -> Column:
        observed = F.col(f"{kind}_uses") - own_counts[kind]
        expected = (F.col("all_uses") - count) * F.col(f"{kind}_share")
        log_lift = F.log((observed + _CONTEXT_PRIOR) / (expected + _CONTEXT_PRIOR))
        mean_lift = F.coalesce(
            sum_view(view, count * log_lift) / sum_view(view, count), F.lit(0.0)
        )
        return mean_lift * occurrences / (occurrences + _WORD_PRIOR)

    occurrences = sum_view(_SELF, count)
    features = [
        compute_smoothed_lift(view, kind) for view in (_BEFORE, _POST) for kind in KINDS
    ]
    return joined.groupBy("word", "label").agg(
        occurrences.alias("occurrences"),
        array_to_vector(F.array(*features, F.log(occurrences))).alias("features"),
    )


def lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Propose 25 new terms for each kind: positive, negative and topic."""
    return propose_terms(
        table(spark, folder, "posts"), load_lexicon_from_folder(spark, folder)
    )
