"""Post sentiment scores and the words associated with positive and negative posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.sentiment import score_phrases, sentiment_label
from gleanery.functions.text import words
from gleanery.operators.columns import compute_once
from gleanery.operators.frequencies import association_sort_order, word_associations
from gleanery.operators.ranking import top_k
from gleanery.operators.terms import (
    AnyLexicon,
    TermTable,
    flag_phrases,
    flag_terms,
    with_sentiment_phrases,
)
from gleanery.plans.posts import filter_city_posts
from gleanery.plans.vocabulary import MIN_FREQUENCY, MIN_WORD_LENGTH
from gleanery.sources.datasets import (
    load_lexicon_from_folder,
    load,
    load_lexicon,
    resolve_dataset_path,
    table,
)
from gleanery.sources.sinks import write_outputs, write_partitioned
from gleanery.storage.scratch import new_scratch_path, materialize

POLARITIES = ("positive", "negative")


def _add_phrases(posts: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    return with_sentiment_phrases(
        posts.withColumn("words", words(F.col("text"))), "words", lexicon
    )


def score_posts(
    posts: DataFrame, lexicon: AnyLexicon, compat: bool = False
) -> DataFrame:
    """Add each post's tokens (``words``), sentiment ``score`` and polarity (``side``)."""
    score = score_phrases(F.col("phrases"), compat)
    scored = compute_once(_add_phrases(posts, lexicon), "score", score).drop("phrases")
    return scored.withColumn("side", sentiment_label(F.col("score")))


def compare_scorings(posts: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    """Return each post's current and legacy sentiment scores for comparison."""
    return _add_phrases(posts.select("id_str", "text"), lexicon).select(
        "id_str",
        F.array_size("words").alias("num_words"),
        score_phrases(F.col("phrases")).alias("score"),
        score_phrases(F.col("phrases"), compat=True).alias("score_compat"),
    )


def aggregate_sentiment(
    posts: DataFrame, lexicon: AnyLexicon, group_col: Column | str
) -> DataFrame:
    """Compute post count, counts by polarity and average score per group, skipping null text."""
    return (
        score_posts(posts.filter(F.col("text").isNotNull()), lexicon)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("posts"),
            *(
                F.count_if(F.col("side") == polarity).alias(polarity)
                for polarity in POLARITIES
            ),
            F.avg("score").alias("avg_score"),
        )
    )


def sentiment_words(
    posts: DataFrame,
    lexicon: AnyLexicon,
    min_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY,
    list_size: int = 100,
    compat: bool = False,
) -> DataFrame:
    """Rank the most over-represented words for each sentiment polarity.

    Each polarity's own lexicon terms are excluded because they determined the label, so the
    rankings show what the sentiment is about. Words shorter than ``min_length`` contribute to the
    scores but are not ranked.
    """
    scored = score_posts(posts.select("text"), lexicon, compat)
    associations = word_associations(
        scored, F.col("words"), "side", min_frequency, min_length
    )
    candidates = associations.filter(F.col("side").isNotNull())
    for polarity in POLARITIES:
        flagged = flag_terms(candidates, "word", lexicon.terms(polarity), "is_term")
        candidates = flagged.filter(~F.col("is_term") | (F.col("side") != polarity))
    ranked = top_k(
        candidates, [association_sort_order(), "word"], list_size, by=["side"]
    )
    return ranked.select("side", "rank", *associations.drop("side").columns)


def run_sentiment_words(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    output_path: str,
    min_word_length: int = MIN_WORD_LENGTH,
    min_frequency: float = MIN_FREQUENCY,
    list_size: int = 100,
    compat: bool = False,
) -> DataFrame:
    """Read posts from JSON Lines and write the top associated words for each polarity."""
    posts = load(spark, "posts", input_path)
    lexicon = load_lexicon(spark, lexicon_path)
    ranked = materialize(
        sentiment_words(
            posts, lexicon, min_word_length, min_frequency, list_size, compat
        )
    )
    outputs = {
        polarity: ranked.filter(F.col("side") == polarity)
        .orderBy("rank")
        .drop("side", "rank")
        for polarity in POLARITIES
    }
    write_outputs(outputs, output_path)
    return ranked


def run_sentiment_split(
    spark: SparkSession, input_path: str, lexicon_path: str, output_path: str
) -> DataFrame:
    """Write posts partitioned by polarity, dropping neutral posts."""
    scored = score_posts(
        load(spark, "posts", input_path), load_lexicon(spark, lexicon_path)
    )
    labeled = scored.dropna(subset=["side"]).select("side", "id_str", "text", "score")
    return write_partitioned(labeled, f"{output_path}/posts_by_side", "side")


def _run_on_tables(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    input_paths = resolve_dataset_path(spark, folder, "posts"), resolve_dataset_path(
        spark, folder, "lexicon"
    )
    return run_sentiment_words(
        spark, *input_paths, new_scratch_path(spark, "sentiment"), compat=compat
    )


def sentiment_word_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sentiment job and return the top 100 words for each polarity."""
    return _run_on_tables(spark, folder)


def sentiment_word_associations_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sentiment job with legacy scoring."""
    return _run_on_tables(spark, folder, compat=True)


def post_sentiment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Partition posts by polarity and return the rows of both partitions."""
    input_paths = resolve_dataset_path(spark, folder, "posts"), resolve_dataset_path(
        spark, folder, "lexicon"
    )
    return run_sentiment_split(
        spark, *input_paths, new_scratch_path(spark, "sentiment-split")
    )


def post_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and legacy sentiment scores for every post."""
    return compare_scorings(
        table(spark, folder, "posts"), load_lexicon_from_folder(spark, folder)
    )


def sentiment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sentiment of city-tagged posts by state."""
    return aggregate_sentiment(
        filter_city_posts(table(spark, folder, "posts")),
        load_lexicon_from_folder(spark, folder),
        "state",
    )


def post_labels_by_term_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each post's score and topic flag using joins, which scale to any lexicon size."""
    lexicon = TermTable(table(spark, folder, "lexicon"))
    scored = score_posts(
        table(spark, folder, "posts").select("id_str", "text"), lexicon
    )
    flagged = flag_phrases(
        scored.drop("words", "side"), "text", lexicon.topic, "on_topic"
    )
    return flagged.drop("text")
