"""Sentiment model for posts without lexicon terms, trained on words that co-occur with terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.sentiment import Lexicon
from gleanery.models.classifiers import add_class_probabilities
from gleanery.operators.terms import AnyLexicon, classify_words
from gleanery.plans.sentiment import score_posts
from gleanery.sources.datasets import load_lexicon_from_folder, table
from gleanery.storage.scratch import materialize


def predict_sentiment_from_context(posts: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    """Predict ``p_positive`` for each distinct text, using only its out-of-lexicon words.

    The training ``label`` comes from the lexicon score: 1 for positive, 0 for negative and null for
    neutral. About a fifth of the texts, selected by length, are ``held_out`` for evaluation.
    """
    texts = posts.select("text").filter(F.col("text").isNotNull()).distinct()
    all_terms = lexicon.terms(*Lexicon.kinds())
    context_words = F.zip_with(
        "words", "groups", lambda word, group: F.when(group.isNull(), word)
    )
    examples = classify_words(
        score_posts(texts, lexicon), "words", [all_terms], "groups"
    ).select(
        "text",
        (F.col("side") == "positive").cast("int").alias("label"),
        (F.length("text") % 5 == 0).alias("held_out"),
        F.array_compact(context_words).alias("context"),
    )
    masked = materialize(examples).withColumn(
        "known", F.when(~F.col("held_out"), F.col("label"))
    )
    scored = add_class_probabilities(
        masked, "context", "known", num_classes=2, smoothing=2.5
    )
    return scored.select(
        "text", "label", "held_out", F.col("chances")[1].alias("p_positive")
    )


def sentiment_from_context_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each post is positive, even if it has no lexicon terms."""
    return predict_sentiment_from_context(
        table(spark, folder, "posts"), load_lexicon_from_folder(spark, folder)
    )
