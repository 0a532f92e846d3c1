"""Topic modelling of crawled articles, with monthly trends for each topic."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.frequencies import word_totals
from gleanery.operators.joins import attach_totals
from gleanery.operators.ranking import first_per_group
from gleanery.operators.trends import previous_period_value
from gleanery.plans.crawl import extract_article_words, period_number
from gleanery.sources.datasets import table
from gleanery.storage.scratch import materialize

# Monthly variation counts as burstiness only beyond this many standard deviations of noise.
_NOISE_STDDEVS = 3

# Lower bound on burstiness, so that no word gets zero weight.
_MIN_BURSTINESS = 0.001

# Prior pseudo-count per topic, across all buckets. A much larger value lets one topic dominate.
_PRIOR_COUNT = 300

# Each update uses all articles, so the learning rate starts at about 1 and decays slowly.
_FULL_BATCH_PARAMS = {
    "subsamplingRate": 1.0,
    "learningOffset": 0.001,
    "learningDecay": 0.51,
}

_RESULT_SCHEMA = """
    period STRING, topic INT, terms ARRAY<STRING>, num_articles BIGINT, share DOUBLE, change DOUBLE
"""


def monthly_topics(
    pages: DataFrame,
    num_topics: int = 10,
    num_terms: int = 8,
    num_buckets: int = 2**15,
    max_iter: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Fit a topic model on article paragraphs and return one row per month and topic.

    ``terms`` holds the topic's top words. ``share`` is its mean weight across the month's
    ``num_articles`` non-empty articles, and ``change`` is the month-over-month difference in share.

    The model is latent Dirichlet allocation (Hoffman, Blei and Bach, NIPS 2010), fitted in
    ``max_iter`` passes over all articles. All words are hashed into ``num_buckets`` features and
    weighted by :func:`bucket_weights`, so the model's size does not grow with the crawl.
    """
    articles = materialize(extract_article_words(pages)).filter(F.size("words") > 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=num_buckets, binary=True
    )
    counts = word_totals(articles, F.array_distinct("words"), by=["period"])
    bucket = F.unwrap_udt("hashed")["indices"][0].alias("bucket")
    hashed_words = hashing_tf.transform(counts.withColumn("words", F.array("word")))
    monthly_counts = materialize(hashed_words.select(*counts.columns, bucket))
    if monthly_counts.isEmpty():
        return pages.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    weights = bucket_weights(monthly_counts, articles.count(), num_buckets)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    )
    features = scaler.transform(hashing_tf.transform(articles))
    priors = {
        "topicConcentration": _PRIOR_COUNT / num_buckets,
        "optimizeDocConcentration": False,
    }
    model = LDA(
        k=num_topics, maxIter=max_iter, seed=seed, **_FULL_BATCH_PARAMS, **priors
    ).fit(features)

    topic_weights = F.posexplode(vector_to_array(F.col("topicDistribution"))).alias(
        "topic", "weight"
    )
    monthly_shares = (
        model.transform(features)
        .select("period", topic_weights)
        .groupBy("period", "topic")
        .agg(F.count("*").alias("num_articles"), F.avg("weight").alias("share"))
    )
    change = F.col("share") - previous_period_value("share", "topic", period_number())
    return monthly_shares.select(
        "period",
        "topic",
        F.lit(_topic_terms(model, monthly_counts, num_terms))[F.col("topic")].alias(
            "terms"
        ),
        "num_articles",
        "share",
        change.alias("change"),
    )


def bucket_weights(
    monthly_counts: DataFrame, num_articles: int, num_buckets: int
) -> np.ndarray:
    """Weight each hash bucket by IDF and burstiness, normalised to a mean of 1 per occurrence.

    Common words far outnumber topical ones and would otherwise dominate the topics. Burstiness is
    the KL divergence of a bucket's monthly distribution from that of all words, minus an allowance
    for sampling noise. If no bucket is bursty, as with a single month, only IDF affects the weights.
    """
    count = F.col("occurrences")
    monthly_totals = monthly_counts.groupBy("period").agg(
        F.sum(count).alias("month_uses")
    )
    grand_total, sum_squares = monthly_totals.agg(
        F.sum("month_uses"), F.sum(F.pow("month_uses", 2))
    ).first()
    # Use the effective month count: outlier dates add many near-empty months but little noise.
    effective_months = grand_total**2 / sum_squares
    noise_threshold = (
        effective_months + _NOISE_STDDEVS * (2 * effective_months) ** 0.5
    ) / 2

    bucket_counts = monthly_counts.groupBy("period", "bucket").agg(
        F.sum(count).alias("occurrences")
    )
    total = F.sum(count)
    log_ratio = F.sum(count * F.log(count / F.col("month_uses"))) - total * F.log(
        total / grand_total
    )
    burstiness = F.greatest(
        (log_ratio - noise_threshold) / total, F.lit(_MIN_BURSTINESS)
    )
    idf = F.log((num_articles + 1) / F.least(total, F.lit(num_articles)))
    by_bucket = attach_totals(bucket_counts, monthly_totals, ["period"]).groupBy(
        "bucket"
    )
    bucket_stats = by_bucket.agg(
        total.alias("uses"), (burstiness * idf).alias("weight")
    ).toArrow()
    buckets, totals, weights = (column.to_numpy() for column in bucket_stats.columns)
    return np.bincount(
        buckets, weights / np.average(weights, weights=totals), num_buckets
    )


def _topic_terms(
    model: LDAModel, monthly_counts: DataFrame, num_terms: int
) -> list[list[str]]:
    """Map each topic's top hash buckets to the most frequent word in each bucket."""
    topics = [
        row.termIndices for row in sorted(model.describeTopics(num_terms).collect())
    ]
    candidates = monthly_counts.filter(
        F.col("bucket").isin(sorted(set().union(*topics)))
    )
    word_counts = candidates.groupBy("bucket", "word").agg(
        F.sum("occurrences").alias("uses")
    )
    top_words = dict(
        first_per_group(word_counts, ["bucket"], [F.desc("uses"), "word"])
        .drop("uses")
        .collect()
    )
    return [
        [top_words[bucket] for bucket in topic if bucket in top_words]
        for topic in topics
    ]


def article_topics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten topics on the crawled articles and return each topic's monthly share."""
    return monthly_topics(table(spark, folder, "crawl"))
