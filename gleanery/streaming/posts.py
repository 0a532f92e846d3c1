"""Topic shares and sliding-window sentiment for a stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.functions.sentiment import Lexicon
from gleanery.functions.times import parse_post_time
from gleanery.operators.columns import compute_once
from gleanery.operators.terms import AnyLexicon, Terms, repeat_if_phrase
from gleanery.plans.posts import filter_city_posts
from gleanery.plans.sentiment import aggregate_sentiment
from gleanery.sources.datasets import load_lexicon, load_stream
from gleanery.storage.store import Table, TableStore, latest_by
from gleanery.streaming.distinct import deduplicate_stream
from gleanery.streaming.runner import (
    PERIOD_STATE_SETTINGS,
    upsert_stream,
    write_stream_to_store,
)

TOPIC_SHARE = Table(
    "topic_share",
    "state STRING, hits BIGINT, posts BIGINT, pct DOUBLE",
    resolve=latest_by("state"),
)

SENTIMENT_WINDOWS = Table(
    "mood_windows",
    "window_start TIMESTAMP, posts BIGINT, positive BIGINT, negative BIGINT, avg_score DOUBLE",
    resolve=latest_by("window_start"),
)


def compute_distinct_topic_share(posts: DataFrame, phrases: Terms) -> DataFrame:
    """Count distinct city posts and topic matches per state, for batch or streaming input.

    A post matches the topic if any of its duplicates does, so it is deduplicated separately for
    each of the two counts.
    """
    city_posts = filter_city_posts(
        posts.filter("text IS NOT NULL AND id_str IS NOT NULL")
    )
    flagged_posts = repeat_if_phrase(city_posts, "text", phrases, "hit").select(
        "state", "id_str", "hit"
    )
    counts = F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("posts")
    shares = deduplicate_stream(flagged_posts).groupBy("state").agg(*counts)
    return shares.withColumn("pct", percent(F.col("hits"), F.col("posts")))


def compute_sliding_sentiment(
    posts: DataFrame,
    lexicon: AnyLexicon,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Aggregate post sentiment over sliding windows, for batch or streaming input."""
    timestamped_posts = compute_once(
        posts, "created", parse_post_time(F.col("created_at"))
    )
    windows = aggregate_sentiment(
        timestamped_posts, lexicon, F.window("created", length, slide)
    )
    return windows.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def merge_sentiment_windows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a batch's :func:`compute_sliding_sentiment` windows merged with their stored totals."""
    combined = updates.selectExpr("*", "true AS is_new").union(
        stored.selectExpr("*", "false")
    )
    totals = combined.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in ("posts", "positive", "negative")),
        F.expr("sum(avg_score * posts) / sum(posts)").alias("avg_score"),
        F.bool_or("is_new").alias("is_new"),
    )
    return totals.filter("is_new").drop("is_new")


def run_topic_share_stream(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each state's share of on-topic posts, deduplicating redelivered posts."""
    posts = load_stream(spark, "posts", input_path, files_per_batch)
    shares = compute_distinct_topic_share(
        posts, load_lexicon(spark, lexicon_path).topic
    )
    return upsert_stream(shares, TOPIC_SHARE, store_path, interval)


def run_mood_stream(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate the sentiment of incoming posts over one-hour windows sliding every 15 minutes.

    A store is only valid for one lexicon. Use a new store when the lexicon changes.
    """
    posts = load_stream(spark, "posts", input_path, files_per_batch).select(
        "created_at", "text"
    )
    lexicon = load_lexicon(spark, lexicon_path)
    if isinstance(lexicon, Lexicon):
        windows = compute_sliding_sentiment(posts, lexicon)
        return upsert_stream(
            windows, SENTIMENT_WINDOWS, store_path, interval, PERIOD_STATE_SETTINGS
        )

    # A streaming query cannot regroup words by post after a join, so score each micro-batch as a
    # static DataFrame.
    def transform_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        return {
            SENTIMENT_WINDOWS: merge_sentiment_windows(
                store.read(SENTIMENT_WINDOWS),
                compute_sliding_sentiment(batch_df, lexicon),
            )
        }

    store = TableStore(spark, store_path)
    write_stream_to_store(store, posts, transform_batch, interval)
    return store.read(SENTIMENT_WINDOWS)
