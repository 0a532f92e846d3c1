"""Search log analyses: statistics by age group, query refinements and frequent queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.labels import age_bucket
from gleanery.functions.text import count_items, normalize_query, pieces
from gleanery.functions.times import parse_compact_time
from gleanery.operators.columns import compute_once
from gleanery.operators.frequencies import word_totals
from gleanery.operators.ranking import totals_with_top_k
from gleanery.operators.sessions import SESSION_GAP, transitions
from gleanery.operators.sketches import frequent_items
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize


def filter_valid_searches(searches: DataFrame) -> DataFrame:
    """Keep searches with a non-empty user id and query."""
    return searches.filter((F.col("user_id") != "") & (F.col("query") != ""))


def _with_age_groups(user_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Join each user's age groups, with the number of matching ``users`` rows as ``listings``.

    Both sides are pre-aggregated, so a bot's searches are never joined row by row, and a user
    listed twice gets double the weight instead of duplicate rows.
    """
    grouped_users = users.groupBy(
        "user_id", age_bucket(F.col("age")).alias("age_bucket")
    )
    return user_totals.join(
        grouped_users.agg(F.count("*").alias("listings")), "user_id"
    )


def _weighted_sum(column: str) -> Column:
    return F.sum(F.col(column) * F.col("listings"))


def age_group_stats(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the search count and mean word length for each age group.

    A query's word count is its number of spaces plus one. The mean is over words, not queries.
    """
    num_words = count_items(F.col("query"), " ")
    user_totals = (
        filter_valid_searches(searches)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("searches"),
            F.sum(num_words).alias("words"),
            F.sum(F.length("query") - num_words + 1).alias("characters"),
        )
    )
    return (
        _with_age_groups(user_totals, users)
        .groupBy("age_bucket")
        .agg(
            _weighted_sum("searches").alias("num_searches"),
            (_weighted_sum("characters") / _weighted_sum("words")).alias(
                "avg_word_length"
            ),
        )
    )


def age_group_words(
    searches: DataFrame, users: DataFrame, list_size: int = 10
) -> DataFrame:
    """Rank each age group's most searched words and include the group's total word count."""
    user_word_counts = word_totals(
        filter_valid_searches(searches), pieces(F.col("query")), by=["user_id"]
    )
    group_word_counts = (
        _with_age_groups(user_word_counts, users)
        .groupBy("age_bucket", "word")
        .agg(_weighted_sum("occurrences").alias("occurrences"))
    )
    order_by = [F.desc("occurrences"), "word"]
    ranked_words = totals_with_top_k(
        group_word_counts,
        ["age_bucket"],
        order_by,
        list_size,
        {"total_words": "occurrences"},
    )
    return ranked_words.select(
        "age_bucket", "rank", "word", "occurrences", "total_words"
    )


def query_refinements(searches: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count occurrences and distinct users of each query-to-query transition within a session."""
    search = F.struct(
        parse_compact_time(F.col("search_time")).alias("time"),
        normalize_query(F.col("query")).alias("query"),
    )
    parsed_searches = compute_once(filter_valid_searches(searches), "search", search)
    valid_searches = parsed_searches.select("user_id", "search.*").filter(
        F.col("query") != ""
    )
    return (
        transitions(valid_searches, "user_id", "time", "query", gap)
        .groupBy(
            F.col("from_item").alias("from_query"), F.col("to_item").alias("to_query")
        )
        .agg(
            F.count("*").alias("times"), F.count_distinct("user_id").alias("num_users")
        )
    )


def frequent_queries(searches: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find queries that make up at least ``min_support`` of searches without counting rare ones."""
    normalized = compute_once(searches, "query", normalize_query(F.col("query")))
    heavy_hitters = frequent_items(
        normalized.filter("query != ''"), "query", min_support, min_support / 4
    )
    return heavy_hitters.toDF("query", "est_searches", "total_searches")


def run_search_stats(
    spark: SparkSession, input_path: str, users_path: str, output_path: str
) -> DataFrame:
    """Report the search count and mean word length per age group from search logs."""
    searches = load(spark, "searches", input_path)
    users = load(spark, "search_users", users_path)
    stats = materialize(age_group_stats(searches, users))
    write_outputs({"searches_by_age": stats}, output_path)
    return stats


def search_stats_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Run the search job and return each age group's search count and mean word length."""
    input_paths = resolve_dataset_path(spark, folder, "searches"), resolve_dataset_path(
        spark, folder, "search_users"
    )
    return run_search_stats(
        spark, *input_paths, new_scratch_path(spark, "search-stats")
    )


def top_search_words_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """List each age group's ten most searched words."""
    return age_group_words(
        table(spark, folder, "searches"), table(spark, folder, "search_users")
    )


def search_refinements(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between a user's consecutive queries at most 30 minutes apart."""
    return query_refinements(table(spark, folder, "searches"))


def approx_frequent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which queries make up at least 0.1% of all searches."""
    return frequent_queries(table(spark, folder, "searches"))
