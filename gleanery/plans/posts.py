"""Sampling and metadata analyses for social media posts: places, hashtags, mentions and replies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json_text import extract_field_values
from gleanery.functions.labels import extract_state
from gleanery.functions.times import parse_post_time, utc_date
from gleanery.operators.columns import compute_once
from gleanery.operators.frequencies import word_frequencies
from gleanery.operators.graphs import page_rank, tree_roots
from gleanery.operators.joins import join_on_keys
from gleanery.operators.profile import profile_fields
from gleanery.operators.sampling import sample_by_key
from gleanery.operators.trends import rank_trending
from gleanery.sources.datasets import is_parquet, load, resolve_dataset_path, table
from gleanery.sources.inference import read_json_with_inferred_schema
from gleanery.sources.sinks import write_json_lines, write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize


def filter_city_posts(
    posts: DataFrame, country: str = "US", place_type: str = "city"
) -> DataFrame:
    """Filter to a country's city posts and add ``state``, dropping place names without one."""
    place = F.col("place")
    city_posts = posts.filter(
        (place["country_code"] == country) & (place["place_type"] == place_type)
    )
    return compute_once(city_posts, "state", extract_state(place["full_name"])).dropna(
        subset=["state"]
    )


def trending_hashtags(posts: DataFrame, list_size: int = 25) -> DataFrame:
    """Rank the fastest-rising hashtags of each UTC day, counting each post once per tag."""
    tags = extract_field_values(F.col("entities")["hashtags"], "text")
    post_tags = posts.select(
        "id_str", "created_at", F.explode(tags).alias("tag")
    ).filter("tag != ''")
    daily_counts = (
        compute_once(post_tags, "day", utc_date(parse_post_time(F.col("created_at"))))
        .dropna(subset=["day"])
        .groupBy("day", F.lower("tag").alias("tag"))
        .agg(F.count_distinct("id_str").alias("num_posts"))
    )
    frequencies = word_frequencies(
        materialize(daily_counts), ["day"], count="num_posts"
    )
    ranked_tags = rank_trending(
        frequencies, "tag", "day", F.unix_date("day"), list_size
    )
    return ranked_tags.select("day", "rank", "tag", "num_posts", "velocity")


def account_influence(posts: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    mentions = posts.select(
        F.col("author")["id_str"].alias("src"),
        F.explode(
            extract_field_values(F.col("entities")["user_mentions"], "id_str")
        ).alias("dst"),
    )
    return page_rank(mentions.filter("src != dst")).select(
        F.col("node").alias("account_id"),
        F.col("rank").alias("influence"),
        "in_degree",
        "out_degree",
    )


def resolve_threads(posts: DataFrame) -> DataFrame:
    """Return the thread root, depth and thread size for each post.

    A reply to a missing post is the root of its own thread. Replies in a cycle have no root.
    """
    parents = posts.groupBy(F.col("id_str").alias("node")).agg(
        F.min("in_reply_to_status_id_str").alias("parent")
    )
    post_roots = tree_roots(parents).withColumnsRenamed(
        {"node": "id_str", "root": "root_id"}
    )
    # Most posts have no replies, so only count and join the threads that do.
    reply_counts = (
        post_roots.filter("depth > 0")
        .groupBy("root_id")
        .agg(F.count("*").alias("replies"))
    )
    thread_size = F.when(
        F.col("root_id").isNotNull(), F.coalesce("replies", F.lit(0)) + 1
    )
    return join_on_keys(post_roots, reply_counts, ["root_id"], "left").select(
        "id_str", "root_id", "depth", thread_size.alias("thread_size")
    )


def run_field_profile(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report each field's completeness, cardinality and inferred type for any JSON Lines input."""
    if is_parquet(spark, input_path):
        records = load(spark, "posts", input_path)
    else:
        records = read_json_with_inferred_schema(spark, input_path)
    profile = materialize(profile_fields(records))
    write_outputs({"field_profile": profile.orderBy("field")}, output_path)
    return profile


def run_trial_samples(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    medium_fraction: float = 0.1,
    small_fraction: float = 0.01,
    seed: int = 1,
) -> DataFrame:
    """Write deterministic medium and small samples of posts as JSON Lines, for trial runs."""
    if small_fraction > medium_fraction:
        raise ValueError(
            "the small sample is part of the medium one and cannot be larger"
        )
    posts = load(spark, "posts", input_path)
    samples = []
    for name, fraction in (("medium", medium_fraction), ("small", small_fraction)):
        write_json_lines(
            sample_by_key(posts, "id_str", fraction, seed), f"{output_path}/{name}"
        )
        # Draw the next sample from this one to avoid a second full scan of the posts.
        posts = load(spark, "posts", f"{output_path}/{name}")
        samples.append(posts.withColumn("sample_name", F.lit(name)))
    return reduce(DataFrame.union, samples)


def post_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Run the profile job on the posts and return one row per field."""
    return run_field_profile(
        spark,
        resolve_dataset_path(spark, folder, "posts"),
        new_scratch_path(spark, "profile"),
    )


def post_trial_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trial samples and return the row count per sample and post id."""
    output_path = new_scratch_path(spark, "samples")
    samples = run_trial_samples(
        spark, resolve_dataset_path(spark, folder, "posts"), output_path
    )
    return samples.groupBy("sample_name", "id_str").agg(F.count("*").alias("copies"))


def trending_hashtags_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """List the 25 fastest-rising hashtags of each day."""
    return trending_hashtags(table(spark, folder, "posts"))


def mention_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank accounts by influence, measured as PageRank in the mention graph."""
    return account_influence(table(spark, folder, "posts"))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each post to the root of its reply thread."""
    return resolve_threads(table(spark, folder, "posts"))
