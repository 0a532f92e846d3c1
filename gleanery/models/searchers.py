"""User age estimation from search queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import clamp
from gleanery.functions.text import pieces
from gleanery.models.classifiers import NUM_FEATURES, add_class_probabilities
from gleanery.plans.searches import age_group_stats, filter_valid_searches
from gleanery.sources.datasets import table
from gleanery.storage.scratch import materialize

MIN_AGE, MAX_AGE = 10, 99
_GROUP_YEARS = 10
_NUM_GROUPS = (MAX_AGE - MIN_AGE) // _GROUP_YEARS + 1


def filter_known_ages(users: DataFrame) -> DataFrame:
    """Keep users with exactly one distinct age in the valid range."""
    by_user = users.filter(F.col("age").between(MIN_AGE, MAX_AGE)).groupBy("user_id")
    return by_user.agg(
        F.when(F.min("age") == F.max("age"), F.min("age")).alias("age")
    ).dropna()


def estimate_ages(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Return a ``predicted_age`` for each searcher, using only the words in their queries.

    The model predicts a probability for each ten-year age group. The estimate is the median of that
    distribution, which minimises the expected absolute error. Users whose id ends in 0, 1 or 2 are
    ``held_out`` for evaluation.
    """
    tokens = filter_valid_searches(searches).select(
        "user_id", F.explode_outer(pieces(F.col("query"))).alias("word")
    )
    # Hash before collect_set to bound the set size per user, even for bots.
    word_hash = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES))
    )
    searchers = materialize(
        tokens.groupBy("user_id")
        .agg(F.collect_set(word_hash).alias("words"))
        .join(filter_known_ages(users), "user_id", "left")
        .withColumn("held_out", F.col("user_id").rlike(r"[012]\z"))
    )
    age_group = F.when(
        ~F.col("held_out"), ((F.col("age") - MIN_AGE) / _GROUP_YEARS).cast("int")
    )
    scored = add_class_probabilities(
        searchers.withColumn("group", age_group),
        "words",
        "group",
        _NUM_GROUPS,
        smoothing=1.0,
    )
    predicted_age = _median_age(F.col("chances")).alias("predicted_age")
    return scored.select("user_id", "age", "held_out", predicted_age)


def _median_age(probabilities: Column) -> Column:
    """Return the median of the age group distribution, interpolating linearly within a group."""

    def accumulate(acc: Column, p: Column) -> Column:
        remaining = 0.5 - acc["mass"]
        fraction = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= p, 1.0)
            .otherwise(remaining / p)
        )
        return make_state(acc["mass"] + p, acc["groups"] + fraction)

    def make_state(mass: Column, offset: Column) -> Column:
        return F.struct(mass.alias("mass"), offset.alias("groups"))

    offset = F.aggregate(probabilities, make_state(F.lit(0.0), F.lit(0.0)), accumulate)[
        "groups"
    ]
    # Continuity correction: integer ages 10 to 19 cover the interval from 9.5 to 19.5.
    return clamp(MIN_AGE - 0.5 + offset * _GROUP_YEARS, MIN_AGE, MAX_AGE)


def searcher_age_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every searcher's age, so the age report can include users of unknown age."""
    return estimate_ages(
        table(spark, folder, "searches"), table(spark, folder, "search_users")
    )


def search_stats_by_estimated_age(spark: SparkSession, folder: str) -> DataFrame:
    """Report search statistics by age group for all searchers, imputing missing ages."""
    age = F.coalesce("age", F.rint("predicted_age").cast("int")).alias("age")
    user_ages = searcher_age_model(spark, folder).select("user_id", age)
    return age_group_stats(table(spark, folder, "searches"), user_ages)
