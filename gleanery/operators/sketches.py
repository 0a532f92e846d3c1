"""Approximate distinct counts and frequent items using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keeping the 2^14 smallest hashes takes 128 KB and gives a standard error of about 0.8%.
_SKETCH_BITS = 14

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of all rows.
_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a theta sketch, which can be stored and merged.

    The estimate depends only on the set of values. Spark's HyperLogLog estimate also depends on
    row order and partitioning, so it would not be reproducible across runs.
    """
    return F.theta_sketch_agg(value, _SKETCH_BITS)


def estimate_distinct(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a :func:`distinct_sketch`."""
    return F.theta_sketch_estimate(sketch)


def trailing_distinct(
    daily: DataFrame, day: str, sketch: str, days: int, name: str
) -> DataFrame:
    """Add a rolling approximate distinct count over ``days`` days, including the current day."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    exploded = daily.select(day, sketch, day_offsets.alias("_later"))
    estimates = exploded.groupBy(F.date_add(day, "_later").alias(day)).agg(
        estimate_distinct(F.theta_union_agg(sketch, _SKETCH_BITS)).alias(name)
    )
    return daily.join(estimates, day)


def cumulative_distinct(period: str, sketch: str) -> Column:
    """Estimate the cumulative distinct count over a table with one sketch per period.

    The unpartitioned window is safe because it reads one small row per period, not the raw data.
    """
    return estimate_distinct(
        F.theta_union_agg(sketch, _SKETCH_BITS).over(Window.orderBy(period))
    )


def frequent_items(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of the non-null rows, in one pass.

    The result has each ``item``, its estimated ``count`` and the exact ``total``. Estimates are
    off by at most ``max_error`` of the total. There are no false negatives, and no value with a
    share below ``min_share - 2 * max_error`` is reported.

    Each task keeps one fixed-size sketch, and only sketches are shuffled. They are merged in two
    stages so that no single task has to merge every sketch in the cluster.
    """
    if not 0 < 2 * max_error <= min_share <= 1:
        raise ValueError("the error must be positive and at most half the least share")
    capacity = math.ceil(_ERROR_FACTOR / max_error)
    values = df.select(F.col(column).alias("item")).dropna()
    partial_sketches = (
        values.withColumn(
            "_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {capacity})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # groupBy returns no rows for empty input, where a global aggregate would fail on zero sketches.
    merged = partial_sketches.groupBy(F.col("total") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    items = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {capacity})")), "total"
    )
    return items.filter(F.col("count") >= (min_share - max_error) * F.col("total"))
