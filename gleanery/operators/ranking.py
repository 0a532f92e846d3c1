"""Top-k ranking, deduplication and match rates per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.operators.joins import join_on_keys

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based ``rank``.

    Each input partition is reduced to its local top ``k`` per group before the final ranking, so
    it contributes at most ``k`` rows per group regardless of group size.
    """
    if k < 1:
        raise ValueError(f"a list must have at least one place, not {k}")
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Spark only applies the per-partition limit automatically for small k.
        with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = _filter_top_k(with_partition_id, order, k, [*by, "_part"]).drop("_part")
    return _filter_top_k(df, order, k, by)


def _filter_top_k(df: DataFrame, order: Order, k: int, by: Sequence[str]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group sorted by ``order``, with all its columns."""
    return top_k(df, order, 1, by).drop("rank")


def latest_per_key(
    df: DataFrame, key: str, time: str, tie_breakers: Order = ()
) -> DataFrame:
    """Return the row with the latest ``time`` for each key. Null times sort last."""
    return first_per_group(df, [key], [F.desc(time), *tie_breakers])


def totals_with_top_k(
    items: DataFrame, by: Sequence[str], order: Order, k: int, totals: Mapping[str, str]
) -> DataFrame:
    """Return each group's top ``k`` items, along with totals over all items in the group.

    ``items`` has one row per group and item. ``totals`` maps each output name to the column to sum.
    """
    sums = items.groupBy(*by).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    return join_on_keys(top_k(items, order, k, by), sums, by)


def collect_ranked_lists(
    ranked: DataFrame, by: Sequence[str], entry: Column, name: str
) -> DataFrame:
    """Aggregate the output of :func:`top_k` into one array of entries per group, in rank order."""
    entries = F.collect_list(F.struct("rank", entry.alias("entry")))
    return ranked.groupBy(*by).agg(F.sort_array(entries)["entry"].alias(name))


def match_rate(
    df: DataFrame, by: Sequence[str], flag: str, total: str = "total"
) -> DataFrame:
    """Count true flags (``hits``) and non-null flags per group, with the match rate as ``pct``."""
    counts = df.groupBy(*by).agg(
        F.count_if(flag).alias("hits"), F.count(flag).alias(total)
    )
    return counts.withColumn("pct", percent(F.col("hits"), F.col(total)))
