"""Joins on time: sessions that overlap, and events that lie near an instant.

Joining on the user alone would compare all pairs of one user's rows. Here a slice of time is part
of the join key, and the rows of one user and slice are bounded by the clock, not by the data.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import floor_divide
from gleanery.functions.times import shift, time_bucket
from gleanery.operators.joins import join_on_keys, filter_by_keys

# The most keys that a row is copied to without looking for a cheaper direction.
_FANOUT_THRESHOLD = 16


class Intervals(NamedTuple):
    """A table of intervals, with the names of its key, start and end columns."""

    rows: DataFrame
    key: str
    start: str
    end: str


class Instants(NamedTuple):
    """A table of instants, with the names of its key and time columns."""

    rows: DataFrame
    key: str
    time: str


def overlap_join(
    left: Intervals,
    right: Intervals,
    links: DataFrame,
    equal_starts: bool = True,
    slice_width: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Pair the overlapping sessions of two sources that identify users differently.

    ``links`` holds the distinct pairs of a left and a right key that belong together, and the two
    sides share no column name. Sessions overlap if either starts strictly inside the other or,
    with ``equal_starts``, if they start together. Merely touching is not enough.

    Each session is listed under every slice it covers, and a pair is reported only from the slice
    in which the later one starts, so it comes once.
    """

    def by_slice(side: Intervals) -> DataFrame:
        first, last = (
            time_bucket(F.col(name), slice_width) for name in (side.start, side.end)
        )
        return side.rows.withColumn("_slice", F.explode(F.sequence(first, last)))

    left_start = F.col(left.start)
    right_start = F.col(right.start)
    overlap = (
        F.when(left_start < right_start, right_start < F.col(left.end))
        .when(right_start < left_start, left_start < F.col(right.end))
        .otherwise(equal_starts)
    )
    found_here = time_bucket(F.greatest(left_start, right_start), slice_width) == F.col(
        "_slice"
    )
    pairs = _join_linked(by_slice(left), left.key, by_slice(right), right.key, links)
    return pairs.filter(overlap & found_here).drop("_slice")


def count_nearby(
    anchors: Instants, events: Instants, links: DataFrame, by: str, reach: timedelta
) -> DataFrame:
    """Count, for each anchor row and value of ``by``, the linked events at most ``reach`` away.

    Events happen on whole seconds. They are counted per second, and anchors that cover the same
    seconds are treated as one, so a busy user costs no more than one who acts every second.
    The result has the anchors' columns, ``by`` and ``num_events``; anchors without a match are
    left out.
    """
    reach_millis = reach // timedelta(milliseconds=1)
    slice_seconds = 2 * reach_millis // 1000 + 1
    millis = F.unix_millis(anchors.time)
    covering = anchors.rows.withColumns(
        {
            "_from": floor_divide(millis - reach_millis + 999, 1000),
            "_to": floor_divide(millis + reach_millis, 1000),
        }
    )
    window = [anchors.key, "_from", "_to"]
    first, last = (
        floor_divide(F.col(name), slice_seconds) for name in ("_from", "_to")
    )
    windows = (
        covering.select(*window)
        .distinct()
        .withColumn("_slice", F.explode(F.sequence(first, last)))
    )
    per_second = (
        events.rows.groupBy(
            events.key, by, F.unix_seconds(events.time).alias("_second")
        )
        .agg(F.count("*").alias("num_events"))
        .withColumn("_slice", floor_divide(F.col("_second"), slice_seconds))
    )
    counts = (
        _join_linked(windows, anchors.key, per_second, events.key, links)
        .filter(F.col("_second").between(F.col("_from"), F.col("_to")))
        .groupBy(*window, by)
        .agg(F.sum("num_events").alias("num_events"))
    )
    return join_on_keys(covering, counts, window).drop("_from", "_to")


def prefilter_nearby(
    many: Instants, few: Instants, links: DataFrame, reach: timedelta
) -> DataFrame:
    """Narrow a large table to the rows that could lie within ``reach`` of a linked row of a batch.

    ``links`` holds the links of the batch's keys. Both should be saved. If they are small, the
    large table is filtered where it is read.
    """
    ends = (
        time_bucket(shift(F.col(few.time), span), 2 * reach) for span in (-reach, reach)
    )
    reached = few.rows.select(F.explode(F.array(*ends)).alias("_slice"))
    sliced = many.rows.withColumn("_slice", time_bucket(F.col(many.time), 2 * reach))
    linked = filter_by_keys(sliced, links, [many.key])
    return filter_by_keys(linked, reached, ["_slice"]).drop("_slice")


def _join_linked(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, links: DataFrame
) -> DataFrame:
    """Pair the rows whose keys are linked and whose ``_slice`` is the same.

    Rows are copied to the keys they are linked to, normally from left to right. A left key with
    very many links would have its whole history copied to each of them, so those links are
    followed from their narrower end instead.
    """

    def follow(
        source: DataFrame, key: str, chosen: DataFrame, target: DataFrame
    ) -> DataFrame:
        # A plain join, as that can use the buckets of a stored lookup.
        copied = source.join(chosen.select(left_key, right_key), key)
        return join_on_keys(
            copied, target, [right_key if key == left_key else left_key, "_slice"]
        )

    def wide(key: str, name: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count("*").alias(name))
            .filter(F.col(name) > _FANOUT_THRESHOLD)
        )

    pairs = links.select(left_key, right_key).dropna()
    wide_left = wide(left_key, "left_links")
    wide_right = wide(right_key, "right_links")
    if wide_left.isEmpty():
        return follow(left, left_key, pairs, right)
    sized = join_on_keys(pairs, wide_left, [left_key], "left")
    sized = join_on_keys(sized, wide_right, [right_key], "left").fillna(0)
    backward = F.col("left_links") > F.col("right_links")
    return follow(left, left_key, sized.filter(~backward), right).unionByName(
        follow(right, right_key, sized.filter(backward), left)
    )
