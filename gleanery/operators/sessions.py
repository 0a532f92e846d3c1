"""Sessionization: group each key's events into sessions separated by an inactivity gap.

A window partitioned by key would send a bot's full history to one task. Instead, events are
bucketed into time slices no wider than the gap. Events with the same key and slice always share a
session, so they are pre-aggregated in parallel with map-side combining. Only these partial sessions
are sorted per key, and their count is bounded by time: 48 per day for a 30-minute gap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.functions.times import shift, time_bucket
from gleanery.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


class Measure(NamedTuple):
    """A per-session aggregate: ``combine`` applied to ``value`` across the session's events.

    ``combine`` must give the same result when reapplied to partial aggregates, as ``F.sum``,
    ``F.min`` and ``F.max`` do.
    """

    name: str
    combine: Callable[[Column], Column]
    value: Column


def count_as(name: str) -> Measure:
    """Return a measure that counts events."""
    return Measure(name, F.sum, F.lit(1))


def earliest(name: str, time: str, column: str) -> Measure:
    """Return a measure that selects the first event, as a struct containing ``column``.

    Ties are broken by the smallest value of ``column``.
    """
    return Measure(name, F.min, F.struct(time, column))


def latest(name: str, time: str, column: str) -> Measure:
    """Return a measure that selects the last event, as a struct containing ``column``.

    Ties are broken by the smallest value of ``column``.
    """
    return Measure(name, F.min, F.struct((-F.unix_micros(time)).alias("_age"), column))


def session_bounds(
    events: DataFrame,
    key: str,
    time: str,
    gap: timedelta = SESSION_GAP,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Return one row per session: ``session_id``, ``session_start``, ``session_end`` and measures.

    Sessions are numbered from 1 per key. Inactivity of exactly ``gap`` does not end a session.
    Events with a null time are ignored.
    """
    return merge_sessions(
        session_spans(events, key, time, gap, measures), key, gap, measures
    )


def session_spans(
    events: DataFrame, key: str, time: str, gap: timedelta, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate events into partial sessions, one per key and slice, for :func:`merge_sessions`."""
    return _aggregate_spans(
        _add_time_slice(events, time, gap), key, time, measures
    ).drop("_slice")


def reaggregate_spans(
    spans: DataFrame, key: str, gap: timedelta, measures: Sequence[Measure]
) -> DataFrame:
    """Roll up :func:`session_spans` output to a coarser ``key``, with one row per key and slice."""
    sliced = _add_time_slice(spans, "session_start", gap)
    return (
        sliced.groupBy(key, "_slice").agg(*_merge_aggregations(measures)).drop("_slice")
    )


def merge_sessions(
    spans: DataFrame,
    key: str,
    gap: timedelta = SESSION_GAP,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Merge partial sessions that overlap or are within ``gap`` of each other.

    Merging sessions from separate batches gives the same result as processing all events at once.
    """
    return (
        _assign_session_ids(spans, key, gap)
        .groupBy(key, "session_id")
        .agg(*_merge_aggregations(measures))
    )


def current_sessions(
    versions: DataFrame, key: str, size: str, label: str | None = None
) -> DataFrame:
    """Return the current version of each session, dropping superseded versions.

    Sessions only grow and merge, so a version is superseded if and only if a larger one contains
    it. A session's ``label`` is the minimum across its versions with the same ``session_end``.
    """
    window = Window.partitionBy(key).orderBy("session_start", F.desc(size))
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = versions.withColumn("_reached", prev_max_end)
    if label:
        df = df.withColumn(
            label, F.min(label).over(Window.partitionBy(key, "session_end"))
        )
    return df.filter("_reached IS NULL OR _reached < session_end").drop("_reached")


def number_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Assign ``session_id`` to fully merged sessions, consistent with :func:`session_bounds`."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("session_start"))
    return sessions.withColumn("session_id", row_number.cast("long"))


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    gap: timedelta = SESSION_GAP,
    ties: Sequence[str] = (),
    slice_width: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Label each event with its ``session_id`` and its 0-based ``position`` in the session.

    Events with equal timestamps are ordered by ``ties``, and those with a null key or time are
    dropped. A key's events are sorted one ``slice_width`` at a time, and bursts are split further
    across partitions.
    """
    valid = events.filter(F.col(key).isNotNull())
    sliced = _split_bursts(
        _add_time_slice(valid, time, min(gap, slice_width)), key, time, *ties
    )
    spans = _assign_session_ids(
        _aggregate_spans(sliced, key, time, [count_as("_size")]), key, gap
    )
    session_window = Window.partitionBy(key, "session_id").orderBy("_slice")
    preceding_count = F.sum("_size").over(session_window) - F.col("_size")
    offsets = spans.select(
        key, "_slice", "session_id", preceding_count.alias("_before")
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(time, *ties)
    )
    return sliced.join(offsets, [key, "_slice"], "left").select(
        *events.columns,
        "session_id",
        (F.col("_before") + row_number - 1).alias("position"),
    )


def transitions(
    events: DataFrame,
    key: str,
    time: str,
    item: str,
    gap: timedelta = SESSION_GAP,
    slice_width: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return each change of ``item`` within a session, as ``key``, ``from_item`` and ``to_item``.

    A key's events are ordered by time, then item. Each time slice is sorted separately. Only its
    first and last events enter the per-key window that finds transitions across slices.
    """

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = {
            "from_item": F.lag(item).over(window),
            "_before": F.lag(time).over(window),
        }
        return df.withColumns(lag_cols)

    slice_window = Window.partitionBy(key, "_slice").orderBy(time, item)
    deduped = _add_time_slice(
        events.select(key, time, item).dropna().distinct(), time, slice_width
    )
    in_slice = with_previous(
        _split_bursts(deduped, key, time, item), slice_window
    ).withColumns(
        {
            "_first": F.col("_before").isNull(),
            "_last": F.lead(time).over(slice_window).isNull(),
        }
    )
    edges = in_slice.filter(F.col("_first") | F.col("_last"))
    cross_slice = with_previous(
        edges, Window.partitionBy(key).orderBy(time, item)
    ).filter("_first")
    is_change = (F.col("from_item") != F.col(item)) & (
        F.col(time) <= shift(F.col("_before"), gap)
    )
    changes = in_slice.union(cross_slice).filter(is_change)
    return changes.select(key, "from_item", F.col(item).alias("to_item"))


def _add_time_slice(events: DataFrame, time: str, width: timedelta) -> DataFrame:
    if width <= timedelta(0):
        raise ValueError(f"the gap between sessions must be positive, not {width}")
    valid = events.filter(F.col(time).isNotNull())
    return valid.withColumn("_slice", time_bucket(F.col(time), width))


def _split_bursts(sliced: DataFrame, *sort_cols: str) -> DataFrame:
    """Subdivide slices by range partitioning, since the events per key and slice are unbounded."""
    subslice = F.struct("_slice", F.spark_partition_id().alias("range"))
    return materialize(
        sliced.repartitionByRange(*sort_cols).withColumn("_slice", subslice)
    )


def _aggregate_spans(
    sliced: DataFrame, key: str, time: str, measures: Sequence[Measure]
) -> DataFrame:
    return sliced.groupBy(key, "_slice").agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        *(measure.combine(measure.value).alias(measure.name) for measure in measures),
    )


def _merge_aggregations(measures: Sequence[Measure]) -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(
            measure.combine(F.col(measure.name)).alias(measure.name)
            for measure in measures
        ),
    ]


def _assign_session_ids(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(key).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = shift(F.col("session_start"), -gap) <= prev_max_end
    flagged = spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_id", F.sum("_opens").over(window)).drop("_opens")
