"""Point-in-time aggregates per key, without sending a key's full history to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.functions.times import time_bucket
from gleanery.operators.sessions import Measure
from gleanery.storage.scratch import materialize


def aggregate_as_of(
    events: DataFrame,
    key: str,
    time: str,
    is_requested: Column,
    measures: Sequence[Measure],
    inclusive: bool = True,
    slice_width: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute cumulative measures at each distinct ``key`` and ``time`` matching ``is_requested``.

    Measures cover all earlier events for the key and, if ``inclusive``, those with the same
    timestamp. Events are pre-aggregated per timestamp, and each time slice is sorted separately.
    Each slice starts with a carry-over row that aggregates the preceding slices, so window size is
    bounded by the time range rather than the event count.
    """

    def merge_measures(window: WindowSpec | None = None) -> list[Column]:
        aggs = {
            measure.name: measure.combine(F.col(measure.name)) for measure in measures
        }
        return [
            (agg.over(window) if window else agg).alias(name)
            for name, agg in aggs.items()
        ]

    event_aggs = (
        measure.combine(measure.value).alias(measure.name) for measure in measures
    )
    grouped = events.groupBy(
        key, time_bucket(F.col(time), slice_width).alias("_slice"), time
    )
    per_timestamp = materialize(
        grouped.agg(F.bool_or(is_requested).alias("_asked"), *event_aggs)
    )

    preceding = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slice = per_timestamp.groupBy(key, "_slice").agg(*merge_measures())
    carry_over = per_slice.select(key, "_slice", *merge_measures(preceding))
    slice_window = Window.partitionBy(key, "_slice").orderBy(F.asc_nulls_first(time))
    running = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    df = per_timestamp.unionByName(carry_over, allowMissingColumns=True)
    return (
        df.select(key, time, "_asked", *merge_measures(running))
        .filter("_asked")
        .drop("_asked")
    )
