"""Stateful stream sessionization that supports arbitrarily late events.

Spark's built-in session windows emit a session only after the watermark closes it, and drop events
that arrive later. Here the state for each key holds its session bounds, and is limited to one
session per gap interval. A late event extends a session or merges two, and the updated session is
emitted again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gleanery.functions.times import to_micros, time_bucket
from gleanery.operators.sessions import SESSION_GAP
from gleanery.shipping import ship_library

_SPAN_SCHEMA = "start BIGINT, end BIGINT, size BIGINT, label BINARY"
_MAX_BUFFERED_EVENTS = 500_000


def sessionize_stream(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    size: str,
    gap: timedelta = SESSION_GAP,
    label: str | None = None,
) -> DataFrame:
    """Sessionize a stream, emitting the sessions that each micro-batch creates, extends or merges.

    The output columns are ``keys``, ``session_start``, ``session_end`` and ``size`` (the event
    count). Use ``current_sessions`` to resolve these updates into the sessions over all events.
    Inactivity of exactly ``gap`` does not end a session. Events with a null timestamp are dropped.

    ``label`` names a string column that describes how a session ends. Each update carries its
    minimum value among the current batch's events at ``session_end``, or null if there are none,
    so labels do not need to be kept in state.

    Each task pre-aggregates its events by key and time bucket, so the task that holds a hot key's
    state receives partial aggregates instead of raw events.
    """
    if gap <= timedelta(0):
        raise ValueError(f"the gap between sessions must be positive, not {gap}")
    ship_library(events.sparkSession)
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    label_col = (F.col(label) if label else F.lit(None)).cast("binary")
    valid_events = events.where(F.col(time).isNotNull())
    bucketed = valid_events.select(
        *keys, time_bucket(F.col(time), gap), F.unix_micros(time), label_col
    )
    bucketed = bucketed.toDF(*key_aliases, "slice", "time", "label")
    schema = (
        f"{bucketed.select(key_aliases).schema.toNullable().toDDL()}, {_SPAN_SCHEMA}"
    )
    spans = bucketed.mapInArrow(partial(_preaggregate_events, keys=key_aliases), schema)
    sessions = spans.groupBy(key_aliases).applyInPandasWithState(
        partial(_update_sessions, keys=key_aliases, gap=to_micros(gap)),
        outputStructType=schema,
        stateStructType="sessions BINARY",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return sessions.select(
        *(F.col(key_alias).alias(key) for key_alias, key in zip(key_aliases, keys)),
        *(
            F.timestamp_micros(bound).alias(f"session_{bound}")
            for bound in ("start", "end")
        ),
        F.col("size").alias(size),
        *([F.col("label").cast("string").alias(label)] if label else []),
    )


def merge_spans(
    existing: np.ndarray, incoming: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (start, end, size) spans into sessions, and flag those containing an incoming span."""
    spans = np.concatenate([existing, incoming])
    order = np.argsort(spans[:, 0])
    start, end, size = spans[order].T
    cutoffs = np.minimum(np.maximum.accumulate(end), np.iinfo(np.int64).max - gap) + gap
    start_idx = np.flatnonzero(np.append(True, start[1:] > cutoffs[:-1]))
    sessions = (
        start[start_idx],
        np.maximum.reduceat(end, start_idx),
        np.add.reduceat(size, start_idx),
    )
    return np.column_stack(sessions), np.maximum.reduceat(order, start_idx) >= len(
        existing
    )


def _preaggregate_events(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    def aggregate_buffer() -> list[pa.RecordBatch]:
        latest_first = [("time", "descending"), ("label", "ascending")]
        events = pa.Table.from_batches(buffer).sort_by(latest_first)
        last_label = "label", "first", pc.ScalarAggregateOptions(skip_nulls=False)
        buckets = events.group_by([*keys, "slice"], use_threads=False)
        spans = buckets.aggregate(
            [("time", "min"), ("time", "max"), ("time", "count"), last_label]
        )
        renames = {"time_min": "start", "time_max": "end", "time_count": "size"}
        renames["label_first"] = "label"
        return spans.select([*keys, *renames]).rename_columns(renames).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EVENTS:
            yield from aggregate_buffer()
            buffer = []
    if buffer:
        yield from aggregate_buffer()


def _update_sessions(
    key: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    keys: list[str],
    gap: int,
) -> Iterator[pd.DataFrame]:
    existing = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, 3
    )
    incoming, labels = existing[:0], {}
    for spans in arrivals:
        start, end, size = (spans[name].to_numpy() for name in ("start", "end", "size"))
        incoming, _ = merge_spans(incoming, np.column_stack([start, end, size]), gap)
        for time, label in zip(end, spans["label"].to_numpy()):
            if label is not None:
                labels[time] = min(label, labels.get(time, label))
        labels = {time: labels[time] for time in incoming[:, 1] if time in labels}
    sessions, is_updated = merge_spans(existing, incoming, gap)
    state.update((sessions.astype("<i8").tobytes(),))
    start, end, size = sessions[is_updated].T
    updates = {
        "start": start,
        "end": end,
        "size": size,
        "label": list(map(labels.get, end)),
    }
    yield pd.DataFrame(dict(zip(keys, key)) | updates)
