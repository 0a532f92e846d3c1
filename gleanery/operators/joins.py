"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from gleanery.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. It can only split a join that reads both sides directly from a shuffle,
    which a plain join does not when one side was just aggregated on the same keys. A null-safe
    comparison partitions differently from ``groupBy``, so this join can always be split.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Otherwise Spark only learns the size of an aggregate after it has also shuffled the other side.
    A lookup that is too large gets no hint and falls back to a shuffle join.
    """
    return _hint_broadcast_if_small(materialize(lookup))


def filter_by_keys(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``keys`` appear in ``batch``, avoiding a shuffle if the batch is small.

    Estimating the batch size takes an extra scan, so it should be materialized or cheap to compute.
    """
    return join_on_keys(
        df, _hint_broadcast_if_small(batch.select(*keys)), keys, "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast limit."""
    size_bytes = (
        df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def _hint_broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size per row: an 8-byte word plus any variable-length content."""
    if isinstance(field.dataType, (BooleanType, DateType, NumericType, TimestampType)):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))


def attach_totals(
    df: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``totals`` to each row of the corresponding group.

    Without ``by``, ``totals`` must be a single row, and its values become scalar subqueries. With
    ``by``, the totals are computed eagerly, so materialize ``df`` if it is expensive. Unlike a
    window over the group, neither form sends an entire group to one task.
    """
    if by:
        return join_on_keys(df, broadcast_if_small(totals), by)
    return df.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )
