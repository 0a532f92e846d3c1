"""Helpers that control where expensive column expressions are evaluated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_SIZE = 64


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a derived column's expression into filters, so a line is parsed
    again for each condition on its fields. A generator acts as a pushdown barrier, and this one
    emits exactly one row per input row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``body``, even inside a higher-order function."""
    return F.transform(F.array(expr), lambda value: body(value))[0]


def scan_array(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of an array: ``initial``, then the accumulator after each element.

    Appending copies the array, so states are accumulated in small blocks. ``values`` is evaluated
    once per block, and should be a plain column or bound by ``let``.
    """

    def append_state(states: Column, value: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), value))

    def append_block(blocks: Column, start: Column) -> Column:
        last_state = F.slice(F.element_at(blocks, -1), -1, 1)
        states = F.aggregate(
            F.slice(values, start, _BLOCK_SIZE), last_state, append_state
        )
        return F.array_append(blocks, F.slice(states, 2, _BLOCK_SIZE))

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
    )
    seed = F.slice(F.array(initial, F.lit(None)), 1, 1)
    return F.flatten(
        F.aggregate(starts, F.slice(F.array(seed, F.lit(None)), 1, 1), append_block)
    )
