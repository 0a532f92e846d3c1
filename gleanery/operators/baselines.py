"""Per-entity means adjusted by subtracting group baseline means.

The mean of ``value - baseline_1 - baseline_2`` is linear in each term, so the input rows never need
to be joined to the group means. One scan aggregates them by entity and baseline level. Later steps
use only these marginal sums, which stay small however skewed the levels are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on_keys
from gleanery.storage.scratch import materialize


class Baseline(NamedTuple):
    """A baseline defined as the mean of column ``value`` grouped by column ``key``."""

    name: str
    key: str
    value: str


def compute_marginal_sums(
    df: DataFrame,
    entity_col: str,
    value_col: str,
    baselines: Sequence[Baseline],
    by: Sequence[str] = (),
    rated: Column | None = None,
) -> DataFrame:
    """Compute sums and counts by entity, ``baseline`` and ``level``. Values must not be null.

    All rows contribute to the baselines, but only those matching the ``rated`` predicate contribute
    to their entity's mean: by default, those with no null baseline key. Results from separate
    inputs can be unioned.
    """
    if rated is None:
        rated = reduce(
            and_, (F.col(baseline.key).isNotNull() for baseline in baselines)
        )
    structs = [
        F.struct(
            F.lit(baseline.name).alias("baseline"),
            F.col(baseline.key).alias("level"),
            F.col(baseline.value).alias("baseline_value"),
        )
        for baseline in baselines
    ]
    return (
        df.select(
            *by,
            entity_col,
            value_col,
            rated.alias("rated"),
            F.inline(F.array(*structs)),
        )
        .groupBy(*by, entity_col, "rated", "baseline", "level")
        .agg(
            F.count("*").alias("num_rows"),
            F.sum(value_col).alias("value_sum"),
            F.sum("baseline_value").alias("baseline_sum"),
        )
    )


def baseline_means(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``mean`` per baseline and level from :func:`compute_marginal_sums` output."""
    mean = F.sum("baseline_sum") / F.sum("num_rows")
    return sums.groupBy(*by, "baseline", "level").agg(mean.alias("mean"))


def adjusted_means(
    sums: DataFrame, means: DataFrame, entity_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-entity ``num_rows`` and ``adjusted_mean`` from marginal sums and baselines."""
    joined = join_on_keys(sums.filter("rated"), means, [*by, "baseline", "level"])
    # The marginal sums count each input row once per baseline.
    num_baselines = F.size(F.collect_set("baseline"))
    num_rows = F.call_function("div", F.sum("num_rows"), num_baselines)
    residual_sum = F.sum("value_sum") / num_baselines - F.sum(
        F.col("num_rows") * F.col("mean")
    )
    return joined.groupBy(*by, entity_col).agg(
        num_rows.alias("num_rows"), (residual_sum / num_rows).alias("adjusted_mean")
    )


def baseline_adjusted_mean(
    df: DataFrame,
    entity_col: str,
    value_col: str,
    baselines: Sequence[Baseline],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each entity's mean of ``value_col`` minus all its baselines, per ``by`` group."""
    sums = materialize(compute_marginal_sums(df, entity_col, value_col, baselines, by))
    return adjusted_means(sums, baseline_means(sums, by), entity_col, by)
