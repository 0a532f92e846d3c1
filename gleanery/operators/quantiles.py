"""Exact quantiles of integer columns, such as delay in minutes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on_keys


def integer_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``num_rows`` and the requested ``quantiles`` for each group, ignoring nulls.

    Quantile q is the smallest value whose cumulative count covers a fraction q of the rows.
    Counting each distinct value is exact, and several times faster than a quantile sketch. Running
    totals are computed within blocks of 2^16 values and across blocks, so for 32-bit values no
    window partition exceeds 2^16 rows.
    """
    counts = df.dropna(subset=[column]).groupBy(*by, column).count()
    counts = counts.withColumn("_block", F.shiftright(column, 16))
    group_window = Window.partitionBy(*by)
    total = F.sum("count")
    blocks = counts.groupBy(*by, "_block").agg(
        (F.sum(total).over(group_window.orderBy("_block")) - total).alias("_before"),
        F.sum(total).over(group_window).alias("num_rows"),
    )
    cum_count = F.col("_before") + total.over(
        Window.partitionBy(*by, "_block").orderBy(column)
    )
    cumulative = join_on_keys(counts, blocks, [*by, "_block"]).withColumn(
        "_covered", cum_count
    )
    return cumulative.groupBy(*by, "num_rows").agg(
        *(
            F.min(
                F.when(F.col("_covered") >= q * F.col("num_rows"), F.col(column))
            ).alias(name)
            for name, q in quantiles.items()
        )
    )
