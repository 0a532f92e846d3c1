"""Period-over-period change in the frequency of a word, tag or other key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.ranking import top_k

# Velocities are expressed per million occurrences to keep them in a readable range.
VELOCITY_SCALE = 1e6


def previous_period_value(value: str, key: str, period_number: Column) -> Column:
    """Return a key's value in the immediately preceding period, or null if it has no row there.

    The input has one row per key and period, so the number of periods bounds each window partition.
    """
    window = Window.partitionBy(key).orderBy(period_number)
    is_consecutive = F.lag(period_number).over(window) + 1 == period_number
    return F.when(is_consecutive, F.lag(value).over(window))


def velocity(frequencies: DataFrame, key: str, period_number: Column) -> DataFrame:
    """Add columns measuring the change in ``frequency`` since the previous period.

    * ``abs_vel`` is the difference, which favours common keys.
    * ``rel_vel`` is the square root of the ratio, negative for a decrease, which favours rare keys.
    * ``velocity`` is ``rel_vel`` times the magnitude of ``abs_vel``, scaled by ``VELOCITY_SCALE``.

    A key absent from the previous period starts from zero, with a ``rel_vel`` of 1.
    """
    current = F.col("frequency")
    previous = F.col("_before")
    rel_vel = (
        F.when(previous.isNull(), 1.0)
        .when((current <= 0) | (previous <= 0), None)
        .when(current >= previous, F.sqrt(current / previous))
        .otherwise(-F.sqrt(previous / current))
    )
    return (
        frequencies.withColumn(
            "_before", previous_period_value("frequency", key, period_number)
        )
        .withColumns(
            {"abs_vel": current - F.coalesce(previous, F.lit(0.0)), "rel_vel": rel_vel}
        )
        .withColumn("velocity", VELOCITY_SCALE * F.abs("abs_vel") * F.col("rel_vel"))
        .drop("_before")
    )


def rank_trending(
    frequencies: DataFrame, key: str, period: str, period_number: Column, k: int
) -> DataFrame:
    """Rank the ``k`` fastest-rising keys per period, breaking ties by ascending key."""
    rising = velocity(frequencies, key, period_number).filter(F.col("velocity") > 0)
    return top_k(rising, [F.desc("velocity"), key], k, by=[period])
