"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the keys, keeping all rows for each sampled key.

    Whether a key is sampled depends only on the key and the seed, not on partitioning, row order or
    other rows. For a given seed, each sample is a subset of every larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
    return df.filter(normalized_hash < fraction)
