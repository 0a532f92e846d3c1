"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets, and each corpus is aggregated into an array
of counts. A document's weight is looked up in the array of their log ratios, so features are never
shuffled. Adding Gumbel noise to the weights and taking the top scores samples without replacement
in proportion to exp(weight). Weights and scores are fixed-point integers scaled by 1000.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    iter_slices,
    encode_utf8,
)
from gleanery.llm.regular_sort import with_global_rank
from gleanery.storage.scratch import save_table

_SCALE = 1000

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    num_buckets: int = 10_000
    max_words: int = 1

    def __post_init__(self) -> None:
        if self.num_buckets < 1 or self.max_words < 1:
            raise ValueError("num_buckets and max_words must be at least 1")

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """Return the bucket of each n-gram in ``words``, including duplicates."""
        multiword_ngrams = (
            map(b" ".join, zip(*(words[offset:] for offset in range(n))))
            for n in range(2, self.max_words + 1)
        )
        return (
            np.fromiter(map(zlib.crc32, chain(words, *multiword_ngrams)), np.int64)
            % self.num_buckets
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count n-grams per bucket over the full ``text`` of every document."""
        texts = docs.select(encode_utf8("text").alias("text"))
        partial_counts = map_batches(
            texts, self._count_partition, "bucket BIGINT, count BIGINT"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(self.num_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return counts

    def _count_partition(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(self.num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                bucket_ids = [
                    self.buckets(_split_words(text))
                    for text in batch["text"][row_slice].to_pylist()
                ]
                np.add.at(counts, np.concatenate(bucket_ids), 1)
        yield np.flatnonzero(counts), counts[counts > 0]


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains: the log ratio of smoothed target frequency to smoothed source frequency."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (the floored mean gain).

        All three are 0 if the text is null or has no words.
        """
        schema = "STRUCT<n_words: BIGINT, n_features: BIGINT, weight: BIGINT>"
        return map_texts(self._weigh, text, schema)

    def _weigh(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        results = []
        for words in map(_split_words, texts):
            gains = self.gains[self.features.buckets(words)]
            results.append(
                (len(words), len(gains), int(gains.sum()) // max(len(gains), 1))
            )
        return results


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on the ``text`` of all rows in ``docs`` and ``target``.

    Counts use add-one smoothing, so an empty table gives a uniform distribution. Null texts
    contribute nothing, duplicate rows are each counted, and other columns are ignored.
    """
    source_counts, target_counts = (features.count(df) + 1.0 for df in (docs, target))
    gains = np.floor(
        _SCALE
        * np.log(
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
    )
    return ImportanceModel(features, gains.astype(np.int64))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding down.

    Returns one row per input row with ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``. Sampled rows are ranked from 1 by descending score; the rest have a null rank. Ties
    are broken by smallest id (nulls last), then by fewest features. Duplicate rows are separate
    candidates with consecutive ranks. The noise depends only on ``seed`` and the id, with a null id
    treated as an empty string.

    A null or empty text has no features and weight 0. Each text is processed in full, in linear
    time and about 15 times its size in memory. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be 0 to 100")
    weighted = docs.select(
        F.col("doc_id").cast("long"), model.weigh("text").alias("found")
    )
    score = (F.col("found.weight") + _gumbel_noise(seed)).alias("score")
    scored = save_table(weighted.select("doc_id", "found.*", score), "importance")

    is_candidate = F.col("n_words") >= min_words
    candidates = scored.filter(is_candidate)
    sample_size = percent * candidates.count() // 100
    # Include the whole row in the sort key to avoid joining the ranks back.
    sort_exprs = "-score AS deficit", "isnull(doc_id) AS no_id", "nvl(doc_id, 0) AS id"
    ranked = with_global_rank(
        candidates.selectExpr(*sort_exprs, "n_features", "weight")
    ).select(
        F.when(F.col("no_id") == 0, F.col("id")).alias("doc_id"),
        "n_features",
        "weight",
        (-F.col("deficit")).alias("score"),
        F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank"),
    )
    return ranked.unionByName(
        scored.filter(~is_candidate).drop("n_words"), allowMissingColumns=True
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_SCALE * F.log(-F.log(uniform)))
