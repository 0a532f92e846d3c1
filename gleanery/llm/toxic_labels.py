"""Derive word-level toxic span annotations from document-level labels (weak supervision).

A word or stem is a cue if nearly all labelled documents containing it are toxic. Duplicates and
near-duplicates share the weight of one document; otherwise every word of a heavily duplicated toxic
document would become a cue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    SMALL_BATCH_CONF,
    Columns,
    map_batches,
    map_texts,
    iter_slices,
    encode_utf8,
)
from gleanery.llm.toxicity import SPANS_TYPE
from gleanery.llm.words import find_words
from gleanery.operators.joins import broadcast_if_small, join_on_keys
from gleanery.session import session_settings
from gleanery.storage.scratch import save_table, temporary_table

_SLICE_BYTES = 1536 * 1024
_SHINGLE_WORDS = 5

# Odd multipliers, each defining the hash permutation for one MinHash value of a signature.
_PERMUTATIONS = [
    np.uint64(xxhash.xxh64_intdigest(bytes([seed])) | 1) for seed in range(8)
]

# The weights of one document's duplicates can sum to just over 1; two unrelated documents sum to 2.
_MIN_SUPPORT = 1.9


def mark_toxic_words(
    docs: DataFrame,
    labels: DataFrame,
    min_toxic_share: float = 0.8,
    max_cues: int = 100_000,
) -> DataFrame:
    """Build the tagger's training annotations for documents with a ``toxic`` label of 0 or 1.

    Returns the columns ``text``, ``spans``, ``unsure`` and ``weight``. Clean documents have no
    annotations. In a toxic document, ``spans`` covers the cues that are significant after
    correcting for the number of forms tested or, if there are none, the strongest cue. The
    remaining cues go in ``unsure``. Forms are counted across all labelled documents, and the top
    ``max_cues`` are used.

    Labels are joined to documents on ``doc_id``, and a label of 1 takes precedence over 0. Other
    label values, null ids and texts without words are dropped. Extra columns are ignored, and
    empty input gives an empty result.
    """
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        examples = _weighted_examples(docs, labels)
        cues, num_candidates = _select_top_cues(examples, min_toxic_share, max_cues)
        mark_fn = partial(
            _mark_batches, cues=cues, beyond_chance=math.log(num_candidates + 1)
        )
        toxic, clean = (
            examples.filter(condition).drop("toxic")
            for condition in ("toxic", "NOT toxic")
        )
        schema = f"text BINARY, spans {SPANS_TYPE}, unsure {SPANS_TYPE}, weight DOUBLE"
        annotated = save_table(map_batches(toxic, mark_fn, schema), "toxic-examples")
    combined = annotated.unionByName(
        clean.withColumns({"spans": F.array(), "unsure": F.array()})
    )
    return combined.withColumn("text", F.col("text").cast("string"))


def _select_top_cues(
    examples: DataFrame, min_share: float, max_cues: int
) -> tuple[pa.Table, int]:
    """Return the top cues as ``form`` and ``evidence``, and the number of candidate forms."""
    partial_counts = map_batches(
        examples, _count_forms, "form STRING, toxic DOUBLE, total DOUBLE"
    )
    sums = (F.round(F.sum(name), 6).alias(name) for name in ("toxic", "total"))
    toxic, total = F.col("toxic"), F.col("total")
    frequent = partial_counts.groupBy("form").agg(*sums).filter(total >= _MIN_SUPPORT)
    with temporary_table(frequent, "toxic-forms") as forms:
        num_candidates, base_rate = forms.agg(
            F.count("*"), (F.sum(toxic) + 1) / (F.sum(total) + 2)
        ).first()
        cues = forms.filter((toxic >= _MIN_SUPPORT) & (toxic >= min_share * total))
        scored = cues.select(
            "form",
            _log_likelihood_ratio(toxic, total, F.lit(base_rate)).alias("evidence"),
        )
        return (
            scored.orderBy(F.desc("evidence"), "form").limit(max_cues).toArrow(),
            num_candidates,
        )


def _weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text``, ``toxic`` and ``weight`` (1 / size of the text's largest MinHash bucket)."""
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = broadcast_if_small(
        labels_by_doc.agg((F.max("toxic") == 1).alias("toxic"))
    )
    labelled = docs.select("doc_id", "text").join(doc_labels, "doc_id")
    with_signatures = labelled.select(
        F.monotonically_increasing_id().alias("serial"),
        encode_utf8("text").alias("text"),
        "toxic",
        map_texts(_minhash_signatures, "text", "ARRAY<BIGINT>").alias("signature"),
    )
    examples = save_table(with_signatures, "toxic-examples")
    minhashes = examples.select("serial", F.explode("signature").alias("hash"))
    collisions = join_on_keys(
        minhashes, minhashes.groupBy("hash").count().filter("count > 1"), ["hash"]
    )
    duplicate_counts = broadcast_if_small(
        collisions.groupBy("serial").agg(F.max("count").alias("copies"))
    )
    with_counts = examples.filter("size(signature) > 0").join(
        duplicate_counts, "serial", "left"
    )
    return with_counts.selectExpr("text", "toxic", "1 / nvl(copies, 1) AS weight")


def _minhash_signatures(texts: list[bytes]) -> pa.Array:
    words = find_words(texts)
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, word_bytes), np.uint64).take(
        words.number
    )
    positions = np.arange(len(hashes)) - words.bounds[words.row]
    shingles = np.zeros_like(hashes)
    for lag in range(_SHINGLE_WORDS):
        shingles = shingles * _PERMUTATIONS[0] + np.roll(hashes, lag) * (
            positions >= lag
        )
    # Drop the partial shingles at the start of a text, but keep the last if there is no full one.
    ends_shingle = (positions >= _SHINGLE_WORDS - 1) | np.roll(words.opens_text(), -1)
    shingles, rows = shingles[ends_shingle], words.row[ends_shingle]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    minhashes = np.column_stack(
        [np.minimum.reduceat(shingles * perm, row_starts) for perm in _PERMUTATIONS]
    )
    offsets = np.searchsorted(rows[row_starts], np.arange(len(texts) + 1)) * len(
        _PERMUTATIONS
    )
    return pa.ListArray.from_arrays(offsets, minhashes.ravel().view(np.int64))


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            texts, toxic, weights = (
                column.to_numpy(False) for column in batch[chunk].columns
            )
            words = find_words(texts)
            for forms in words.forms():
                encoded = forms.dictionary_encode()
                codes = (
                    encoded.indices.fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)
                    .take(words.number)
                )
                pair_keys = np.sort((codes << 32 | words.row)[codes >= 0])
                pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
                form_ids, rows = pair_keys >> 32, pair_keys & (2**32 - 1)
                sums = (
                    np.bincount(form_ids, values[rows])
                    for values in (weights * toxic, weights)
                )
                yield encoded.dictionary, *sums


def _log_likelihood_ratio(toxic: Column, total: Column, base_rate: Column) -> Column:
    """Return the log-likelihood ratio of a form's toxic rate against the base rate."""

    def term(observed: Column, expected: Column) -> Column:
        return F.coalesce(observed * F.log(observed / expected), F.lit(0.0))

    return term(toxic, base_rate * total) + term(total - toxic, (1 - base_rate) * total)


def _mark_batches(
    batches: Iterator[pa.RecordBatch], cues: pa.Table, beyond_chance: float
) -> Iterator[Columns]:
    forms = cues["form"].combine_chunks().cast(pa.large_string())
    evidence = np.append(0.0, cues["evidence"].to_numpy())
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            texts, weights = batch[chunk].columns
            words = find_words(texts.to_pylist())
            scores = evidence[words.look_up(forms)].max(axis=1)
            max_scores = np.zeros(len(texts))
            np.maximum.at(max_scores, words.row, scores)
            is_cue = scores > 0
            is_confident = is_cue & (
                scores >= np.minimum(max_scores, beyond_chance)[words.row]
            )
            yield texts, words.spans(is_confident), words.spans(
                is_cue & ~is_confident
            ), weights
