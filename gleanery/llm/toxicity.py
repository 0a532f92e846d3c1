"""Toxic span detection and toxicity scoring with a word-level conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. When only document-level labels are
available, ``toxic_labels`` derives the annotations. A word's features are the word itself and its
stems, so the model is language-independent and has no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    Columns,
    to_binary_array,
    unpack_numbers,
    map_batches,
    map_texts,
    iter_slices,
    encode_utf8,
)
from gleanery.llm.pooling import (
    STEPS,
    Evidence,
    PoolingModel,
    fit_pooling,
    aggregate_evidence,
)
from gleanery.llm.span_crf import (
    INSIDE,
    OUTSIDE,
    UNKNOWN,
    Sequences,
    SpanCrf,
    fit_span_crf,
)
from gleanery.llm.words import STEM_LENGTHS, Words, find_words

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"

_SEQUENCE_WORDS = 8
_SLICE_BYTES = 1024 * 1024

# One token of a training sequence: the feature ids of the word's forms, and its tag.
_TOKEN_DTYPE = np.dtype([("features", "<i4", len(STEM_LENGTHS) + 1), ("tag", "u1")])


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of words and stems seen in toxic spans, and a CRF that uses them as features."""

    forms: pa.Array
    field: SpanCrf
    pooling: PoolingModel | None = None

    def assess(self, text: Column | str, min_chance: float = 0.5) -> Column:
        """Return a struct with a text's toxicity ``score`` (0 to 1) and its toxic ``spans``.

        The score is ``sqrt(1 - product(1 - p * p))`` over the words' marginal probabilities. A
        single suspect word scores its own probability and several accumulate, while the low
        probabilities in a long clean text do not. After ``calibrate``, the score also accounts for
        the suspect and total word counts. A span is a run of words that each have a probability of
        at least ``min_chance``, given as 0-based character offsets with an exclusive end.

        The result depends only on the text, so identical texts get the same score. Null texts and
        texts without words score 0 and have no spans. Each text is tagged whole, which takes
        linear time and about 50 times its size in memory.
        """
        assess = partial(self._assess, min_chance=min_chance)
        return map_texts(assess, text, f"STRUCT<score: DOUBLE, spans: {SPANS_TYPE}>")

    def tag(self, texts: list[bytes]) -> tuple[Words, np.ndarray, Evidence]:
        """Return the words of UTF-8 texts, their toxicity probabilities and per-text aggregates."""
        words = find_words(texts)
        probs = self.field.marginals(words.look_up(self.forms), words.opens_text())
        return words, probs, aggregate_evidence(probs, words.row, len(texts))

    def _assess(self, texts: list[bytes], min_chance: float) -> pa.Array:
        words, probs, evidence = self.tag(texts)
        scores = self.pooling.score(evidence) if self.pooling else evidence.suspicion
        spans = words.spans(probs >= min_chance)
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def fit_toxicity_model(
    annotated: DataFrame,
    penalty: float = 0.1,
    max_forms: int = 100_000,
    max_sequences: int = 20_000,
) -> ToxicityModel:
    """Fit a model on rows of ``text``, toxic ``spans``, ``unsure`` spans and ``weight``.

    Words that overlap a toxic span are labelled toxic, words in an unsure span are unlabelled, and
    the rest are clean. The ``max_forms`` most frequent toxic words and stems become features. Texts
    are split into sequences of eight words, and identical sequences are aggregated across all rows.
    The CRF is fitted on ``max_sequences`` distinct sequences, selected by priority sampling
    (Duffield et al., 2007) to keep their weights unbiased.

    Null spans are treated as empty. Rows without text or a positive weight are ignored, and
    duplicate rows each count. If there are no toxic words, the model scores every text 0. Extra
    columns are ignored.
    """
    if penalty <= 0 or max_forms < 1 or max_sequences < 1:
        raise ValueError("penalty, max_forms and max_sequences must be positive")
    examples = _prepare_examples(annotated)
    toxic_forms = map_batches(
        examples.filter("size(spans) > 0"),
        _extract_toxic_forms,
        "form STRING, weight DOUBLE",
    )
    top_forms = (
        _sum_weights(toxic_forms, "form")
        .orderBy(F.desc("weight"), "form")
        .limit(max_forms)
    )
    forms = pa.array([row.form for row in top_forms.collect()], pa.large_string())
    if not len(forms):
        return ToxicityModel(forms, SpanCrf(np.zeros(1), -np.inf, np.zeros((2, 2))))

    sequences = map_batches(
        examples, partial(_build_sequences, forms=forms), "tokens BINARY, weight DOUBLE"
    )
    sample = _sample_sequences(_sum_weights(sequences, "tokens"), max_sequences)
    return ToxicityModel(forms, fit_span_crf(sample, len(forms), penalty))


def calibrate(
    model: ToxicityModel, annotated: DataFrame, penalty: float = 0.1
) -> ToxicityModel:
    """Fit the pooling of word probabilities into a score, treating texts with ``spans`` as toxic.

    The input has the same schema as for ``fit_toxicity_model`` and may be the same data. Every row
    is tagged and binned by its features into a grid, which has under a million cells regardless of
    input size. The model is returned unchanged unless there are both toxic and clean texts that
    contain words. Calibration never affects the predicted spans.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    examples = _prepare_examples(annotated).selectExpr(
        "text", "nvl(size(spans) > 0, false) AS toxic", "weight"
    )
    binned = map_batches(
        examples,
        partial(_assign_grid_cells, model=model),
        "cell ARRAY<INT>, weight DOUBLE",
    )
    grid = sorted(_sum_weights(binned, "cell").filter("weight > 0").collect())
    if len({cell[0] for cell, _ in grid}) < 2:
        return model
    cells, weights = map(np.array, zip(*grid))
    return replace(
        model, pooling=fit_pooling(cells[:, 1:] * STEPS, cells[:, 0], weights, penalty)
    )


def _prepare_examples(annotated: DataFrame) -> DataFrame:
    span_cols = (F.col(name).cast(SPANS_TYPE) for name in ("spans", "unsure"))
    examples = annotated.select(
        encode_utf8("text").alias("text"), *span_cols, F.col("weight").cast("double")
    )
    return examples.filter("weight > 0")


def _assign_grid_cells(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[Columns]:
    """Assign each text with words to a grid cell: its label followed by its quantised features."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            texts, toxic, weights = (
                column.to_numpy(False) for column in batch[chunk].columns
            )
            *_, evidence = model.tag(texts)
            cells = np.column_stack(
                [toxic, np.rint(evidence.figures() / STEPS)]
            ).astype(int)
            yield cells[evidence.words > 0].tolist(), weights[evidence.words > 0]


def _sum_weights(df: DataFrame, key: str) -> DataFrame:
    """Sum weights by ``key``, using decimals so the result does not depend on row order."""
    total = F.sum(F.col("weight").cast("decimal(28, 12)"))
    return df.groupBy(key).agg(F.round(total, 6).cast("double").alias("weight"))


def _extract_toxic_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            words = find_words(batch["text"][chunk].to_pylist())
            is_toxic = words.within(batch["spans"][chunk])
            weights = batch["weight"][chunk].take(words.row[is_toxic])
            for forms in words.forms():
                toxic_forms = forms.take(words.number[is_toxic])
                yield toxic_forms.drop_null(), weights.filter(toxic_forms.is_valid())


def _build_sequences(
    batches: Iterator[pa.RecordBatch], forms: pa.Array
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            texts, spans, unsure, weights = batch[chunk].columns
            words = find_words(texts.to_pylist())
            tokens = np.empty(len(words.row), _TOKEN_DTYPE)
            tokens["features"] = words.look_up(forms)
            tag_masks = [words.within(spans), words.within(unsure)]
            tokens["tag"] = np.select(tag_masks, [INSIDE, UNKNOWN], OUTSIDE)
            positions = np.arange(len(tokens)) - words.bounds[words.row]
            starts = np.flatnonzero(positions % _SEQUENCE_WORDS == 0)
            byte_offsets = np.append(starts, len(tokens)) * _TOKEN_DTYPE.itemsize
            encoded = to_binary_array(
                tokens.tobytes(), byte_offsets
            ).dictionary_encode()
            sequence_weights = weights.to_numpy()[words.row[starts]]
            yield encoded.dictionary, np.bincount(
                encoded.indices.to_numpy(), sequence_weights
            )


def _sample_sequences(sequences: DataFrame, sample_size: int) -> Sequences:
    uniform = (F.shiftrightunsigned(F.xxhash64("tokens"), 12) + 1) / 2**52
    with_priority = sequences.withColumn("priority", F.col("weight") / uniform)
    sample = (
        with_priority.orderBy(F.desc("priority"), "tokens")
        .limit(sample_size + 1)
        .toArrow()
    )
    threshold = (
        sample["priority"][sample_size].as_py() if len(sample) > sample_size else 0.0
    )
    tokens, offsets = unpack_numbers(
        sample["tokens"][:sample_size].combine_chunks(), _TOKEN_DTYPE
    )
    weights = np.repeat(
        np.maximum(sample["weight"][:sample_size].to_numpy(), threshold),
        np.diff(offsets),
    )
    is_start = np.isin(np.arange(len(tokens)), offsets)
    return Sequences(
        np.asfortranarray(tokens["features"], np.intp), tokens["tag"], is_start, weights
    )
