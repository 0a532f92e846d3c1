"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1 values. A trigram's vector binds its letter
vectors by multiplication, each rotated by its position. A text's profile bundles its trigrams by
addition, and a language's prototype bundles the profiles of its texts. The model is one vector per
language regardless of corpus size, and text is never shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    iter_slices,
    sum_vectors,
    encode_utf8,
)
from gleanery.llm.text_statistics import (
    ACCENT,
    UPPER,
    character_classes,
    to_code_points,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_BITS_PER_CODE_POINT = 21
_SPACE_CODE_POINT = ord(" ")
_BIND_BATCH_SIZE = 1024
_VECTOR_CACHE_SIZE = 2**16
_TRAINING_SLICE_BYTES = 2 * 1024 * 1024


class Trigrams(NamedTuple):
    """A text's distinct trigrams (three code points packed into one integer) and their weights."""

    codes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, and their prototypes as unit-norm rows."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest language (``lang_pred``) and its similarity (``score``).

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Negative cosine similarities are clipped to 0, and ties go to the first language.
        Each text is processed in full, using about 50 times its size in memory.
        """
        return map_texts(
            self._predict, text, "STRUCT<lang_pred: STRING, score: DOUBLE>"
        )

    def _predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bags = [trigrams(text) for text in texts]
        profiles = bundle(bags, np.arange(len(bags)), self.prototypes.shape[1])
        similarities = _unit_rows(profiles) @ self.prototypes.T
        return [
            (
                (self.languages[best_index], score)
                if len(bag.codes)
                else (UNDETERMINED, 0.0)
            )
            for bag, best_index, score in zip(
                bags, similarities.argmax(1), similarities.max(1).clip(0, 1)
            )
        ]


def fit_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit a prototype for each ``lang`` on the full ``text`` of all its documents.

    Rows have roughly equal weight regardless of length, and duplicate rows are each counted. Rows
    with no language or no letters contribute nothing, and empty input produces a model with no
    languages. Other columns are ignored.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    examples = docs.select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text")
    ).dropna()
    bundle_partition = partial(_bundle_languages, dimensions=dimensions)
    sums = sum_vectors(
        map_batches(examples, bundle_partition, "lang STRING, vector ARRAY<DOUBLE>"),
        "lang",
    )
    language_rows = sums.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row.vector for row in language_rows]).reshape(-1, dimensions)
    return LanguageModel(
        tuple(row.lang for row in language_rows), _unit_rows(prototypes)
    )


def trigrams(text: bytes) -> Trigrams:
    """Extract trigrams from lowercased text, with a single space around each run of letters.

    Each trigram is weighted by the square root of its count, so that a few repeated words do not
    dominate.
    """
    code_points = to_code_points(f" {text.decode(errors='replace').lower()} ")
    classes = character_classes()[code_points]
    in_word = (classes <= ACCENT) & (classes.min() <= UPPER)
    keep_mask = np.append(True, in_word[1:] | in_word[:-1])
    letters = np.where(in_word, code_points, _SPACE_CODE_POINT)[keep_mask].astype(
        np.int64
    )
    bigrams = letters[:-2] << _BITS_PER_CODE_POINT | letters[1:-1]
    unique_codes, counts = np.unique(
        bigrams << _BITS_PER_CODE_POINT | letters[2:], return_counts=True
    )
    return Trigrams(unique_codes, np.sqrt(counts))


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom bits, identical on every machine. A set bit represents -1."""
    digest = hashlib.shake_128(code_point.to_bytes(4, "big")).digest(dimensions // 8)
    return np.unpackbits(np.frombuffer(digest, np.uint8))


def bundle(
    bags: list[Trigrams], target_rows: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum each bag's weighted trigram vectors into the output row given by ``target_rows``.

    Each distinct trigram is bound only once, and all bags share the same matrix multiplication.
    """
    codes, columns = np.unique(
        np.concatenate([bag.codes for bag in bags]), return_inverse=True
    )
    rows = np.repeat(target_rows, [len(bag.codes) for bag in bags])
    weights = np.concatenate([bag.weights for bag in bags])
    profiles = np.zeros((target_rows.max() + 1, dimensions))
    for start in range(0, len(codes), _BIND_BATCH_SIZE):
        vectors = _bind(codes[start : start + _BIND_BATCH_SIZE], dimensions)
        in_batch = (start <= columns) & (columns < start + len(vectors))
        flat_indices = rows[in_batch] * len(vectors) + columns[in_batch] - start
        flat_weights = np.bincount(
            flat_indices, weights[in_batch], len(profiles) * len(vectors)
        )
        profiles += flat_weights.reshape(len(profiles), -1).astype(np.float32) @ vectors
    return profiles


def _bind(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute trigram vectors, using XOR on the sign bits in place of multiplication."""
    bits = np.zeros((len(codes), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = codes >> _BITS_PER_CODE_POINT * position & (
            2**_BITS_PER_CODE_POINT - 1
        )
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        vectors = b"".join(
            _rotated_letter_vector(letter, position, dimensions)
            for letter in letters.tolist()
        )
        bits ^= np.frombuffer(vectors, np.uint8).reshape(len(letters), -1)[
            letter_indices
        ]
    return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


@lru_cache(_VECTOR_CACHE_SIZE)
def _rotated_letter_vector(letter: int, place: int, dimensions: int) -> bytes:
    return np.packbits(np.roll(letter_vector(letter, dimensions), place)).tobytes()


def _bundle_languages(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[Columns]:
    totals = defaultdict(float)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TRAINING_SLICE_BYTES):
            bags = map(trigrams, batch["text"][row_slice].to_pylist())
            normalized = [
                Trigrams(codes, weights / np.linalg.norm(weights))
                for codes, weights in bags
            ]
            languages, target_rows = np.unique(
                batch["lang"][row_slice].to_pylist(), return_inverse=True
            )
            for language, profile in zip(
                languages.tolist(), bundle(normalized, target_rows, dimensions)
            ):
                if profile.any():
                    totals[language] += profile
    yield list(totals), list(totals.values())


def _unit_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
