"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    Columns,
    to_binary_array,
    map_batches,
    iter_slices,
    encode_utf8,
)
from gleanery.llm.vocabularies import load_vocabulary, word_boundary_mask

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 64
_CACHE_BYTES = 48 * 1024 * 1024

_EMPTY_WORD_TABLE = pa.schema(
    {"word": pa.large_binary(), "ids": pa.large_binary()}
).empty_table()


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    ``tokenizer_path`` must point to a ``tokenizers`` file available on every executor. Only a
    document's first chunk may be shorter than ``capacity``. The output columns are ``doc_id``,
    ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32).

    Null or empty text produces one chunk containing only ``end_id``. Document ids are only passed
    through, so duplicate rows produce duplicate chunks. Each text is encoded in full and needs
    about 20 times its size in memory. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select("doc_id", encode_utf8(F.make_valid_utf8("text")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts,
        partial(_pieces, path=tokenizer_path, capacity=capacity, end_id=end_id),
        f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class WordwiseEncoder:
    """Tokenizer wrapper that caches token ids for recent words without changing the output.

    Byte-level and most SentencePiece tokenizers never merge a non-whitespace character with the
    whitespace after it, or a letter with punctuation, so text can safely be split at those
    boundaries. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        self.vocabulary = load_vocabulary(path, plain_specials)
        self._token_bytes = np.fromiter(map(len, self.vocabulary.spellings), np.int64)
        self._known = _EMPTY_WORD_TABLE

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        texts = list(map(self.vocabulary.prepare, texts))
        if not self.vocabulary.wordwise:
            return [np.array(self.vocabulary.encode(text), ID_TYPE) for text in texts]
        joined, bounds = b"".join(texts), _bounds(texts)
        is_boundary = word_boundary_mask(joined)
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        words = to_binary_array(joined, splits).dictionary_encode()
        _, offsets, id_buffer = (
            self._look_up(words.dictionary).take(words.indices).buffers()
        )
        ends = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(splits, bounds)]
            // ID_TYPE.itemsize
        )
        return np.split(np.frombuffer(id_buffer, ID_TYPE, ends[-1]), ends[1:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and storing any cache misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _EMPTY_WORD_TABLE
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_ids = self._encode_words(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        new_entries = pa.table(
            [words.take(misses), new_ids], schema=_EMPTY_WORD_TABLE.schema
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return all_ids.take(np.argsort(np.append(hits, misses)))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in batches, concatenating them only where the word boundary is preserved."""
        joined, bounds = b"".join(words), _bounds(words)
        is_split = ~word_boundary_mask(joined)[bounds] | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        chunks = (joined[start:end] for start, end in pairwise(bounds[is_split]))
        ids = np.fromiter(
            chain.from_iterable(map(self.vocabulary.encode, chunks)), ID_TYPE
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, side="right")
        return to_binary_array(ids.tobytes(), ends * ID_TYPE.itemsize)


def _bounds(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([0, *map(len, texts)])


@cache
def shared_encoder(path: str, plain_specials: bool = False) -> WordwiseEncoder:
    """Return the per-process encoder for a tokenizer, so its word cache is reused across tasks."""
    # Each task has one core, so tokenizer threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordwiseEncoder(path, plain_specials)


def _pieces(
    batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            encoded = shared_encoder(path).encode(batch["text"][row_slice].to_pylist())
            rows = []
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                ids = np.append(token_ids, ID_TYPE.type(end_id))
                start = 0
                for chunk_index, end in enumerate(
                    reversed(range(len(ids), 0, -capacity))
                ):
                    rows.append(
                        (
                            doc_id,
                            chunk_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
                    start = end
            yield list(zip(*rows))
