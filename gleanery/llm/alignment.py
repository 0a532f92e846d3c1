"""Token alignment between two tokenizers over a corpus, for cross-vocabulary distillation.

A link is a pair of tokens, one from A and one from B, whose byte spans overlap. Token boundaries
shared by both tokenizers split a text into groups, which decode to the same bytes on each side.
``align_tokens`` packs each text's ids and links into three binary columns of a single row, which
the other functions read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    SMALL_BATCH_CONF,
    Columns,
    to_binary_array,
    unpack_numbers,
    map_batches,
    map_columns,
    iter_slices,
    encode_utf8,
)
from gleanery.llm.merge_path import BOTH_END, Path, merge_ends
from gleanery.llm.tokens import ID_TYPE, shared_encoder
from gleanery.operators.joins import join_on_keys
from gleanery.session import session_settings
from gleanery.storage.scratch import save_table

_PACKED_COLUMNS = ("a_ids", "b_ids", "path")
_ENCODE_BATCH_BYTES = 1536 * 1024
_READ_BATCH_BYTES = 512 * 1024
_PAIR_BATCH_SIZE = 1_000_000

# Two token ids and the row's index within its slice are packed into one 64-bit integer.
_ID_BITS, _ROW_BITS = 24, 15

# Token ids have many zero bytes, so zstd output is half the size of the default codec's.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_SEPARATORS = ",|;"


class _TokenBatch(NamedTuple):
    """The concatenated token ids of several texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and save the token alignment.

    The paths must point to byte-level ``tokenizers`` files or SentencePiece ``.model`` files
    available on every executor. Special tokens are not added, and their strings are encoded as
    plain text.

    Every input row, including duplicates and rows with a null id, produces one output row:
    ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``a_ids`` and ``b_ids``
    packed as little-endian uint32, and the ``path`` defined in ``merge_path``. A text has no tokens
    if it is null, empty or invalid UTF-8, or fails to round-trip through either tokenizer. Each
    text is aligned in full, in linear time and using about 40 times its size in memory. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        "doc_id", encode_utf8(F.try_validate_utf8("text")).alias("text")
    )
    schema = f"""doc_id {texts.schema["doc_id"].dataType.simpleString()}, n_a BIGINT, n_b BIGINT,
        n_groups BIGINT, n_links BIGINT, a_ids BINARY, b_ids BINARY, path BINARY"""
    return _save_alignment(
        map_batches(texts, partial(_align_batches, paths=(a_path, b_path)), schema)
    )


def explode_token_links(aligned: DataFrame) -> DataFrame:
    """Return a row per link: ``doc_id``, 0-based ``group``, and each token's 0-based index and id."""
    id_type = aligned.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, group INT, a_place INT, a_id INT, b_place INT, b_id INT"
    )
    return map_batches(
        aligned.select("doc_id", *_PACKED_COLUMNS), _explode_link_batches, schema
    )


def format_alignment_groups() -> Column:
    """Format a row's groups as decimal ids, like ``a1,a2|b1;a3|b2,b3``, or ``''`` if it has none."""
    return map_columns(
        _format_groups, _PACKED_COLUMNS, "BINARY", _READ_BATCH_BYTES
    ).cast("string")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Compute the document frequency, ``n_documents``, of each linked ``a_id`` and ``b_id`` pair.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. The result is saved
    as a table, and its size is bounded by the vocabularies rather than the corpus.
    """
    partial_counts = map_batches(
        aligned.select(*_PACKED_COLUMNS), _count_partition, "pair BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("n_documents"))
    a_id = F.shiftright("pair", _ID_BITS)
    b_id = F.col("pair") % 2**_ID_BITS
    unpacked = totals.select(a_id.cast("int"), b_id.cast("int"), "n_documents")
    counts = _save_alignment(unpacked.toDF("a_id", "b_id", "n_documents"))
    max_counts = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = (F.col("n_documents") == F.col("highest")).alias("is_best")
    return _save_alignment(
        join_on_keys(counts, max_counts, ["a_id"]).select(*counts.columns, is_best)
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Replace each aligned row's packed columns with link scores based on ``count_pairs``.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the sum
    of pair counts over all links. Pairs missing from ``counts`` count as 0. Pairs that account for
    more than ``1 / max_broadcast_pairs`` of the total count are broadcast, so there are at most that
    many. Only links of rarer pairs are shuffled, which avoids hot keys in the join.
    ``max_broadcast_pairs`` does not affect the result.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    pairs = counts.select(
        pair_key.alias("pair"), F.col("is_best").cast("long"), "n_documents"
    )
    total = pairs.agg(F.sum("n_documents")).first()[0] or 0
    is_common = F.col("n_documents") > total // max_broadcast_pairs
    common_pairs = pairs.filter(is_common).toArrow().sort_by("pair")
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_pairs.columns]
    )

    return_type = """STRUCT<n_best: BIGINT, count_sum: BIGINT,
        rare: ARRAY<STRUCT<pair: BIGINT, links: BIGINT>>>"""
    common_scores = map_columns(
        partial(_score_common_pairs, shared=broadcast_pairs),
        _PACKED_COLUMNS,
        return_type,
        _READ_BATCH_BYTES,
    )
    with_scores = aligned.select(
        F.struct("*").alias("row"), common_scores.alias("found")
    )
    projected = with_scores.withColumn("row", F.col("row").dropFields(*_PACKED_COLUMNS))
    scored = _save_alignment(
        projected.withColumn("serial", F.monotonically_increasing_id())
    )

    rare_links = join_on_keys(
        scored.select("serial", F.inline("found.rare")), pairs, ["pair"]
    )
    rare_scores = rare_links.groupBy("serial").agg(
        F.sum(F.col("links") * F.col("is_best")).alias("n_best"),
        F.sum(F.col("links") * F.col("n_documents")).alias("count_sum"),
    )
    sum_exprs = (
        f"found.{name} + nvl({name}, 0) AS {name}" for name in ("n_best", "count_sum")
    )
    return scored.join(rare_scores, "serial", "left").selectExpr("row.*", *sum_exprs)


def _save_alignment(df: DataFrame) -> DataFrame:
    with session_settings(df.sparkSession, _COMPRESSION_CONF | SMALL_BATCH_CONF):
        return save_table(df, "alignment")


class _AlignmentTokenizer:
    """A tokenizer wrapper that also maps token ids to their bytes."""

    def __init__(self, path: str) -> None:
        self._encoder = shared_encoder(path, plain_specials=True)
        self._spellings = pa.array(
            self._encoder.vocabulary.spellings, pa.large_binary()
        )
        self.sizes = pc.binary_length(self._spellings).to_numpy()
        if len(self.sizes) > 2**_ID_BITS:
            raise ValueError(f"{path} has more than {2**_ID_BITS} ids")
        adds_prefix_space = self.spell(self._encoder.encode([b"a"])).to_pylist() == [
            b" a"
        ]
        self._lead = b"" if adds_prefix_space else b" "

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return self._encoder.encode([text and self._lead + text for text in texts])

    def spell(self, encoded: list[np.ndarray]) -> pa.Array:
        ids, offsets = _flatten_tokens(encoded)
        data, byte_offsets = unpack_numbers(self._spellings.take(ids), np.uint8)
        return to_binary_array(data, byte_offsets[offsets])


_get_tokenizer = cache(_AlignmentTokenizer)


def _flatten_tokens(encoded: list[np.ndarray]) -> _TokenBatch:
    return _TokenBatch(np.concatenate(encoded), np.cumsum([0, *map(len, encoded)]))


def _align_batches(
    batches: Iterator[pa.RecordBatch], paths: tuple[str, str]
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _ENCODE_BATCH_BYTES):
            doc_ids, texts = batch[row_slice].columns
            yield doc_ids, *_align(texts.to_pylist(), *map(_get_tokenizer, paths))


def _align(
    texts: list[bytes],
    tokenizer_a: _AlignmentTokenizer,
    tokenizer_b: _AlignmentTokenizer,
) -> Columns:
    """Align texts as one concatenated sequence, since every text ends on a group boundary."""
    encodings = tokenizer_a.encode(texts), tokenizer_b.encode(texts)
    expected = pa.array([b" " + text for text in texts], pa.large_binary())
    matches = (
        pc.equal(tokenizer.spell(encoded), expected)
        for tokenizer, encoded in zip((tokenizer_a, tokenizer_b), encodings)
    )
    round_trip_ok = pc.and_(*matches).to_pylist()
    a, b = (
        _flatten_tokens(
            [ids if ok else ids[:0] for ids, ok in zip(encoded, round_trip_ok)]
        )
        for encoded in encodings
    )

    path = merge_ends(
        np.cumsum(tokenizer_a.sizes.take(a.ids)),
        np.cumsum(tokenizer_b.sizes.take(b.ids)),
    )
    group_offsets = np.searchsorted(path.group_ends()[0], a.bounds, side="right")
    link_offsets = np.append(0, np.flatnonzero(path.steps == BOTH_END) + 1)[
        group_offsets
    ]
    packed_ids = (
        to_binary_array(ids, offsets * ID_TYPE.itemsize) for ids, offsets in (a, b)
    )
    counts = map(np.diff, (a.bounds, b.bounds, group_offsets, link_offsets))
    return *counts, *packed_ids, to_binary_array(path.steps, link_offsets)


def _explode_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_slices(batch["a_ids"], _READ_BATCH_BYTES):
            doc_ids, a_ids, b_ids, paths = batch[row_slice].columns
            a, b = (
                _TokenBatch(*unpack_numbers(ids, ID_TYPE)) for ids in (a_ids, b_ids)
            )
            steps, link_offsets = unpack_numbers(paths, np.uint8)
            a_indices, b_indices = Path(steps).links()
            row_indices = np.repeat(np.arange(len(paths)), np.diff(link_offsets))
            group_indices = np.append(0, np.cumsum(steps == BOTH_END))
            yield (
                doc_ids.take(row_indices),
                group_indices[:-1] - group_indices[link_offsets][row_indices],
                *(a_indices - a.bounds[row_indices], a.ids[a_indices]),
                *(b_indices - b.bounds[row_indices], b.ids[b_indices]),
            )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id below ``2**bits`` in decimal, followed by each separator."""
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(2**bits)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_binary())


def _format_groups(a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array) -> pa.Array:
    a, b = (_TokenBatch(*unpack_numbers(ids, ID_TYPE)) for ids in (a_ids, b_ids))
    a_ends, b_ends = Path(unpack_numbers(paths, np.uint8)[0]).group_ends()
    a_sizes = np.diff(a_ends, prepend=0)
    b_sizes = np.diff(b_ends, prepend=0)
    b_starts = b_ends - b_sizes
    codes = np.empty(len(a.ids) + len(b.ids), ID_TYPE)
    codes[np.arange(len(a.ids)) + np.repeat(b_starts, a_sizes)] = a.ids
    codes[np.arange(len(b.ids)) + np.repeat(a_ends, b_sizes)] = b.ids
    id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length())
    codes *= len(_SEPARATORS)
    codes[a_ends + b_starts - 1] += _SEPARATORS.index("|")
    codes[a_ends + b_ends - 1] += _SEPARATORS.index(";")
    data, byte_offsets = unpack_numbers(id_strings.take(codes), np.uint8)
    return pc.binary_slice(
        to_binary_array(data, byte_offsets[a.bounds + b.bounds]), 0, -1
    )


def _distinct_pairs_per_row(
    a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the sorted id pairs, deduplicated per row, with their row indices and link counts."""
    a, b = (unpack_numbers(ids, ID_TYPE)[0].astype(np.int64) for ids in (a_ids, b_ids))
    steps, link_offsets = unpack_numbers(paths, np.uint8)
    a_indices, b_indices = Path(steps).links()
    row_indices = np.repeat(np.arange(len(paths)), np.diff(link_offsets))
    packed_keys, link_counts = np.unique(
        (a[a_indices] << _ID_BITS | b[b_indices]) << _ROW_BITS | row_indices,
        return_counts=True,
    )
    return packed_keys >> _ROW_BITS, packed_keys & (2**_ROW_BITS - 1), link_counts


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts() -> Columns:
        pairs, counts = map(np.concatenate, zip(*buffer))
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        return unique_pairs, _sum_by_index(inverse, counts, len(unique_pairs))

    buffer, buffer_size = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["a_ids"], _READ_BATCH_BYTES):
            buffer.append(
                np.unique(
                    _distinct_pairs_per_row(*batch[row_slice].columns)[0],
                    return_counts=True,
                )
            )
            buffer_size += len(buffer[-1][0])
            if buffer_size >= _PAIR_BATCH_SIZE:
                yield merge_counts()
                buffer, buffer_size = [], 0
    if buffer:
        yield merge_counts()


def _score_common_pairs(
    a_ids: pa.Array, b_ids: pa.Array, paths: pa.Array, shared: Broadcast
) -> pa.Array:
    common_pairs, *metrics = shared.value
    pairs, row_indices, link_counts = _distinct_pairs_per_row(a_ids, b_ids, paths)
    lookup_indices = np.searchsorted(common_pairs, pairs)
    is_common = (
        common_pairs.take(lookup_indices, mode="clip") == pairs
        if len(common_pairs)
        else np.zeros(len(pairs), bool)
    )
    lookup_indices, common_rows, common_link_counts = (
        lookup_indices[is_common],
        row_indices[is_common],
        link_counts[is_common],
    )
    sums = (
        _sum_by_index(
            common_rows, metric[lookup_indices] * common_link_counts, len(paths)
        )
        for metric in metrics
    )

    rare_indices = np.flatnonzero(~is_common)
    rare_indices = rare_indices[np.argsort(row_indices[rare_indices])]
    rare_entries = pa.StructArray.from_arrays(
        [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
    )
    rare_by_row = pa.ListArray.from_arrays(
        np.searchsorted(row_indices[rare_indices], np.arange(len(paths) + 1)),
        rare_entries,
    )
    return pa.StructArray.from_arrays(
        [*sums, rare_by_row], ["n_best", "count_sum", "rare"]
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums
