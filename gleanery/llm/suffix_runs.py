"""Suffix bucketing that always assigns suffixes with the same prefix to the same bucket.

A suffix's window is its first ``length`` bytes. Its bucket key is the window's minimizer (Roberts
et al., 2004): the smallest hash among its substrings of ``length - slack`` bytes. Adjacent
suffixes usually share a minimizer. They form a run, which is shuffled as one contiguous span of
text instead of one window per suffix.

Identical windows have their minimizer at the same offset, so they are never in the same run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm.batches import Columns
from gleanery.llm.suffix_sort import CoveredText

RUNS_SCHEMA = "source BINARY, start INT, size INT, echo INT, copies BIGINT, bucket BIGINT, run BINARY"
RANGES_SCHEMA = "source BINARY, start INT, size INT"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 32 * 1024
_RUNS_PER_BATCH = 8192
_RANK_BATCH_SIZE = 256 * 1024
_SORT_BATCH_SIZE = 8 * 1024


class _Run(NamedTuple):
    bucket: int
    digest: bytes
    text: bytes
    size: int
    copies: int


def cut_runs(
    batches: Iterator[pa.RecordBatch], length: int, slack: int
) -> Iterator[Columns]:
    """Split (source, text, copies) rows into ``RUNS_SCHEMA`` rows, identified by run text digest.

    Periodic text produces many consecutive copies of the same short run. Only the first is
    emitted: the repeats are counted in ``copies``, and ``echo`` holds their total suffix count.
    """
    rows = []
    for source, text, copies in _iter_rows(batches):
        for run_text, group in groupby(_iter_runs(text, length, slack), itemgetter(0)):
            _, start, size, bucket = next(group)
            repeats = sum(1 for _ in group)
            digest = hashlib.blake2b(run_text, digest_size=16).digest()
            rows.append(
                (
                    source,
                    start,
                    size,
                    repeats * size,
                    (1 + repeats) * copies,
                    bucket,
                    digest,
                )
            )
            if len(rows) == _RUNS_PER_BATCH:
                yield list(zip(*rows))
                rows = []
    yield list(zip(*rows))


def sort_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Find repeated suffix ranges (``RANGES_SCHEMA``) in distinct runs pre-grouped by bucket."""
    runs = map(_Run._make, _iter_rows(batches))
    buckets = (list(group) for _, group in groupby(runs, attrgetter("bucket")))
    for block in _batch_buckets(buckets, _RANK_BATCH_SIZE):
        yield _sort_block(block, length)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 256).columns)
            )


def _iter_runs(
    text: bytes, length: int, slack: int
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield (text, start offset, suffix count, bucket) for each run, in order."""
    for offset in range(0, len(text) - length + 1, _HASH_BATCH_SIZE):
        chunk = text[offset : offset + _HASH_BATCH_SIZE + length - 1]
        hashes = _substring_hashes(chunk, length - slack, _HASH_BATCH_SIZE + length)
        buckets = _sliding_minimum(hashes, slack + 1)
        minimizer_expires = hashes[: len(buckets) - 1] == buckets[:-1]
        starts = np.flatnonzero(
            np.append(True, minimizer_expires | (buckets[1:] != buckets[:-1]))
        )
        sizes = np.append(starts[1:], len(buckets)) - starts
        for start, size, bucket in zip(
            starts.tolist(), sizes.tolist(), buckets[starts].tolist()
        ):
            yield chunk[start : start + size + length - 1], offset + start, size, bucket


def _substring_hashes(text: bytes, width: int, max_size: int) -> np.ndarray:
    """Return a polynomial hash, modulo 2**64, of every substring of ``width`` bytes."""
    powers, inverse_powers = _powers(max_size)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(np.frombuffer(text, np.uint8) * powers[1 : len(text) + 1], out=sums[1:])
    return ((sums[width:] - sums[:-width]) * inverse_powers[: len(sums) - width]).view(
        np.int64
    )


@cache
def _powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _batch_buckets(
    buckets: Iterable[list[_Run]], num_suffixes: int
) -> Iterator[list[list[_Run]]]:
    """Batch whole buckets until they hold ``num_suffixes`` suffixes, since most are tiny."""
    batch, size = [], 0
    for bucket in buckets:
        batch.append(bucket)
        size += sum(run.size for run in bucket)
        if size >= num_suffixes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _sort_block(buckets: list[list[_Run]], length: int) -> Columns:
    runs = [run for bucket in buckets for run in bucket]
    text = b"".join(run.text for run in runs)
    suffix_index = CoveredText(text)
    sizes = np.array([run.size for run in runs])
    tail_offsets = np.arange(len(runs)) * (length - 1)
    suffixes = np.arange(sizes.sum()) + np.repeat(tail_offsets, sizes)

    occurrences = np.zeros(len(text), np.int64)
    occurrences[suffixes] = np.repeat([run.copies for run in runs], sizes)
    batch_start = 0
    for batch in _batch_buckets(buckets, _SORT_BATCH_SIZE):
        batch_end = batch_start + sum(run.size for bucket in batch for run in bucket)
        occurrences[suffix_index.repeated(suffixes[batch_start:batch_end], length)] += 1
        batch_start = batch_end

    starts, ends = (
        np.flatnonzero(np.diff(occurrences > 1, prepend=False)).reshape(-1, 2).T
    )
    run_offsets = np.cumsum(sizes) - sizes + tail_offsets
    run_indices = np.searchsorted(run_offsets, starts, side="right") - 1
    return (
        [runs[i].digest for i in run_indices],
        starts - run_offsets[run_indices],
        ends - starts,
    )
