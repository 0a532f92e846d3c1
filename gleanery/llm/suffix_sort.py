"""Task-local blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Ranks are precomputed only for a sample of suffixes: those whose position modulo the period is in
the cover. For any two positions, some shift smaller than the period maps both to sampled positions.
Two suffixes that match for a full period can therefore be compared with one rank lookup each,
regardless of their common prefix length, and each bucket of suffixes can be sorted independently.
"""

from __future__ import annotations

import numpy as np

PERIOD = 64

# A minimum-size set of residues whose pairwise differences cover every residue modulo the period.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLE_MASK = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_IS_SAMPLED_AT_SHIFT = np.array(
    [np.roll(_SAMPLE_MASK, -remainder) for remainder in range(PERIOD)]
)
_COMMON_SHIFT = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT[None, :]).argmax(
    axis=2
)

_COMPARISON_BATCH_SIZE = 4096


class CoveredText:
    """A text with precomputed suffix ranks for its difference cover sample."""

    def __init__(self, text: bytes) -> None:
        self._size = len(text)
        self._padded = text + bytes(PERIOD)
        sample = np.flatnonzero(np.resize(_SAMPLE_MASK, self._size))
        self._ranks = np.zeros(self._size + PERIOD, np.int32)
        self._ranks[sample] = self._rank_sample(sample)
        self._ranks[self._size :] = _sentinel_ranks(PERIOD)

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Return the suffix array of the bucket of suffixes that begin at ``starts``."""
        prefixes = self._prefixes(PERIOD)[starts]
        prefix_order = np.argsort(prefixes, kind="stable")
        order = starts[prefix_order]
        is_group_start = _group_start_mask(prefixes[prefix_order])
        indices = np.arange(len(order))
        # Break ties with a quicksort on sample ranks, partitioning all tied groups in each pass.
        while (is_tied := ~(is_group_start & np.roll(is_group_start, -1))).any():
            indices = indices[is_tied]
            is_group_start = is_group_start[is_tied]
            suffixes = order[indices]
            group_ids = np.cumsum(is_group_start) - 1
            bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            pivots = suffixes[(bounds[:-1] + bounds[1:]) // 2][group_ids]
            keys = 3 * group_ids + self._compare_tied(suffixes, pivots)
            key_order = np.argsort(keys, kind="stable")
            order[indices], is_group_start = suffixes[key_order], _group_start_mask(
                keys[key_order]
            )
        return order

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the suffixes that share their ``length``-byte prefix with another in the bucket."""
        order = self.sort(starts)
        prefixes = self._prefixes(length)
        matches_next = np.zeros(len(order), bool)
        for offset in range(0, len(order), _COMPARISON_BATCH_SIZE):
            batch = prefixes[order[offset : offset + _COMPARISON_BATCH_SIZE + 1]]
            matches_next[offset : offset + len(batch) - 1] = batch[:-1] == batch[1:]
        return order[matches_next | np.roll(matches_next, 1)]

    def _prefixes(self, length: int) -> np.ndarray:
        """Return a zero-copy string view of the first ``length`` bytes of each suffix."""
        count = len(self._padded) - length + 1
        return np.ndarray(count, f"S{length}", self._padded, strides=(1,))

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank by the first ``PERIOD`` bytes, then use prefix doubling until ranks are unique."""
        distinct, ranks = np.unique(self._prefixes(PERIOD)[sample], return_inverse=True)
        step = len(DIFFERENCE_COVER)
        while len(distinct) < len(sample):
            next_ranks = np.append(
                ranks[step:], _sentinel_ranks(min(step, len(sample)))
            )
            distinct, ranks = np.unique(
                ranks * 2 * len(sample) + next_ranks, return_inverse=True
            )
            step *= 2
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._ranks[left + shift] - self._ranks[right + shift])


def _sentinel_ranks(count: int) -> np.ndarray:
    """Return ranks for positions past the end of the text, so that shorter suffixes sort first."""
    return -1 - np.arange(count)


def _group_start_mask(keys: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return is_group_start
