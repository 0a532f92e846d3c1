"""Align two tokenizations of the same bytes using merge path (Odeh et al., 2012).

Merging the token end offsets of A and B traces a path through a grid: each step advances past the
token that ends first, and each visited cell is a pair of overlapping tokens. A binary search along
a diagonal finds the position after any number of steps. The path can therefore be partitioned into
independent, equal-sized pieces, which advance in lockstep using vectorized array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Step codes for which token of a link (an overlapping pair) ends first. A tie also ends the group.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3


class Path(NamedTuple):
    """An alignment encoded as one byte per link, in order. Concatenated paths form a valid path."""

    steps: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's token index in A and in B."""
        advance_a, advance_b = self._passes()
        return np.cumsum(advance_a) - advance_a, np.cumsum(advance_b) - advance_b

    def group_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's exclusive end token index in A and in B."""
        is_group_end = self.steps == BOTH_END
        advance_a, advance_b = self._passes()
        return (
            np.flatnonzero(is_group_end.compress(advance_a)) + 1,
            np.flatnonzero(is_group_end.compress(advance_b)) + 1,
        )

    def _passes(self) -> tuple[np.ndarray, np.ndarray]:
        return self.steps != B_ENDS, self.steps != A_ENDS


def merge_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_piece: int = 64
) -> Path:
    """Align two strictly increasing arrays of positive offsets that share the same final offset.

    ``steps_per_piece`` controls how the work is partitioned and does not affect the result.
    """
    if not len(a_ends):
        return Path(np.empty(0, np.uint8))
    num_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, num_steps, steps_per_piece)
    a_idx = search_diagonals(a_ends, b_ends, diagonals)
    return _stitch_pieces(
        _walk_pieces(a_ends, b_ends, a_idx, diagonals - a_idx, steps_per_piece),
        num_steps,
    )


def search_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count A's offsets among the first d merged. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := low < high).any():
        mid = (low + high) // 2
        b_end = b_ends.take(diagonals - mid - 1, mode="clip")
        a_is_first = a_ends.take(mid, mode="clip") <= b_end
        low = np.where(active & a_is_first, mid + 1, low)
        high = np.where(a_is_first, high, mid)
    return low


def _walk_pieces(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_idx: np.ndarray,
    b_idx: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Return a row of step codes per piece, with 0 where tokens are adjacent but do not overlap."""
    sentinel = a_ends[-1] + 1
    a_bounds = np.concatenate([[0], a_ends, [sentinel]])
    b_ends = np.append(b_ends, sentinel)
    steps = np.empty((num_steps, len(a_idx)), np.uint8)
    # A tie takes two steps. If a piece starts on the second, the previous piece emits the link.
    after_tie = a_bounds[a_idx] == b_ends[b_idx]
    for row in steps:
        a_end = a_bounds[1:].take(a_idx, mode="clip")
        b_end = b_ends.take(b_idx, mode="clip")
        advance_a = a_end <= b_end
        advance_b = (b_end <= a_end) & ~after_tie
        row[:] = advance_a * np.uint8(A_ENDS) | advance_b * np.uint8(B_ENDS)
        a_idx = a_idx + advance_a
        b_idx = b_idx + ~advance_a
        after_tie = advance_a & advance_b
    return steps.T


def _stitch_pieces(pieces: np.ndarray, num_steps: int) -> Path:
    """Concatenate the pieces' links in order. A group may span multiple pieces."""
    steps = pieces.ravel()[:num_steps]
    return Path(steps.compress(steps > 0))
