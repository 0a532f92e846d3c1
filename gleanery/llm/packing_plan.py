"""Plan sequence packing from a histogram of piece lengths.

Pieces of equal length are interchangeable, so the plan is a list of patterns, each with a usage
count. Each step assigns as many pieces as possible at once. Plan size and planning time depend on
the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_MAX_FILLERS = 3


class Pattern(NamedTuple):
    """A layout shared by ``uses`` sequences: (length, count) ``parts`` and the unused capacity."""

    parts: tuple[tuple[int, int], ...]
    uses: int
    room: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> Pattern:
        """Return a copy for ``num_sequences`` sequences, with ``repeats`` more pieces in each."""
        return Pattern(
            (*self.parts, (length, repeats)),
            num_sequences,
            self.room - length * repeats,
        )


class SumIndex:
    """A subset-sum index over singles, pairs and triples of the available lengths.

    Sums cannot exceed the capacity, so the table is indexed directly by sum. It counts combinations
    of lengths that are still available, so a lookup goes straight to the complement of each choice
    and backtracks only when it needs more pieces of a length than remain.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILLERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.available[length] = count
            for size in range(_MAX_FILLERS):
                self._ways[size + 1, length:] += self._ways[size, :-length]

    def complete(
        self, selected: tuple[int, ...], gap: int, size: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` with ``size`` available lengths that sum to ``gap``, or return None.

        Maximizes the shortest added length, which saves short pieces for later gaps.
        """
        if not self._ways[size, gap]:
            return None
        if size == 0:
            return selected
        lengths = np.arange(gap // size, 0, -1)
        is_candidate = (self.available[lengths] > 0) & (
            self._ways[size - 1, gap - lengths] > 0
        )
        for length in lengths[is_candidate].tolist():
            if self.available[length] > selected.count(length):
                if solution := self.complete(
                    (*selected, length), gap - length, size - 1
                ):
                    return solution
        return None

    def consume(self, length: int, count: int) -> None:
        """Decrement a length's available count, removing its sums from the index at zero."""
        self.available[length] -= count
        if not self.available[length]:
            for size in reversed(range(_MAX_FILLERS)):
                self._ways[size + 1, length:] -= self._ways[size, :-length]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fill sequences exactly where up to three more pieces complete one, then best-fit the rest.

    Lengths are processed in descending order, since the longest has the fewest completions.
    """
    if any(not 0 < length <= capacity or count < 1 for length, count in counts.items()):
        raise ValueError(f"lengths must be 1 to {capacity}, and their counts positive")
    index = SumIndex(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    for length in sorted(counts, reverse=True):
        while remaining := int(index.available[length]):
            gap = capacity - length
            completions = (
                index.complete((length,), gap, size) for size in range(_MAX_FILLERS + 1)
            )
            parts = Counter(next(filter(None, completions), ()))
            if not parts:
                residual_counts[length] = remaining
                index.consume(length, remaining)
                break
            num_sequences = min(
                int(index.available[part]) // repeats for part, repeats in parts.items()
            )
            exact_patterns.append(Pattern(tuple(parts.items()), num_sequences, 0))
            for part, repeats in parts.items():
                index.consume(part, num_sequences * repeats)
    return exact_patterns + best_fit(residual_counts, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits."""
    by_free_space = attrgetter("room")
    patterns = [Pattern((), sum(counts.values()), capacity)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_pattern = patterns.pop(
                bisect_left(patterns, length, key=by_free_space)
            )
            repeats = min(remaining, best_pattern.room // length)
            num_sequences = min(best_pattern.uses, remaining // repeats)
            insort(
                patterns,
                best_pattern.extended(length, repeats, num_sequences),
                key=by_free_space,
            )
            if num_sequences < best_pattern.uses:
                insort(
                    patterns,
                    best_pattern._replace(uses=best_pattern.uses - num_sequences),
                    key=by_free_space,
                )
            remaining -= num_sequences * repeats
    return [pattern for pattern in patterns if pattern.parts]
