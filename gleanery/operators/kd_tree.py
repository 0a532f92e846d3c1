"""A k-d tree for vectorized batch queries within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 64


class _Leaf(NamedTuple):
    number: int
    sole_group: int | None


class _SplitNode(NamedTuple):
    axis: int
    value: float
    below: _SplitNode | _Leaf
    above: _SplitNode | _Leaf
    sole_group: int | None


class KdTree:
    """A k-d tree over points with group labels, whose numbered leaf cells partition the space."""

    def __init__(self, points: np.ndarray, groups: np.ndarray) -> None:
        self._points, self._groups = points, groups
        self._leaves: list[np.ndarray] = []
        self._root = self._build(np.arange(len(points)))

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf whose cell contains each query point."""
        leaf_ids = np.empty(len(queries), np.int32)
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, _Leaf):
                leaf_ids[rows] = node.number
            elif len(rows):
                is_below = queries[rows, node.axis] < node.value
                stack += [(node.below, rows[is_below]), (node.above, rows[~is_below])]
        return leaf_ids

    def cells_within(
        self, queries: np.ndarray, radii: np.ndarray, groups: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of the queries whose radius intersects its cell.

        The caller may shrink ``radii`` in place during iteration. If ``groups`` is given, a query
        skips subtrees that contain only points from its own group.
        """
        stack = [(self._root, np.arange(len(queries)), np.zeros_like(queries))]
        while stack:
            node, rows, offsets = stack.pop()
            should_visit = _euclidean_norm(offsets) <= radii[rows]
            if groups is not None and node.sole_group is not None:
                should_visit &= groups[rows] != node.sole_group
            if not should_visit.any():
                continue
            rows = rows[should_visit]
            offsets = offsets[should_visit]
            if isinstance(node, _Leaf):
                yield node.number, rows
                continue
            split_offset = queries[rows, node.axis] - node.value
            for child, offset in (
                (node.below, split_offset),
                (node.above, -split_offset),
            ):
                child_offsets = offsets.copy()
                child_offsets[:, node.axis] = np.maximum(
                    child_offsets[:, node.axis], offset
                )
                stack.append((child, rows, child_offsets))

    def nearest(
        self, queries: np.ndarray, groups: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the distances and indices of each query's ``k`` nearest points in other groups.

        Ties are broken by the smaller index. Missing neighbours have infinite distance.
        """
        distances = np.full((len(queries), k), np.inf)
        indices = np.full((len(queries), k), -1)

        def search_leaf(leaf_id: int, rows: np.ndarray) -> None:
            leaf_indices = self._leaves[leaf_id]
            leaf_dists = _euclidean_norm(
                queries[rows, None] - self._points[leaf_indices]
            )
            leaf_dists[groups[rows, None] == self._groups[leaf_indices]] = np.inf
            all_dists = np.hstack([distances[rows], leaf_dists])
            all_indices = np.hstack(
                [indices[rows], np.broadcast_to(leaf_indices, leaf_dists.shape)]
            )
            top_k = np.lexsort((all_indices, all_dists))[:, :k]
            distances[rows] = np.take_along_axis(all_dists, top_k, 1)
            indices[rows] = np.take_along_axis(all_indices, top_k, 1)

        # Search each query's own leaf first, which tightens its radius and prunes most others.
        query_leaves = self.homes(queries)
        for leaf_id, rows in self.cells_within(queries, np.zeros(len(queries))):
            search_leaf(leaf_id, rows[query_leaves[rows] == leaf_id])
        for leaf_id, rows in self.cells_within(queries, distances[:, -1], groups):
            search_leaf(leaf_id, rows[query_leaves[rows] != leaf_id])
        return distances, indices

    def _build(self, indices: np.ndarray) -> _SplitNode | _Leaf:
        points = self._points[indices]
        groups = self._groups[indices]
        sole_group = groups[0] if len(groups) and (groups == groups[0]).all() else None
        if len(indices) <= LEAF_POINTS or not np.ptp(points, axis=0).any():
            self._leaves.append(indices)
            return _Leaf(len(self._leaves) - 1, sole_group)
        axis = int(np.ptp(points, axis=0).argmax())
        values = np.sort(points[:, axis])
        split_value = values[
            max(len(values) // 2, np.searchsorted(values, values[0], "right"))
        ]
        is_below = points[:, axis] < split_value
        children = self._build(indices[is_below]), self._build(indices[~is_below])
        return _SplitNode(axis, split_value, *children, sole_group)


def _euclidean_norm(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(diff * diff for diff in np.moveaxis(differences, -1, 0)))
