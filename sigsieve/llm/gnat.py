"""Exact nearest-neighbour search in a codebook, using a geometric near-neighbour access tree (GNAT; Brin, VLDB 1995).

Each node has a few split points and assigns every other entry to the child of its nearest split point. It stores the
range of distances from each split point to each child. By the triangle inequality, the distance from a query to one
split point then bounds its distance to all entries of every child, and children farther than the best match are pruned.

Entries are compared only by squared distance, which is an exact integer. Square roots are used only for the bounds and
are rounded outward. A child is pruned only if it is strictly farther, so no entry that could tie is ever skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Outward rounding factors, with a margin far larger than the relative error of a double-precision square root.
_DOWN, _UP = 1 - 1e-12, 1 + 1e-12


class _Node(NamedTuple):
    """A tree node. `low[i, j]` and `high[i, j]` bound the distance from split point `i` to `j` and its subtree."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: dict[int, _Node]


class NearestResult(NamedTuple):
    """Per-query arrays: the index of the nearest entry, its squared distance, and the number of distances computed."""

    index: np.ndarray
    squared: np.ndarray
    n_measured: np.ndarray


def _squared_distances(points: np.ndarray, point: np.ndarray | int) -> np.ndarray:
    diffs = points - point
    return np.einsum("ij,ij->i", diffs, diffs)


class Gnat:
    """An index over the rows of `entries`, a non-empty integer matrix whose squared distances must fit in 64 bits."""

    def __init__(self, entries: np.ndarray, degree: int = 12):
        self._entries, self._degree = entries, degree
        # The dot product of a row with (query components, squared query norm, 1) is the squared distance to that entry.
        self._terms = np.column_stack(
            [
                -2 * entries,
                np.ones(len(entries), np.int64),
                _squared_distances(entries, 0),
            ]
        )
        # Deduplicate entries, since only the first occurrence can ever be returned.
        first_index = {
            entry.tobytes(): index
            for index, entry in reversed(list(enumerate(entries)))
        }
        self._root = self._node(np.array(sorted(first_index.values())))

    def _node(self, members: np.ndarray) -> _Node:
        """Build the subtree for `members`, choosing split points by farthest-first traversal."""
        points, splits = self._entries[members], [0]
        sq_distances = [_squared_distances(points, points[0])]
        while len(splits) < min(self._degree, len(members)):
            splits.append(np.min(sq_distances, axis=0).argmax())
            sq_distances.append(_squared_distances(points, points[splits[-1]]))
        # Sort ascending so that ties between equidistant split points resolve to the lowest index.
        splits, sq_distances = (
            np.sort(splits),
            np.array(sq_distances)[np.argsort(splits)],
        )
        assignments = np.argmin(sq_distances, axis=0)
        distances = np.sqrt(sq_distances)
        regions = [distances[:, assignments == split] for split in range(len(splits))]
        low = np.column_stack([region.min(axis=1) for region in regions]) * _DOWN
        high = np.column_stack([region.max(axis=1) for region in regions]) * _UP
        assignments[splits] = -1
        children = {
            split: self._node(members[assignments == split])
            for split in np.unique(assignments[assignments >= 0]).tolist()
        }
        return _Node(members[splits], low, high, children)

    def nearest(self, queries: np.ndarray) -> NearestResult:
        """Find the nearest entry for each row of `queries`, breaking ties by lowest index."""
        result = NearestResult(
            *(
                np.full(len(queries), initial)
                for initial in (-1, np.iinfo(np.int64).max, 0)
            )
        )
        terms = np.column_stack(
            [queries, _squared_distances(queries, 0), np.ones(len(queries), np.int64)]
        )
        # Doubles multiply much faster and are exact for integers this small. Larger values use int64, where
        # intermediate results may wrap around.
        fits_doubles = max(terms.max(initial=0), self._terms.max()) < 2**50
        self._visit(
            self._root,
            terms.astype(np.float64) if fits_doubles else terms,
            np.arange(len(queries)),
            result,
        )
        return result

    def _visit(
        self, node: _Node, queries: np.ndarray, rows: np.ndarray, result: NearestResult
    ) -> None:
        """Search a subtree for the given query rows as one batch, updating `result` in place."""
        sq_distances = (
            self._terms[node.splits].astype(queries.dtype)
            @ queries.take(rows, axis=0).T
        )
        closest = sq_distances.argmin(axis=0)
        min_sq = sq_distances.min(axis=0)
        best_sq = result.squared[rows]
        is_better = (min_sq < best_sq) | (
            (min_sq == best_sq) & (node.splits[closest] < result.index[rows])
        )
        result.index[rows[is_better]], result.squared[rows[is_better]] = (
            node.splits[closest[is_better]],
            min_sq[is_better],
        )
        result.n_measured[rows] += len(sq_distances)
        if not node.children:
            return

        distances = np.sqrt(sq_distances)
        rounded_down = distances * _DOWN
        rounded_up = distances * _UP
        lower_bounds = {}
        for split in node.children:
            low = node.low[:, split, None]
            high = node.high[:, split, None]
            lower_bounds[split] = np.maximum(
                (low - rounded_up).max(axis=0), (rounded_down - high).max(axis=0)
            )
        # Visit the child of each query's nearest split point first, since it is the most likely to prune the others.
        for is_closest in (True, False):
            for split, child in node.children.items():
                in_range = lower_bounds[split] <= np.sqrt(result.squared[rows]) * _UP
                if len(
                    child_rows := rows[((closest == split) == is_closest) & in_range]
                ):
                    self._visit(child, queries, child_rows, result)
