"""Boosted regression trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import ClassVar

import numpy as np

from sigsieve.models.arrays import iter_chunk_slices, pick

LEAF = -1

# A split routes an event to `yes` if its input at index `feature` is below `threshold`, to `missing` if that input is
# not finite, and otherwise to `no`. Children are indices into the tree's node array, with the root at index 0.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("yes", "i4"),
        ("no", "i4"),
        ("missing", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
        ("cover", "f8"),
    ]
)
_BRANCHES = ("no", "yes", "missing")
# Up to these depths, evaluating every split on all events is faster than looking up the split for each event.
_TOP_LEVELS, _TOP_LEVELS_OF_BYTES = 4, 6
# Below this many events, the call overhead of evaluating every split outweighs the savings.
_MIN_TOP_EVENTS = 4096

# Maps input values to a boolean mask that marks the missing ones.
MissingMaskFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Tree:
    round_no: int
    class_no: int
    nodes: np.ndarray

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits on any path from the root to a leaf."""
        depth = 0
        frontier = np.arange(1)
        is_split = self.nodes["feature"] != LEAF
        while len(splits := frontier[is_split[frontier]]):
            children = np.concatenate(
                [self.nodes[branch][splits] for branch in _BRANCHES]
            )
            depth = depth + 1
            frontier = np.flatnonzero(np.bincount(children))
        return depth

    def leaves(
        self, columns: np.ndarray, is_missing: MissingMaskFn | None = None
    ) -> np.ndarray:
        """Return the node index of each event's leaf. `columns` has one row per input feature.

        The tree is traversed level by level, so the cost scales with depth rather than the number of splits. The lookup
        tables have four slots per node, so adding the branch index to an event's slot is enough to look up the next.
        """
        n_events = columns.shape[1]
        is_split = self.nodes["feature"] != LEAF
        children = [
            self.nodes[branch].astype(np.intp) for branch in (*_BRANCHES, "missing")
        ]
        transitions = (
            4 * np.where(is_split, children, np.arange(len(self.nodes))).T.ravel()
        )
        row_offsets = np.where(
            is_split, self.nodes["feature"].astype(np.intp) * n_events, 0
        ).repeat(4)
        thresholds = self.nodes["threshold"].astype(columns.dtype).repeat(4)
        flat_inputs = columns.ravel()

        def descend(slot: np.ndarray | np.intp, values: np.ndarray) -> np.ndarray:
            branch = (values < pick(thresholds, slot)).view(np.int8)
            if is_missing:
                branch += 2 * is_missing(values).view(np.int8)
            slot += branch
            return pick(transitions, slot)

        leaves = np.zeros(n_events, np.intp)
        frontier = []
        n_top_levels = 1
        if not is_missing and n_events >= _MIN_TOP_EVENTS:
            n_top_levels = (
                _TOP_LEVELS_OF_BYTES if columns.itemsize == 1 else _TOP_LEVELS
            )
            frontier_idx = self._top(columns, 0, n_top_levels, frontier)
        for chunk in iter_chunk_slices(n_events if self.depth else 0):
            event_idx = np.arange(chunk.start, chunk.stop)
            root_values = columns[self.nodes["feature"][0], chunk]
            slot = (
                pick(4 * np.array(frontier), frontier_idx[chunk])
                if frontier
                else descend(np.intp(0), root_values)
            )
            for _ in range(n_top_levels, self.depth):
                flat_idx = pick(row_offsets, slot)
                flat_idx += event_idx
                slot = descend(slot, pick(flat_inputs, flat_idx))
            leaves[chunk] = slot >> 2
        return leaves

    def _top(
        self, columns: np.ndarray, node_no: int, n_levels: int, frontier: list[int]
    ) -> np.ndarray | np.uint8:
        """Descend `n_levels` from a node, append the nodes there to `frontier`, and return each event's index in it."""
        feature, threshold, yes, no, *_ = self.nodes[node_no].item()
        if not n_levels or feature == LEAF:
            frontier.append(node_no)
            return np.uint8(len(frontier) - 1)
        no_idx, yes_idx = (
            self._top(columns, child, n_levels - 1, frontier) for child in (no, yes)
        )
        frontier_idx = (columns[feature] < columns.dtype.type(threshold)).view(np.uint8)
        frontier_idx *= yes_idx - no_idx
        frontier_idx += no_idx
        return frontier_idx

    def values(
        self, columns: np.ndarray, is_missing: MissingMaskFn | None = None
    ) -> np.ndarray:
        return pick(self.nodes["value"], self.leaves(columns, is_missing))


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble ordered by boosting round. A class's margin is the sum of the leaf values from its trees."""

    trees: tuple[Tree, ...]
    n_outputs: int

    kind: ClassVar[str] = "boosted"
    accepts_missing: ClassVar[bool] = True

    @property
    def n_bytes(self) -> int:
        return sum(tree.nodes.nbytes for tree in self.trees)

    @property
    def rounds(self) -> list[int]:
        return sorted({tree.round_no for tree in self.trees})

    def restricted_to(self, inputs: Sequence[int]) -> Forest:
        """Reindex the trees to the feature subset `inputs`, which must be ascending and include every feature used."""

        def reindex_features(tree: Tree) -> Tree:
            nodes = tree.nodes.copy()
            nodes["feature"] = np.where(
                nodes["feature"] == LEAF,
                LEAF,
                np.searchsorted(inputs, nodes["feature"]),
            )
            return replace(tree, nodes=nodes)

        return replace(self, trees=tuple(map(reindex_features, self.trees)))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        *_, margins = self.after_each_round(inputs)
        return margins

    def after_each_round(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each boosting round, one row per event. The array is updated in place."""
        columns = np.ascontiguousarray(inputs.T)
        is_missing = (
            None if np.isfinite(columns).all() else lambda values: ~np.isfinite(values)
        )
        margins = np.zeros((self.n_outputs, len(inputs)))
        for _, trees in groupby(self.trees, key=lambda tree: tree.round_no):
            for tree in trees:
                margins[tree.class_no] += tree.values(columns, is_missing)
            yield margins.T
