"""Split texts into overlapping fragments, such that identical windows always fall in fragments with the same anchor.

A window is a fixed-length byte string. Its anchor is the minimum hash of its shorter substrings (a minimizer; Roberts
et al., 2004), so it depends only on the window's bytes, and neighbouring windows usually share it. A fragment is a run
of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from sigsieve.llm.arrays import key_change_mask, runs, splitmix64, spans

# Only repetitive text keeps one anchor for longer. Such runs are split so that no fragment is too large for a task.
MAX_FRAGMENT_WINDOWS = 4096
# Number of windows whose anchors are computed at once, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Fragments(NamedTuple):
    """Per-fragment arrays: source `row`, `start` offset, window count, anchor, and whether the anchor `recurs` in it."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Fragments:
    """Split the texts that start at `offsets` in `data` into fragments. Each window belongs to exactly one fragment."""
    run_starts, anchor_positions, anchors = _find_anchor_runs(
        data, window_bytes, anchor_bytes
    )
    stops = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, offsets, stops]))
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_idx = np.flatnonzero(boundaries[:-1] < stops[row])
    row = row[valid_idx]
    run = np.searchsorted(run_starts, boundaries[valid_idx], "right") - 1

    head, n_runs = runs(row, anchors[run])
    tail = head + n_runs - 1
    begin, end = boundaries[valid_idx[head]], boundaries[valid_idx[tail] + 1]
    n_parts = -((begin - end) // MAX_FRAGMENT_WINDOWS)
    head, tail, end = (np.repeat(values, n_parts) for values in (head, tail, end))
    begin = np.repeat(begin, n_parts) + MAX_FRAGMENT_WINDOWS * spans(0, n_parts)
    return Fragments(
        row=row[head],
        start=begin - offsets[row[head]],
        n_windows=np.minimum(end - begin, MAX_FRAGMENT_WINDOWS),
        anchor=anchors[run[head]],
        recurs=anchor_positions[run[head]] != anchor_positions[run[tail]],
    )


def _find_anchor_runs(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the first window, anchor position and anchor hash of each run of windows sharing an anchor position."""
    anchor_runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window_bytes - 1].astype(
            np.uint64
        )
        hashes = splitmix64(_sliding_reduce(_combine_hashes, chunk, anchor_bytes))
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            np.minimum, packed, window_bytes - anchor_bytes + 1
        )
        starts = np.flatnonzero(key_change_mask(minimizers))
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        anchor_runs.append(
            np.array(
                [
                    chunk_start + starts,
                    chunk_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    return np.concatenate(anchor_runs, axis=1)


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling the covered span; the last two spans may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
