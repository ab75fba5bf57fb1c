"""Compute longest previous factors (LPF) for a bounded group of byte strings using a suffix array.

Among the suffixes that start earlier in the text, the one sharing the longest prefix with a given suffix is the nearest
on its left or right in the suffix array (Crochemore and Ilie, 2008). Two comparisons per position therefore suffice.
"""

from __future__ import annotations

import numpy as np

from sigsieve.llm.arrays import runs


class SuffixArray:
    """Suffix array of `symbols`, built by prefix doubling. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.order = np.arange(len(symbols))
        tied = np.arange(len(symbols))
        # Two suffixes have the same rank at level k if their first 2 ** k symbols match.
        self._ranks = [symbols.astype(np.int32)]
        while len(tied):
            rank = self._ranks[-1].copy()
            suffixes = self.order[tied]
            prefix_length = 1 << len(self._ranks) - 1
            keys = rank[suffixes].astype(np.int64) << 32 | rank.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            starts, lengths = runs(keys[sort_order])
            self.order[tied] = suffixes = suffixes[sort_order]
            rank[suffixes] = np.repeat(tied[starts], lengths)
            self._ranks.append(rank)
            tied = tied[np.repeat(lengths > 1, lengths)]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return each element's previous smaller value, or -1 if there is none. Values must be distinct and non-negative."""
    # Sparse table: level k holds the minimum of the 2 ** k values ending at each index.
    sparse_table = [np.append(np.int32(-1), values.astype(np.int32))]
    while (width := 1 << len(sparse_table) - 1) < len(values):
        minima = sparse_table[-1]
        sparse_table.append(
            np.append(minima[:width], np.minimum(minima[width:], minima[:-width]))
        )
    indices = np.arange(len(values))
    for level, minima in reversed(list(enumerate(sparse_table))):
        indices -= (minima[indices] > values) * (1 << level)
    return sparse_table[0][indices]


def longest_previous_factors(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending `positions`, return its longest match length at an earlier one and that one's index.

    `data` holds concatenated strings starting at `offsets`, and matches never cross a string boundary. A position with
    no match gets length 0 and index -1.
    """
    ends = offsets[1:]
    suffix_array = SuffixArray(
        np.insert(data.astype(np.int32), ends, 256 + np.arange(len(ends)))
    )
    suffix_starts = positions + np.searchsorted(ends, positions, "right")
    position_index = np.full(len(suffix_array.order), -1)
    position_index[suffix_starts] = np.arange(len(suffix_starts))
    sorted_indices = position_index[suffix_array.order]
    sorted_indices = sorted_indices[sorted_indices >= 0]

    lengths = np.zeros(len(suffix_starts), np.int64)
    sources = np.full(len(suffix_starts), -1)
    for scan_order in (sorted_indices, sorted_indices[::-1]):
        nearest = previous_smaller(scan_order)
        later = scan_order[nearest >= 0]
        earlier = nearest[nearest >= 0]
        lcp = suffix_array.common_prefix(suffix_starts[later], suffix_starts[earlier])
        is_longer = lcp > lengths[later]
        lengths[later[is_longer]], sources[later[is_longer]] = (
            lcp[is_longer],
            earlier[is_longer],
        )
    return lengths, sources
