"""Build shingle sets and partition the shingle universe into segments for each band of set sizes."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sigsieve.config import require
from sigsieve.llm.arrays import (
    key_change_mask,
    lengths_to_offsets,
    runs,
    splitmix64,
    spans,
    split_words,
)

SKETCH_LONGS = 8

_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text in a batch, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def sketches(self) -> np.ndarray:
        """Return a bitmap per set, in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
        """
        n_sets = len(self.sizes)
        n_bits = 64 * SKETCH_LONGS
        bit_indices = np.repeat(np.arange(n_sets) * n_bits, self.sizes) + (
            self.hashes % np.uint64(n_bits)
        ).astype(np.int64)
        parity = np.bincount(bit_indices, minlength=n_sets * n_bits) % 2 == 1
        return np.packbits(parity).view(np.int64).reshape(n_sets, SKETCH_LONGS)


class Signatures(NamedTuple):
    """Subset hashes, each with its set's row index, its band and its segment."""

    row: np.ndarray
    band: np.ndarray
    segment: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are similar if their sets of `shingle_words`-word shingles have Jaccard similarity >= `percent`%.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle yields a single
    shingle of all its words. A null text, or one with no words, has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        require(
            self.shingle_words >= 1 and 1 <= self.percent <= 100,
            "shingles need a word, and percent is 1 to 100",
        )

    def max_distance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles by which a set of this size can differ from a similar set."""
        return size * (100 - self.percent) // self.percent

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size per band. Bands are wide enough that similar sets fall in the same or adjacent bands."""
        upper_bounds = [16]
        while upper_bounds[-1] < 2**40:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(1.5, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)

    @cached_property
    def band_segments(self) -> np.ndarray:
        """The number of segments per band, chosen to exceed the band's maximum distance with some headroom."""
        return self.max_distance(self.band_tops) * 9 // 8 + 3

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[i:] for i in range(min(self.shingle_words, len(words)))),
                strict=False,
            )
        )

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        words, word_offsets = split_words(texts, _NORMALISATION_TABLE)
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that one with too few words still yields a single shingle.
        n_words = np.diff(word_offsets)
        width = self.shingle_words
        starts = word_offsets + width * np.arange(len(word_offsets))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[spans(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for i in range(width):
            rolling_hashes *= _WORD_HASH_MULTIPLIER
            rolling_hashes += padded[i : i + len(rolling_hashes)]
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = splitmix64(rolling_hashes[spans(starts[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)

        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = key_change_mask(hashes)
        is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
        return ShingleSets(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, sets: ShingleSets, one_deleted: bool = False) -> Signatures:
        """Compute the signature of each set's subset in each segment or, if `one_deleted`, of its one-deletion variants.

        Two sets are compared in the band of the larger one, so each set is indexed in its own band and in the band of
        its largest possible match. Sets so small that they can only match an identical set are skipped.
        """
        sizes = sets.sizes
        max_distances = self.max_distance(sizes)
        own_band = np.searchsorted(self.band_tops, sizes)
        upper_band = np.searchsorted(self.band_tops, sizes + max_distances)
        own_band_rows = np.flatnonzero(max_distances > 0)
        upper_band_rows = np.flatnonzero(upper_band > own_band)
        rows = np.concatenate([own_band_rows, upper_band_rows])
        bands = np.concatenate([own_band[own_band_rows], upper_band[upper_band_rows]])
        n_segments = self.band_segments[bands]

        hashes = sets.hashes[spans(sets.offsets[rows], sizes[rows])]
        subset_idx = (hashes >> np.uint64(34)).view(np.int64) * np.repeat(
            n_segments, sizes[rows]
        ) >> 30
        subset_idx += np.repeat(lengths_to_offsets(n_segments)[:-1], sizes[rows])
        row = np.repeat(rows, n_segments)
        band = np.repeat(bands, n_segments)
        segment = spans(0, n_segments)
        # A signature is a sum of hashes, so deleting a shingle only requires subtracting its hash.
        value = splitmix64(band << 40 | segment)
        subset_starts, _ = runs(subset_idx)
        value[subset_idx[subset_starts]] += np.add.reduceat(hashes, subset_starts)
        if one_deleted:
            return Signatures(
                row[subset_idx],
                band[subset_idx],
                segment[subset_idx],
                value[subset_idx] - hashes,
            )
        return Signatures(row, band, segment, value)
