"""Multi-probe p-stable LSH: assign vectors to buckets and generate the probe buckets for queries.

Inner product search is reduced to Euclidean search by the standard transform: vectors are scaled into the unit ball and
augmented with a coordinate that gives them unit norm, while queries are padded with 0. This works best for similar
norms, so each norm band has its own hash tables (Yan, Li, Dai, Chen and Cheng, 2018). A table's bucket is
`floor((a . x + b) / width)` for several Gaussian `a` (Datar, Immorlica, Indyk and Mirrokni, 2004). A query also probes
the buckets across its nearest boundaries, most likely first (Lv, Josephson, Wang, Charikar and Li, 2007).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from sigsieve.config import require

_UNRELATED_DISTANCE = math.sqrt(2)
_MIN_DISTANCE = 0.01
# Allow for floating-point rounding error in cosines of 1.
_MAX_COSINE = 1 + 1e-9
_Z_GRID = np.linspace(-8, 8, 2049)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _Z_GRID])


@dataclass(frozen=True)
class LshSettings:
    """Settings for `tables` hash tables with `functions` hash functions each.

    `width` is the bucket width as a multiple of the typical distance to the k-th nearest neighbour.

    A query starts with its home buckets. It then probes until a vector as close as its current k-th neighbour would be
    found with probability `recall`, re-evaluating its candidates after `near_probes` probes per table. If `max_probes`
    is not enough, it falls back to scanning the whole band.
    """

    tables: int = 5
    functions: int = 10
    width: float = 3.0
    recall: float = 0.93
    near_probes: int = 64
    max_probes: int = 512
    seed: int = 0

    def __post_init__(self):
        require(
            self.tables >= 1 and 1 <= self.functions <= 12,
            "hashing needs a table, of 1 to 12 functions",
        )
        require(
            0 < self.recall <= 1 and self.width > 0,
            "recall is above 0 and at most 1, and width is positive",
        )
        require(
            1 <= self.near_probes <= self.max_probes,
            "near_probes is at least 1 and at most max_probes",
        )


@cache
def probe_order(functions: int, n_probes: int) -> np.ndarray:
    """Return one row per probe marking the bucket boundaries it crosses, in descending order of expected success.

    Boundaries are indexed from nearest to farthest from the query, so indices `i` and `2 * functions - 1 - i` belong to
    the same hash function. Expected success decreases with the sum of the boundaries' expected squared distances.
    """
    rank = np.arange(1, functions + 1)
    near = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    far = 1 - rank / (functions + 1) + near
    perturbations = np.array(
        list(itertools.product(range(3), repeat=functions)), np.int8
    )
    crossings = np.hstack([perturbations == 1, perturbations[:, ::-1] == 2])
    return crossings[
        np.argsort(crossings @ np.concatenate([near, far[::-1]]), kind="stable")[
            :n_probes
        ]
    ].astype(float)


class ProbeStage(Enum):
    """Search stages. Only the first has no score threshold to prune candidates, so it probes one cell per table."""

    HOME = auto()
    NEAR = auto()
    FAR = auto()
    REST = auto()


class BucketAssignments(NamedTuple):
    """Buckets assigned to `rows` of a matrix. A cell groups the buckets of a table that share a hash prefix."""

    rows: np.ndarray
    tables: np.ndarray
    cells: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class NormBand:
    """Hash tables shared by vectors of dimension `length` whose norms are slightly below `radius`.

    Tables are numbered from `first_table`. The LSH tables are followed by a fallback table whose single bucket holds
    the whole band.
    """

    hashing: LshSettings
    first_table: int
    length: int
    radius: float
    width: float
    cell_functions: int
    is_promising: bool

    @classmethod
    def fitted(
        cls,
        hashing: LshSettings,
        band_index: int,
        length: int,
        radius: float,
        n_cells: float,
        kth_scores: list,
    ) -> NormBand:
        """Fit tables of about `n_cells` cells, given a sample of k-th neighbour scores for unit-norm queries.

        If the band's norms are too small for most of those queries, it is not promising and skips the first stage.
        """
        cosines = np.array(
            [score / radius for score in kth_scores if score / radius <= _MAX_COSINE]
        )
        typical_distance = (
            np.quantile(_cosines_to_distances(cosines), 0.75)
            if len(cosines)
            else _UNRELATED_DISTANCE / 2
        )
        width = hashing.width * max(typical_distance, _MIN_DISTANCE)
        required_functions = math.log(n_cells) / -math.log(
            _collision_probability(width / _UNRELATED_DISTANCE)
        )
        cell_functions = min(max(round(required_functions), 0), hashing.functions)
        is_promising = 2 * len(cosines) > len(kth_scores)
        return cls(
            hashing,
            band_index * (hashing.tables + 1),
            length,
            radius,
            width,
            cell_functions,
            is_promising,
        )

    def homes(self, vectors: np.ndarray) -> BucketAssignments:
        """Return each vector's home bucket in every table."""
        scaled = vectors / self.radius
        multipliers = self._factors()
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(1), 0))]
        )
        keys = (np.floor(self._projected(augmented)) * multipliers[:, None]).sum(
            -1, keepdims=True
        )
        return self._places(
            keys, np.ones((len(vectors), 1), bool), np.ones(len(vectors), bool)
        )

    def probes(
        self, queries: np.ndarray, thresholds: np.ndarray, wave: ProbeStage
    ) -> BucketAssignments:
        """Return the buckets to probe in stage `wave`. `thresholds` holds each query's current k-th neighbour score.

        A query gets no probes if the band's norms are too small to reach its threshold. A threshold of minus infinity
        means the query has too few neighbours, and no number of probes satisfies it.
        """
        directions, norms = normalise_vectors(queries)
        projected = self._projected(np.pad(directions, ((0, 0), (0, 1))))
        home = np.floor(projected)
        crossings = probe_order(self.hashing.functions, self.hashing.max_probes)
        boundary_distances = np.concatenate(
            [projected - home, home + 1 - projected], -1
        )
        cosines = thresholds / norms / self.radius
        required_probes = self._probes_needed(
            np.sort(boundary_distances), crossings, _cosines_to_distances(cosines)
        )
        required_probes[cosines > _MAX_COSINE] = 0
        required_probes[~np.isfinite(thresholds)] = len(crossings) + 1

        home_end = int(self.is_promising)
        near_end = min(self.hashing.near_probes, len(crossings))
        far_end = len(crossings)
        start, end = {
            ProbeStage.HOME: (0, home_end),
            ProbeStage.NEAR: (home_end, near_end),
            ProbeStage.FAR: (near_end, far_end),
        }.get(wave, (0, 0))
        probe_counts = np.minimum(required_probes, end)
        multipliers = self._factors()[:, None]
        probe_indices = np.arange(start, probe_counts.max())
        key_deltas = np.take_along_axis(
            np.concatenate([-multipliers, multipliers], -1),
            boundary_distances.argsort()[None],
            -1,
        )
        keys = (home * multipliers).sum(-1, keepdims=True) + key_deltas @ crossings[
            probe_indices
        ].T
        return self._places(
            keys,
            probe_indices < probe_counts[:, None],
            (required_probes > far_end) & (wave is ProbeStage.REST),
        )

    def _projected(self, augmented: np.ndarray) -> np.ndarray:
        """Return projections in units of the bucket width, indexed by vector, table and hash function."""
        directions, shifts, _ = _sample_hash_functions(self.hashing, self.length)
        # Unlike a matrix product, einsum gives a vector the same result regardless of which batch it is in.
        return np.einsum("ij,tfj->itf", augmented, directions) / self.width + shifts

    def _factors(self) -> np.ndarray:
        """Return the multipliers that combine hash values into cell keys and bucket keys."""
        multipliers = _sample_hash_functions(self.hashing, self.length)[-1]
        return np.array(
            [
                multipliers * (np.arange(self.hashing.functions) < self.cell_functions),
                multipliers,
            ]
        )

    def _places(
        self, keys: np.ndarray, probe_mask: np.ndarray, fallback_mask: np.ndarray
    ) -> BucketAssignments:
        """Build assignments from cell and bucket `keys` (by row, table and probe) and `probe_mask` (by row and probe)."""
        selected = np.broadcast_to(probe_mask[:, None], keys.shape[1:])
        fallback_rows = np.flatnonzero(fallback_mask)
        rows, tables, _ = np.nonzero(selected)
        tables = self.first_table + np.append(
            tables, np.full(len(fallback_rows), self.hashing.tables)
        )
        cells, buckets = np.pad(
            keys[:, selected].astype(np.int64), ((0, 0), (0, len(fallback_rows)))
        )
        return BucketAssignments(np.append(rows, fallback_rows), tables, cells, buckets)

    def _probes_needed(
        self,
        boundary_distances: np.ndarray,
        crossings: np.ndarray,
        distances: np.ndarray,
    ) -> np.ndarray:
        """Return the probes per table to reach the target recall at each query's distance, or the maximum + 1 if unreachable."""
        scale = self.width / np.maximum(distances, 1e-9)[:, None, None]
        functions = self.hashing.functions
        p_cross, p_cross_next = np.interp(
            [-boundary_distances * scale, -(boundary_distances + 1) * scale],
            _Z_GRID,
            _NORMAL_CDF,
        )
        log_p_collision = np.log(1 - p_cross - p_cross[..., ::-1])
        log_odds = np.log(np.maximum(p_cross - p_cross_next, 1e-300)) - log_p_collision
        table_recall = np.exp(
            log_p_collision[..., :functions].sum(-1, keepdims=True)
            + log_odds @ crossings.T
        ).cumsum(-1)
        return 1 + np.count_nonzero(
            1 - np.maximum(1 - table_recall, 0).prod(1) <= self.hashing.recall, axis=1
        )


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms, avoiding overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / norms, (norms * max_abs).ravel()


@lru_cache(8)
def _sample_hash_functions(
    hashing: LshSettings, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(hashing.seed)
    shape = (hashing.tables, hashing.functions)
    return (
        rng.normal(size=(*shape, length + 1)),
        rng.random(shape),
        rng.integers(1, 2**36, shape) * 1.0,
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two vectors collide under one hash function of width `ratio` times their distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(2 - 2 * cosines.clip(-1, 1))
