"""Compress embeddings to one byte per subvector using product quantisation in exact integer arithmetic.

Vectors are split into equal-length subvectors, and each is replaced by the index of the nearest centroid in its
subspace's codebook, found with a `Gnat` index. Codebooks are trained on all rows with Lloyd's algorithm (k-means). Each
iteration is one scan that shuffles no vectors: tasks compute partial sums per centroid, and only those are aggregated.
All sums are integers, so codebooks and codes don't depend on row order or partitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from sigsieve.config import require
from sigsieve.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    iter_releasing_memory,
    spans,
)
from sigsieve.llm.gnat import Gnat
from sigsieve.models.arrays import to_list_array
from sigsieve.runtime import settle_worker, ship_library

# Number of vector components that a task processes at a time.
_COMPONENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for `n_parts` codebooks of up to `n_entries` centroids. A component x becomes floor(`scale` * x)."""

    n_parts: int = 4
    n_entries: int = 256
    n_rounds: int = 4
    scale: int = 1024

    def __post_init__(self):
        require(
            min(self.n_parts, self.scale) >= 1 and self.n_rounds >= 0,
            "parts and scale must be positive",
        )
        require(1 <= self.n_entries <= 256, "a codebook has 1 to 256 entries")

    def parts(self, vectors: pa.ListArray, subvector_dim: int) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by subspace, vector and component."""
        dim = self.n_parts * subvector_dim
        lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((len(vectors), dim))
        values.ravel()[
            spans(dim * np.arange(len(vectors)), lengths)
        ] = vectors.flatten().to_numpy()
        bound = math.isqrt((2**63 - 2) // max(dim, 1)) // 2 / self.scale
        quantised = np.floor(
            values.clip(1 / self.scale - bound, bound) * self.scale
        ).astype(np.int64)
        return np.ascontiguousarray(
            quantised.reshape(len(vectors), self.n_parts, subvector_dim).swapaxes(0, 1)
        )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks. `entries` holds integer centroids, indexed by subspace, centroid and component."""

    coding: QuantizationConfig
    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of all components as comma-separated decimals, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(centroids) for centroids in self.entries]

    def _assigned(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, their nearest centroid indices and the squared distances for each chunk of vectors."""
        n_parts, _, subvector_dim = self.entries.shape
        chunk_size = _COMPONENTS_PER_CHUNK // max(n_parts * subvector_dim, 1) + 1
        for start in range(0, len(vectors), chunk_size):
            subvectors = self.coding.parts(
                vectors[start : start + chunk_size], subvector_dim
            )
            indices, sq_distances, _ = zip(
                *map(Gnat.nearest, self._trees, subvectors), strict=True
            )
            yield subvectors, np.array(indices), np.array(sq_distances)

    def encode(self, vectors: pa.Array) -> pa.Array:
        assignments = [
            (indices.T, sq_distances.sum(axis=0))
            for _, indices, sq_distances in self._assigned(vectors)
        ]
        indices, errors = map(np.concatenate, zip(*assignments, strict=True))
        codes = to_binary_array(
            indices.astype(np.uint8).ravel(),
            self.coding.n_parts * np.arange(len(vectors) + 1),
        )
        return pa.StructArray.from_arrays(
            [codes.cast(pa.binary()), errors], ["code", "error"]
        )

    def decode(self, codes: pa.Array) -> pa.Array:
        n_parts, _, subvector_dim = self.entries.shape
        subvectors = self.entries[
            np.arange(n_parts), to_flat_bytes(codes)[0].reshape(-1, n_parts)
        ]
        vectors = (
            subvectors.reshape(len(subvectors), n_parts * subvector_dim)
            / self.coding.scale
        )
        return to_list_array(vectors, codes.is_valid().to_numpy(zero_copy_only=False))

    def sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sum of the subvectors assigned to each centroid, with their count as an extra component."""
        settle_worker()
        sums = np.zeros(np.add(self.entries.shape, (0, 0, 1)), np.int64)
        for batch in iter_releasing_memory(batches):
            for subvectors, indices, _ in self._assigned(batch["embedding"]):
                with_counts = np.pad(
                    subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1
                )
                np.add.at(
                    sums, (np.arange(len(subvectors))[:, None], indices), with_counts
                )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def fit_codebooks(
    vectors: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on all rows of `vectors` (vec_id, embedding).

    Centroids are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to its floored mean.

    Vectors that are null or contain a null or non-finite component are skipped. The rest, including empty ones, are
    zero-padded to the maximum length, rounded up to a multiple of `n_parts`. Components are clipped so that squared
    distances fit in 64 bits: at about 185,000 for 64 dimensions at the default scale. Null ids sort last, duplicate ids
    are ordered by vector, and rows are not deduplicated. Other columns are ignored, and empty input produces empty
    codebooks.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = _filter_finite_vectors(
        vectors.select("vec_id", col("embedding").cast("array<double>"))
    )
    subvector_dim = math.ceil(
        (valid_vectors.agg(F.max(size("embedding"))).first()[0] or 0) / config.n_parts
    )
    seed_vectors = valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").take(
        config.n_entries
    )
    seed_vectors = pa.array(
        [row.embedding for row in seed_vectors], pa.list_(pa.float64())
    )
    codebooks = Codebooks(config, config.parts(seed_vectors, subvector_dim))
    for _ in range(config.n_rounds if len(seed_vectors) else 0):
        partial_sums = valid_vectors.select("embedding").mapInArrow(
            codebooks.sums, "cell bigint, total bigint"
        )
        aggregated = (
            partial_sums.groupBy("cell")
            .agg(F.sum(col("total").cast("decimal(28, 0)")).alias("total"))
            .toArrow()
        )
        sums = np.zeros(np.add(codebooks.entries.shape, (0, 0, 1)), object)
        sums.flat[aggregated["cell"].to_numpy()] = [
            int(total) for total in aggregated["total"].to_pylist()
        ]
        totals, counts = sums[..., :-1], sums[..., -1:]
        centroids = np.where(
            counts > 0, totals // np.maximum(counts, 1), codebooks.entries
        )
        codebooks = replace(codebooks, entries=centroids.astype(np.int64))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return rows with a valid `embedding`, adding its `code` (one byte per subvector) and squared `error` in integer units.

    Vectors must not have more dimensions than those the codebooks were trained on. Rows are encoded independently,
    without a shuffle. Existing `code` and `error` columns are overwritten, and all other columns are preserved.
    """
    ship_library(vectors.sparkSession)
    encode_udf = arrow_udf(
        lambda batch: codebooks.encode(batch), "code binary, error bigint"
    )
    encoded_df = _filter_finite_vectors(vectors).withColumn(
        "code", encode_udf(col("embedding").cast("array<double>"))
    )
    return encoded_df.withColumns(
        {"code": col("code.code"), "error": col("code.error")}
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct each row's `embedding` from its `code`. A null code gives a null embedding."""
    ship_library(encoded_df.sparkSession)
    return encoded_df.withColumn(
        "embedding",
        arrow_udf(lambda batch: codebooks.decode(batch), "array<double>")("code"),
    )
