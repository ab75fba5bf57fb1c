"""Executor-side steps of nearest-neighbour search: assign vectors and queries to cells and score candidate pairs."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from sigsieve.llm.arrays import lengths_to_offsets, runs, spans
from sigsieve.llm.stable_hashing import NormBand, BucketAssignments, ProbeStage

# Norm bands keyed by the `length` and `level` of their vectors.
Bands = Mapping[tuple[int, int], NormBand]
Batches = Iterable[pa.RecordBatch]

_VECTOR_BATCH_SIZE = 2_048
_QUERY_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 1 << 20


def sample_scores(
    batches: Batches, sample: Mapping[int, np.ndarray], k: int
) -> Batches:
    """Yield the top `k` scores per batch for each `sample` query. Queries are grouped and numbered by vector length."""
    for (length,), rows in _iter_groups(batches, _VECTOR_BATCH_SIZE, "length"):
        if length in sample:
            top_k = np.sort(sample[length] @ _to_embedding_matrix(rows).T)[:, -k:]
            indices = np.arange(len(top_k)).repeat(top_k.shape[1])
            yield pa.record_batch(
                {
                    "length": np.full(top_k.size, length),
                    "query_no": indices,
                    "score": top_k.ravel(),
                }
            )


def address_vectors(batches: Batches, bands: Bands, tables: Collection[int]) -> Batches:
    """Yield one row per vector and hash table in `tables`, with the vector's `cell` and `bucket`."""
    for band_key, rows in _iter_groups(batches, _VECTOR_BATCH_SIZE, "length", "level"):
        assignments = bands[band_key].homes(_to_embedding_matrix(rows))
        mask = np.isin(assignments.tables, tables)
        yield pa.record_batch(
            _build_cell_columns(rows, assignments, mask)
            | {"bucket": assignments.buckets[mask]}
        )


def count_cells(batches: Batches, bands: Bands) -> Batches:
    """Count the vectors assigned to each cell, per batch."""
    for band_key, rows in _iter_groups(batches, _VECTOR_BATCH_SIZE, "length", "level"):
        assignments = bands[band_key].homes(_to_embedding_matrix(rows))
        cells = pa.table(
            {"table": assignments.tables, "cell": assignments.cells}
        ).group_by(["table", "cell"], use_threads=False)
        yield from cells.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n_rows"}
        ).to_batches()


def address_queries(batches: Batches, bands: Bands, wave: ProbeStage) -> Batches:
    """Yield one row per query and cell, with the `buckets` to probe and the minimum score (`floor`)."""
    for (length,), rows in _iter_groups(batches, _QUERY_BATCH_SIZE, "length"):
        queries = _to_embedding_matrix(rows)
        min_scores = rows["floor"].to_numpy()
        for band in (band for band in bands.values() if band.length == length):
            probes = band.probes(queries, min_scores, wave)
            order = np.lexsort((probes.cells, probes.tables, probes.rows))
            starts, counts = runs(
                probes.rows[order], probes.tables[order], probes.cells[order]
            )
            buckets = pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), probes.buckets[order]
            )
            for offset in range(0, len(starts), _VECTOR_BATCH_SIZE):
                indices = order[starts[offset : offset + _VECTOR_BATCH_SIZE]]
                probe_cols = {
                    "buckets": buckets.slice(offset, len(indices)),
                    "floor": min_scores[probes.rows[indices]],
                }
                yield pa.record_batch(
                    _build_cell_columns(rows, probes, indices) | probe_cols
                )


def score_cells(batches: Batches, k: int, n_scored: Accumulator | None) -> Batches:
    """Yield each query's top `k` per cell. A cell's vectors must come first and are buffered; queries are streamed."""
    chunks = _iter_groups(
        batches, _VECTOR_BATCH_SIZE, "table", "cell", "salt", "is_query"
    )
    current_key, cell = None, None
    for (*cell_key, is_query), group in groupby(chunks, key=lambda chunk: chunk[0]):
        if not is_query:
            current_key = cell_key
            cell = _Cell(pa.Table.from_batches(rows for _, rows in group), k, n_scored)
        elif cell_key == current_key:
            for _, queries in group:
                for offset in range(0, len(queries), cell.queries_at_once):
                    yield cell.search(queries.slice(offset, cell.queries_at_once))


class _Cell:
    """In-memory index of one cell's vectors, which must be sorted by bucket."""

    def __init__(self, members: pa.Table, k: int, n_scored: Accumulator | None):
        self._ids = members["vec_id"].to_numpy()
        self._vectors = _to_embedding_matrix(members)
        self._k = k
        self._n_scored = n_scored
        self._buckets, sizes = np.unique(
            members["bucket"].to_numpy(), return_counts=True
        )
        self._starts = lengths_to_offsets(sizes)
        self.queries_at_once = max(_SCORE_BATCH_SIZE // int(sizes.max() + k), 1)

    def search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        k = self._k
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_embedding_matrix(queries)
        # Each query's running top-k scores, with the lowest in the first column.
        top_k = queries["floor"].to_numpy()[:, None].repeat(k, 1)
        candidates = [(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))]
        for members, query_rows in self._meetings(queries["buckets"]):
            # Unlike a matrix product, einsum gives a pair the same score in every hash table where it collides.
            scores = np.einsum(
                "ij,kj->ik", query_matrix[query_rows], self._vectors[members]
            )
            scores[query_ids[query_rows, None] == self._ids[members]] = np.nan
            top_k[query_rows] = np.partition(
                np.hstack([top_k[query_rows], np.fmax(scores, -np.inf)]), -k
            )[:, -k:]
            rows, columns = np.nonzero(scores >= top_k[query_rows, :1])
            candidates.append(
                (query_rows[rows], self._ids[members][columns], scores[rows, columns])
            )
            if self._n_scored:
                self._n_scored.add(scores.size)

        rows, ids, scores = map(np.concatenate, zip(*candidates))
        eligible = np.flatnonzero(scores >= top_k[rows, 0])
        ranked = eligible[
            np.lexsort((ids[eligible], -scores[eligible], rows[eligible]))
        ]
        selected = ranked[spans(0, runs(rows[ranked])[1]) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[rows[selected]],
                "vec_id": ids[selected],
                "score": scores[selected],
            }
        )

    def _meetings(self, probes: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """For each non-empty probed bucket, yield the slice of its vectors and the row indices of its queries."""
        keys = probes.flatten().to_numpy()
        query_rows = np.arange(len(probes)).repeat(probes.value_lengths().to_numpy())
        bucket_idx = self._buckets.searchsorted(keys)
        hits = np.flatnonzero(self._buckets.take(bucket_idx, mode="clip") == keys)
        bucket_idx, query_rows = np.divmod(
            np.unique(bucket_idx[hits] * len(probes) + query_rows[hits]), len(probes)
        )
        for start, count in zip(*runs(bucket_idx)):
            yield slice(
                *self._starts[bucket_idx[start] : bucket_idx[start] + 2]
            ), query_rows[start : start + count]


def _iter_groups(
    batches: Batches, max_rows: int, *key_columns: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key values, rows) for each run of consecutive rows with equal keys, in chunks of at most `max_rows`."""
    for batch in batches:
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in key_columns]
        for start, count in zip(*runs(*keys)):
            values, run = tuple(key[start].item() for key in keys), batch.slice(
                start, count
            )
            yield from (
                (values, run.slice(offset, max_rows))
                for offset in range(0, count, max_rows)
            )


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _build_cell_columns(
    rows: pa.RecordBatch, assignments: BucketAssignments, selection: np.ndarray
) -> dict:
    vector_cols = {
        name: rows[name].take(assignments.rows[selection])
        for name in ("vec_id", "embedding")
    }
    return {
        "table": assignments.tables[selection],
        "cell": assignments.cells[selection],
    } | vector_cols
