"""Distributed rank aggregation of class probabilities.

A tally is a partial aggregate of the (event, class) pairs of one class within a value range. Tallies are shuffled as
packed binary blobs and merged into progressively wider ranges, which amortises Spark's per-row overhead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from sigsieve.functions.probabilities import argmax_label
from sigsieve.runtime import settle_worker, ship_library

_COUNT_COLUMNS = ("n_positive", "n_negative", "n_predicted")
# `value` is the range's integer sort key, and `wins` counts the concordant positive/negative pairs within the range.
_TALLY_DTYPE = np.dtype(
    [("value", "<i8"), *((name, "<i8") for name in _COUNT_COLUMNS), ("wins", "<f8")]
)
_PACKED_SCHEMA = "class_no int, bucket int, pack binary"
_UNPACKED_SCHEMA = "class_no int, value bigint, n_positive bigint, n_negative bigint, n_predicted bigint, wins double"

# Number of low-order sort key bits dropped at each merge stage. Regardless of skew, a narrow range holds at most
# 2^24 distinct values, a wide range 2^20 narrow ranges, and a class 2^20 wide ranges.
_NARROW, _WIDE = 24, 44
# Number of shuffle buckets per class. A prime modulus also distributes keys with trailing zero bits evenly.
_N_BUCKETS = 251
# Approximate number of tallies that a task processes per batch.
TALLIES_AT_ONCE = 2**18


def range_tallies(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `probs` into tallies of disjoint value ranges, grouped by `keys` and `class_no`.

    An (event, class) pair is positive if the class is the event's `label`, and predicted if the class is the most
    probable one. Ties contribute 0.5 to `wins`.
    """
    ship_library(scored_df.sparkSession)
    key_fields = [
        StructField(field.name, field.dataType)
        for field in scored_df.select(*keys).schema
    ]
    packed_schema, unpacked_schema = (
        StructType([*key_fields, *StructType.fromDDL(ddl)])
        for ddl in (_PACKED_SCHEMA, _UNPACKED_SCHEMA)
    )
    partition_cols = ["bucket", *keys, "class_no"]
    events_df = scored_df.select(
        *keys, "label", argmax_label(col("probs")).alias("predicted"), "probs"
    )
    tallies_df = events_df.mapInArrow(_tally_events, packed_schema)
    for bits, next_bits, schema in (
        (_NARROW, _WIDE, packed_schema),
        (_WIDE, None, unpacked_schema),
    ):
        shuffled_df = tallies_df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols
        )
        tallies_df = shuffled_df.mapInArrow(
            partial(_merge_packs, bits=bits, next_bits=next_bits), schema
        )
    return tallies_df


def _tally_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate events into packed tallies, one per distinct value, so ties are combined before the shuffle."""
    settle_worker()
    for batch in _coalesce_batches(batches):
        *_, label, predicted, probs = batch.columns
        keys = batch.select(range(batch.num_columns - 3))
        lengths = probs.value_lengths().fill_null(0).to_numpy()
        row_indices = np.arange(len(batch)).repeat(lengths)
        class_no = np.arange(len(row_indices)) - (lengths.cumsum() - lengths).repeat(
            lengths
        )
        tallies = np.zeros(len(row_indices), _TALLY_DTYPE)
        tallies["value"] = _to_sort_keys(probs.flatten())
        tallies["n_positive"] = (
            label.fill_null(-1).to_numpy().repeat(lengths) == class_no
        )
        tallies["n_negative"] = (
            label.is_valid().to_numpy(zero_copy_only=False).repeat(lengths)
            - tallies["n_positive"]
        )
        tallies["n_predicted"] = (
            predicted.fill_null(-1).to_numpy().repeat(lengths) == class_no
        )
        group_ids = _factorize_keys(keys).repeat(lengths) * lengths.max() + class_no
        tallies, source_indices = _merge_tallies(tallies, group_ids, 0)
        first_indices, pack_columns = _pack_tallies(
            tallies, group_ids[source_indices], _NARROW
        )
        key_indices = source_indices[first_indices]
        yield _build_keyed_batch(
            keys,
            row_indices[key_indices],
            {"class_no": class_no[key_indices].astype(np.int32)} | pack_columns,
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_buffered_probs = [], 0
    for batch in batches:
        if n_probs := len(batch["probs"].flatten()):
            buffered = [*buffered, batch]
            n_buffered_probs = n_buffered_probs + n_probs
        if n_buffered_probs >= TALLIES_AT_ONCE:
            yield pa.concat_batches(buffered)
            buffered, n_buffered_probs = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _merge_packs(
    batches: Iterable[pa.RecordBatch], bits: int, next_bits: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge packed tallies into one tally per range of width `2**bits`.

    The output is repacked for ranges of width `2**next_bits`, or has one row per tally if `next_bits` is None.
    """
    settle_worker()
    for batch in _rebatch_by_bucket(batches):
        keys = batch.drop_columns(["bucket", "pack"])
        pack_sizes = pc.binary_length(batch["pack"]).to_numpy()
        row_indices = np.arange(len(batch)).repeat(pack_sizes // _TALLY_DTYPE.itemsize)
        group_ids = _factorize_keys(keys)[row_indices]
        tallies, source_indices = _merge_tallies(
            np.frombuffer(b"".join(batch["pack"].to_pylist()), _TALLY_DTYPE),
            group_ids,
            bits,
        )
        if next_bits is None:
            yield _build_keyed_batch(
                keys,
                row_indices[source_indices],
                {name: tallies[name] for name in _TALLY_DTYPE.names},
            )
        else:
            first_indices, pack_columns = _pack_tallies(
                tallies, group_ids[source_indices], next_bits
            )
            yield _build_keyed_batch(
                keys, row_indices[source_indices[first_indices]], pack_columns
            )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted packs so that no (bucket, keys, class) group is split across batches."""
    buffered = []
    byte_limit = TALLIES_AT_ONCE * _TALLY_DTYPE.itemsize
    previous_key = []
    for batch in filter(len, batches):
        bucket_keys = batch.drop_columns("pack")
        starts = (
            np.flatnonzero(
                np.diff(
                    _factorize_keys(pa.concat_batches([*previous_key, bucket_keys]))
                )
            )
            + 1
            - len(previous_key)
        )
        byte_offsets = np.concatenate(
            [[0], pc.binary_length(batch["pack"]).to_numpy().cumsum()]
        )
        row_offset, previous_key = 0, [bucket_keys[-1:]]
        while (idx := byte_offsets[starts].searchsorted(byte_limit)) < len(starts):
            yield pa.concat_batches([*buffered, batch[row_offset : starts[idx]]])
            buffered = []
            row_offset = starts[idx]
            byte_limit = (
                byte_offsets[starts[idx]] + TALLIES_AT_ONCE * _TALLY_DTYPE.itemsize
            )
        buffered.append(batch[row_offset:])
        byte_limit -= byte_offsets[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _to_sort_keys(values: pa.Array) -> np.ndarray:
    """Encode `values` as integers that follow Spark's sort order: nulls first, NaN last, and -0.0 equal to 0.0."""
    doubles = values.to_numpy(zero_copy_only=False).astype(np.float64)
    magnitudes = np.abs(np.where(np.isnan(doubles), np.nan, doubles)).view(np.int64)
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    return np.where(
        is_null, np.iinfo(np.int64).min, np.where(doubles < 0, -magnitudes, magnitudes)
    )


def _factorize_keys(keys: pa.RecordBatch) -> np.ndarray:
    """Return a dense integer code for each row, with equal rows sharing a code."""
    codes = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        combined_codes = (
            codes * len(keys)
            + column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        codes = (
            pa.array(combined_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def _merge_tallies(
    tallies: np.ndarray, group_ids: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge tallies by group and range of width `2**bits`.

    Returns the merged tallies and, for each, the index of one input tally that contributed to it.
    """
    source_indices = np.argsort(tallies["value"])
    source_indices = source_indices[_stable_argsort(group_ids[source_indices])]
    tallies = tallies.take(source_indices)
    for shift in sorted({0, bits}):
        starts = _run_starts(group_ids[source_indices], tallies["value"] >> shift)
        if len(starts) == len(tallies):
            continue
        unmerged = tallies
        tallies = tallies.take(starts)
        source_indices = source_indices[starts]
        for name in _COUNT_COLUMNS:
            tallies[name] = np.add.reduceat(unmerged[name], starts)
        if shift:
            negatives_below = unmerged["n_negative"].cumsum() - unmerged["n_negative"]
            negatives_below -= negatives_below[starts].repeat(
                np.diff(starts, append=len(unmerged))
            )
            tallies["wins"] = np.add.reduceat(
                unmerged["wins"]
                + unmerged["n_positive"] * negatives_below.astype(float),
                starts,
            )
        else:
            is_tie = np.diff(starts, append=len(unmerged)) > 1
            tallies["wins"][is_tie] = (
                0.5 * tallies["n_positive"][is_tie] * tallies["n_negative"][is_tie]
            )
    return tallies, source_indices


def _pack_tallies(
    tallies: np.ndarray, group_ids: np.ndarray, bits: int
) -> tuple[np.ndarray, dict]:
    """Serialise tallies into one binary pack per group and bucket, bucketing by ranges of width `2**bits`.

    Returns the index of each pack's first tally, and the `bucket` and `pack` columns.
    """
    buckets = (tallies["value"] >> bits) % _N_BUCKETS
    pack_ids = group_ids * _N_BUCKETS + buckets
    order = _stable_argsort(pack_ids)
    starts = _run_starts(pack_ids[order])
    offsets = np.append(starts, len(order)) * _TALLY_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(tallies.take(order).view(np.uint8)),
    ]
    packs = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return order[starts], {
        "bucket": buckets[order[starts]].astype(np.int32),
        "pack": packs,
    }


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stable argsort on the smallest dtype that fits, since NumPy sorts integers of up to 16 bits in linear time."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(
            True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
    )


def _build_keyed_batch(
    keys: pa.RecordBatch, row_indices: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: keys[name].take(row_indices) for name in keys.column_names} | columns
    )
