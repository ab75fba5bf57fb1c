"""Arrow and NumPy helpers for the work that tasks do on their batches of texts."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the stretches `[start, start + length)`, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs in any key from the one before it."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows with equal keys."""
    starts = np.flatnonzero(key_change_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers under which near values lie far apart (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def plan_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Adjoining ranges of rows, about equal in size, with at most `max_bytes` of text besides their last row's."""
    if not len(texts):
        return []
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts, _ = runs(starts * (starts[-1] // max_bytes + 1) // (starts[-1] + 1))
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(texts)])]


def release_memory() -> None:
    """Hand freed memory back to the system. Python workers outlive their tasks, and would hold their peak for good."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The batches, with the memory that was needed for each released before the next."""
    for batch in batches:
        yield batch
        release_memory()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their `text` so that the memory needed to work on one is bounded."""
    return (
        batch[rows]
        for batch in iter_releasing_memory(batches)
        for rows in plan_text_slices(batch["text"], max_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The batches, with neighbours joined as long as they stay within `max_bytes`."""
    waiting = []
    for batch in batches:
        if waiting and sum(part.nbytes for part in [*waiting, batch]) > max_bytes:
            joined, waiting = pa.concat_batches(waiting), []
            yield joined
        if batch.nbytes > max_bytes:
            yield batch
        else:
            waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def map_slices(compute: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """`compute(texts)`, worked out a bounded slice at a time."""
    results = pa.concat_arrays(
        [compute(texts[rows]) for rows in plan_text_slices(texts)]
    )
    release_memory()
    return results


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in one array, and their offsets in it. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `values` between `offsets`, each as the binary string of its bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, translation: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts as binaries, and each text's offset among them.

    Bytes first go through the 256-byte table `translation`; words are then what lies between spaces.
    """
    data, offsets = to_flat_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    inside = data != ord(" ")
    borders = np.append(key_change_mask(inside), True)
    borders[offsets] = True
    borders = np.flatnonzero(borders)
    is_word = inside[borders[:-1]]
    words = to_binary_array(data, borders).filter(is_word).dictionary_encode()
    return words, np.searchsorted(borders[:-1][is_word], offsets)
