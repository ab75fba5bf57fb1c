"""Conversions between Arrow list columns and NumPy matrices, and array helpers shared by the models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows per chunk for a sequence of array operations, small enough to stay in the CPU cache.
CACHE_CHUNK_ROWS = 16_384


def iter_chunk_slices(
    n_rows: int, chunk_size: int = CACHE_CHUNK_ROWS
) -> Iterator[slice]:
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather `values` at `indices` using NumPy's fastest indexing mode. Indices are assumed to be in bounds."""
    return values.take(indices, mode="wrap")


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Stack the non-null lists, all of length `width`, as the rows of a matrix. Null elements become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(rows: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    """Build a list array with `rows` where `is_valid` is true and nulls elsewhere. Extra axes become nested lists."""
    n_elements = len(rows) * rows.shape[1]
    flat = rows.reshape(n_elements, *rows.shape[2:])
    elements = (
        to_list_array(flat, np.ones(n_elements, bool))
        if flat.ndim > 1
        else pa.array(flat)
    )
    offsets = np.concatenate([[0], np.cumsum(is_valid)]) * rows.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), elements, mask=pa.array(~is_valid)
    )


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Convert each event's class margins to log probabilities. A single margin is the first of two classes' log-odds."""
    if margins.shape[1] == 1:
        margins = np.stack([margins[:, 0], np.zeros_like(margins[:, 0])]).T
    shifted = margins - margins.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(margins: np.ndarray) -> np.ndarray:
    if margins.shape[1] == 1:
        return np.exp(log_softmax(margins))
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def margin_errors(
    margins: np.ndarray, labels: np.ndarray, event_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the total weighted cross-entropy loss with respect to the margins."""
    gradient = softmax(margins)
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient[:, : margins.shape[1]] * event_weights[:, None].astype(
        gradient.dtype
    )


def n_margins(n_classes: int) -> int:
    """Return the number of outputs for a newly trained model. Binary classification needs only one."""
    return 1 if n_classes == 2 else n_classes
