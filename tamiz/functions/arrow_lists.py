"""Conversions between Arrow list columns and the flat arrays used for computation in tasks."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def count_per_list(mask: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Count the true values of the flat `mask` within each consecutive list."""
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(mask.to_numpy(zero_copy_only=False))]
    )
    return np.diff(cumulative_counts[np.cumsum(lengths)], prepend=0)


def take_lists(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and the lengths of the lists at `indices`."""
    selected_lengths = lengths[indices]
    if len(lengths) and (lengths == len(values) / len(lengths)).all():
        return (
            values.reshape(len(lengths), lengths[0])[indices].ravel(),
            selected_lengths,
        )
    shifts = np.repeat(
        np.cumsum(lengths)[indices] - np.cumsum(selected_lengths), selected_lengths
    )
    return values[shifts + np.arange(len(shifts))], selected_lengths


def split_lists(
    values: np.ndarray, lengths: np.ndarray, max_size: int
) -> list[tuple[slice, np.ndarray, np.ndarray]]:
    """Split flat lists evenly into one or more (slice, values, lengths) chunks of at most `max_size` lists."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).tolist()
    bounds = np.linspace(
        0, len(lengths), max(1, math.ceil(len(lengths) / max_size)) + 1, dtype=int
    ).tolist()
    return [
        (slice(start, end), values[offsets[start] : offsets[end]], lengths[start:end])
        for start, end in pairwise(bounds)
    ]
