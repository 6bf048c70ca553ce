"""Helpers for ragged arrays: many short lists stored as a flat NumPy array plus their lengths."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
