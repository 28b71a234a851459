"""Executor-side helpers to convert ragged arrays between Arrow and NumPy values with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, which must not contain nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def filter_list_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array, keeping only the values where ``mask`` is true."""
    return to_list_array(values[mask], lengths_to_offsets(mask)[offsets])


def iter_slices(strings: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized string gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    start = 0
    while start < len(strings):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield strings[start:end]
        start = end
