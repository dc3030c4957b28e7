"""Conversions between Arrow columns and the flat NumPy buffers used in tasks."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Token ids are packed into binary values using this dtype. Spark can slice and hash such a value without
# processing each id, and ``numpy.frombuffer(value, TOKEN_ID)`` gives a zero-copy view of it.
TOKEN_ID = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into binary values between consecutive ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_balanced_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split the items delimited by ``offsets`` into balanced ``(start, stop)`` ranges of up to about ``target_size``."""
    num_ranges = max(1, math.ceil((offsets[-1] - offsets[0]) / target_size))
    split_points = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], num_ranges + 1)[1:-1]
    )
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def slice_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Split string or binary arrays into slices of up to about ``target_bytes`` each."""
    for values in batches:
        for start, stop in split_balanced_ranges(
            flatten_bytes(values)[1], target_bytes
        ):
            yield values[start:stop]
