"""Moving between Arrow columns and the flat NumPy arrays that tasks compute on.

Rows of varying length are one flat array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled in one step. The temporary arrays of a step take about thirty times as much.
CHUNK_BYTES = 2 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each row of a flat array, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list for each row of a flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of rows that have these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def indices_within_rows(offsets: np.ndarray) -> np.ndarray:
    """For every value, how many of its row come before it."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return sums


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    is_border = np.ones(len(ordered) + 1, bool)
    is_border[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_border)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows that hold at most ``max_bytes``, or else one longer text."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop
