"""Ragged array helpers: variable-length lists stored as a flat NumPy values array and an offsets array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``, in that order."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - new_offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return values[positions], new_offsets


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as a binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    array = _combine_chunks(column.cast(pa.large_binary()))
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an array column, which must not contain nulls."""
    array = _combine_chunks(column)
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().to_numpy()
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
