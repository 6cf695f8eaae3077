"""Executor-side NumPy and Arrow helpers shared by several operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = hashes * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default
) -> np.ndarray:
    """Look up each query's value by binary search on sorted ``keys``, or ``default`` if missing."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary column to a list of bytes."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into a list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split values like :func:`to_lists`, but as binary to avoid per-element overhead in Spark."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column created by :func:`to_blobs` into flat values and lengths."""
    values = np.frombuffer(b"".join(as_bytes(blobs)), dtype)
    return values, pc.binary_length(blobs).to_numpy() // values.itemsize
