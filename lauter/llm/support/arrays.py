"""Ragged array utilities for use within a task: row i is `values[bounds[i] : bounds[i + 1]]`."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 2**20

# Number of 64-bit values that stay in the CPU cache between consecutive array operations.
_CACHED_VALUES = 2**15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a well-mixed bijection on unsigned 64-bit integers."""
    result = values.ravel() + np.uint64(0x9E3779B97F4A7C15)
    for start in range(0, len(result), _CACHED_VALUES):
        chunk = result[start : start + _CACHED_VALUES]
        chunk ^= chunk >> np.uint64(30)
        chunk *= np.uint64(0xBF58476D1CE4E5B9)
        chunk ^= chunk >> np.uint64(27)
        chunk *= np.uint64(0x94D049BB133111EB)
        chunk ^= chunk >> np.uint64(31)
    return result.reshape(values.shape)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all `keys` (equal-length arrays) are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark treats as opaque bytes."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. Nulls become empty rows."""
    array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes`, sizing each row as `text` plus `row_bytes`.

    Texts are never split, so a slice can exceed the limit by one text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_bytes
        bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // max_bytes)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, end - start)


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Apply `slice_batches` to a single text column."""
    return (
        batch["text"]
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes)
    )
