"""NumPy and Arrow utilities shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text a task processes at a time, sized so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into a group index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changed)


def numbers(table: pa.RecordBatch | pa.Table, col_name: str) -> np.ndarray:
    """Convert an Arrow column with no nulls to a NumPy array."""
    return table[col_name].to_numpy(zero_copy_only=False)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `items` into an Arrow binary array with one value per pair of adjacent offsets."""
    offset_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list, treating nulls as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `size` bytes of `col_name` each, excluding the last row."""
    for batch in batches:
        if batch.num_rows:
            starts = run_starts(unpack_bytes(batch[col_name])[1][:-1] // size)
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)
