"""NumPy and Arrow utilities for code that runs on executors.

Variable-length lists are represented as a flat values array plus an array of list offsets.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MAX_SLICE_BYTES = 2**20
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any key differs from the previous row."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct pairs and counts for two arrays of small non-negative integers."""
    pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    distinct = pairs[run_starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each value with the SplitMix64 finalizer, a 64-bit bijection."""
    hashes = values.astype(np.uint64) + np.uint64(HASH_MULTIPLIER * (seed + 1) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ hashes >> np.uint64(31)


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` 64-bit hashes into a single hash."""
    for window_size, step in _iter_doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, window_size, 2**64))
            + hashes[step:]
        )
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for _, step in _iter_doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _iter_doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        yield window_size, step
        window_size += step


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches_by_size(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches so that each holds about ``MAX_SLICE_BYTES`` of a string or binary column."""
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch[column]), MAX_SLICE_BYTES):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined[last_key_start:]]
        if last_key_start:
            yield combined[:last_key_start]
    yield from pending


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named numeric columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy() for name in names]


def to_list_array(
    values: np.ndarray | pa.Array | dict, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. A dict of arrays gives lists of structs."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_records(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten lists of structs into a record batch and the parent row index of each record."""
    return pa.RecordBatch.from_struct_array(lists.flatten()), counts_to_parent_indices(
        list_lengths(lists)
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value so Spark can move it without per-element processing."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``pack_binary`` column, or the bytes of non-null strings, into values and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
