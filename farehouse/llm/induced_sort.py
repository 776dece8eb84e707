"""Build a shard's suffix and longest common prefix (LCP) arrays by external induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov, "Inducing suffix and LCP
arrays in external memory" (2013). A suffix is *S-type* (``rising``) if it is smaller than the next
suffix, and *L-type* otherwise. An S-type suffix directly after an L-type one is *leftmost S-type*
(LMS, stored in ``_valleys``). Once the LMS suffixes are sorted, an ascending scan of a priority
queue induces the order of the L-type suffixes, and a descending scan that of the S-type suffixes.
LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced text.

Every array that grows with the shard is memory-mapped and processed block by block, so memory
requirements are independent of shard size. The files are anonymous and local to one task, like
Spark's own spill files; a retried task recreates them.
"""

import mmap
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.arrays import counts_to_offsets, concat_ranges

BLOCK = 2**15
# Periodic text yields only a few tuples per pop. Up to this batch size, a scalar loop is faster.
_FEW = 12


class Suffixes(NamedTuple):
    """Sorted suffixes and the LCP length, in bytes, of each suffix with its predecessor."""

    starts: np.ndarray
    common: np.ndarray


def sort_suffixes(text: BinaryIO, max_lcp: int) -> Suffixes:
    """Sort all suffixes of a file from ``create_spill_file``, capping LCP lengths at ``max_lcp``."""
    length = text.seek(0, os.SEEK_END)
    text.write(bytes(max_lcp))
    padded = memory_map(text, np.uint8)
    if not length:
        return Suffixes(np.zeros(0, np.int64), np.zeros(0, np.int64))
    return _RecursionLevel(
        _PrefixComparator(padded, max_lcp), padded[:length], 256, None
    ).sort()


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in one of this worker's Spark local directories."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def memory_map(file: BinaryIO, dtype) -> np.ndarray:
    """Memory-map a spill file as an array. Its disk space is released when the array is freed."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


def spillable_zeros(count: int, dtype) -> np.ndarray:
    """Allocate a zero-filled array, backed by disk if it is longer than one block."""
    if count <= BLOCK:
        return np.zeros(count, dtype)
    with create_spill_file() as file:
        file.truncate(count * np.dtype(dtype).itemsize)
        return memory_map(file, dtype)


def block_slices(count: int) -> list[slice]:
    """Split ``range(count)`` into slices of at most ``BLOCK`` elements."""
    return [slice(start, min(start + BLOCK, count)) for start in range(0, count, BLOCK)]


class _PrefixComparator:
    """Computes LCP lengths by direct byte comparison when they cannot be induced."""

    def __init__(self, padded: np.ndarray, max_lcp: int):
        self.depth = max_lcp
        self.dtype = np.min_scalar_type(max_lcp)
        self.index = np.int32 if len(padded) < 2**30 else np.int64
        self._length = len(padded) - max_lcp
        self._windows = sliding_window_view(padded, max_lcp)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differs = np.ones((len(left), self.depth + 1), bool)
        np.not_equal(self._windows[left], self._windows[right], out=differs[:, :-1])
        return np.minimum(
            differs.argmax(axis=1), self._length - np.maximum(left, right)
        )


class _BucketQueue:
    """A priority queue of (suffix, LCP) tuples, with FIFO order for equal keys.

    Bucket sizes are known in advance, so each key appends to its own region of a single file,
    which is consumed sequentially. Suffix positions are stored plus one so 0 marks an empty slot.
    """

    def __init__(self, bucket_sizes: np.ndarray, comparator: _PrefixComparator):
        self._tails = spillable_zeros(len(bucket_sizes) + 1, bucket_sizes.dtype)
        np.cumsum(bucket_sizes, dtype=bucket_sizes.dtype, out=self._tails[1:])
        self.tuples = Suffixes(
            spillable_zeros(int(self._tails[-1]), comparator.index),
            spillable_zeros(int(self._tails[-1]), comparator.dtype),
        )

    def push(self, keys: "_Keys", suffixes: np.ndarray, lcp: np.ndarray | None) -> None:
        """Add tuples that are already sorted by ``keys.order``."""
        tails = self._tails[keys.distinct]
        self._tails[keys.distinct] = tails + keys.counts
        slots = (tails - keys.firsts).repeat(keys.counts) + np.arange(len(suffixes))
        self.tuples.starts[slots] = suffixes + 1
        if lcp is not None:
            self.tuples.common[slots] = lcp

    def push_one(self, key: int, suffix: int, lcp: int) -> None:
        """Add a single tuple."""
        slot = self._tails.item(key)
        self._tails[key] = slot + 1
        self.tuples.starts[slot], self.tuples.common[slot] = suffix + 1, lcp

    def pops(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start rank, suffixes and LCPs of each batch that no later push can precede."""
        rank, lookahead = 0, BLOCK
        while rank < len(self.tuples.starts):
            window = self.tuples.starts[rank : rank + lookahead]
            first_empty = int(window.argmin())
            count = len(window) if window[first_empty] else first_empty
            suffixes = np.subtract(window[:count], 1, dtype=np.int64)
            yield rank + 1, suffixes, self.tuples.common[rank : rank + count]
            rank = rank + count
            lookahead = min(4 * count + 1024, BLOCK)


class _Keys:
    """The keys of a block of tuples, stably sorted and grouped by value."""

    def __init__(self, keys: np.ndarray):
        if keys.itemsize <= 2:
            self.order = keys.argsort(kind="stable")
        else:
            self.order = (
                np.sort(keys * np.int64(BLOCK) + np.arange(len(keys))) & BLOCK - 1
            )
        keys = keys[self.order]
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        self.firsts = boundaries[:-1]
        self.counts = boundaries[1:] - boundaries[:-1]
        self.distinct = keys[self.firsts].astype(np.int64)


class _RangeMinima:
    """Tracks the minimum LCP popped between consecutive pushes to the same bucket."""

    def __init__(self, keys: int, comparator: _PrefixComparator):
        self._pushed_at = spillable_zeros(keys, comparator.index)
        self._popped_at = np.zeros(comparator.depth + 1, np.int64)
        # Rank 0 is the empty suffix, so the first tuple has an LCP of 0.
        self._popped_at[0] = 1

    def since_last_push(
        self, rank: int, lcp: np.ndarray, keys: _Keys, source_indices: np.ndarray
    ):
        min_lcp = np.empty(len(source_indices), np.int64)
        min_lcp[1:] = np.minimum.reduceat(
            np.concatenate([lcp[1:], lcp[:1]]), source_indices
        )[:-1]
        latest_ranks = np.maximum.accumulate(self._popped_at)
        prior_min = latest_ranks.searchsorted(self._pushed_at[keys.distinct], "right")
        min_lcp[keys.firsts] = np.minimum(
            prior_min, np.minimum.accumulate(lcp)[source_indices[keys.firsts]]
        )
        self._pushed_at[keys.distinct] = (
            source_indices[keys.firsts + keys.counts - 1] + rank
        )
        return min_lcp

    def since_last_push_of(self, key: int, rank: int) -> int:
        """Return the minimum LCP since the last push to ``key``. Call ``note`` for ``rank`` first."""
        min_lcp = int((self._popped_at > self._pushed_at.item(key)).argmax())
        self._pushed_at[key] = rank
        return min_lcp

    def note(self, ranks: np.ndarray | int, lcp: np.ndarray | int) -> None:
        self._popped_at[lcp] = ranks


class _RecursionLevel:
    """The text at one recursion level. ``byte_offsets`` locates its symbols in the original text.

    A suffix's bucket id (in ``_kinds``) is twice its first symbol, plus one if it is S-type.
    """

    def __init__(
        self,
        comparator: _PrefixComparator,
        symbols: np.ndarray,
        alphabet_size: int,
        byte_offsets,
    ):
        self._prefixes = comparator
        self._origins = byte_offsets
        self._kinds = _classify_suffixes(
            symbols, np.uint16 if alphabet_size <= 2**15 else comparator.index
        )
        self._sizes = spillable_zeros(2 * alphabet_size, comparator.index)
        self._ascending_sizes = spillable_zeros(2 * alphabet_size, comparator.index)
        lms_positions = spillable_zeros(len(symbols) // 2, comparator.index)
        n_lms = 0
        one = comparator.index(1)
        for block in block_slices(len(symbols)):
            block_lms = self._valleys_among(np.arange(block.start, block.stop))
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            n_lms += len(block_lms)
            np.add.at(self._sizes, self._kinds[block], one)
            np.add.at(self._ascending_sizes, self._kinds[block_lms], one)
        self._ascending_sizes[::2] = self._sizes[::2]
        self._valleys = lms_positions[:n_lms]

    def sort(self) -> Suffixes:
        return self._induce(self._sorted_valleys(), carry=True)

    def _sorted_valleys(self) -> Suffixes:
        n_lms = len(self._valleys)
        index_dtype = self._prefixes.index
        order, names, alphabet_size = self._named_stretches()
        byte_offsets = spillable_zeros(n_lms, index_dtype)
        for block in block_slices(n_lms):
            byte_offsets[block] = self._bytes_at(self._valleys[block])
        if alphabet_size < n_lms:
            next_level = _RecursionLevel(
                self._prefixes, names, alphabet_size, byte_offsets
            )
            del order, names
            order, lcp = next_level.sort()
        else:
            lcp = spillable_zeros(n_lms, self._prefixes.dtype)
            for block in block_slices(n_lms - 1):
                adjacent_offsets = (
                    byte_offsets[order[block]],
                    byte_offsets[order[1:][block]],
                )
                lcp[1:][block] = self._prefixes.common(*adjacent_offsets)
        for block in block_slices(n_lms):
            order[block] = self._valleys[order[block]]
        return Suffixes(order, lcp)

    def _named_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort the LMS substrings; return their order, lexicographic names and distinct count."""
        n_lms = len(self._valleys)
        index_dtype = self._prefixes.index
        partially_sorted = self._induce(
            Suffixes(self._valleys, None), carry=False
        ).starts
        lms_indices = spillable_zeros(len(self._kinds) // 2 + 1, index_dtype)
        for block in block_slices(n_lms):
            lms_indices[self._valleys[block] >> 1] = np.arange(block.start, block.stop)
        order = spillable_zeros(n_lms, index_dtype)
        names = spillable_zeros(n_lms, index_dtype)
        n_named, alphabet_size, previous = 0, 0, n_lms - 1
        for block in block_slices(len(partially_sorted)):
            substrings = lms_indices[
                self._valleys_among(partially_sorted[block].astype(np.int64)) >> 1
            ]
            if len(substrings):
                ranks = alphabet_size + np.cumsum(
                    self._unlike_previous(np.append(previous, substrings))
                )
                names[substrings] = ranks - 1
                order[n_named : n_named + len(substrings)] = substrings
                n_named = n_named + len(substrings)
                alphabet_size = int(ranks[-1])
                previous = substrings[-1]
        return order, names, alphabet_size

    def _unlike_previous(self, substrings: np.ndarray) -> np.ndarray:
        # The last LMS substring extends to the end of the text and is unique; it gets length 1.
        starts = self._valleys[substrings]
        lengths = self._valleys.take(substrings + 1, mode="clip") - starts + 1
        differs = (lengths[1:] != lengths[:-1]) | (lengths[1:] == 1)
        candidates = np.flatnonzero(~differs)
        positions = concat_ranges(starts[candidates], lengths[candidates])
        next_positions = positions + np.repeat(
            starts[candidates + 1] - starts[candidates], lengths[candidates]
        )
        mismatches = counts_to_offsets(
            self._kinds[positions] != self._kinds[next_positions]
        )
        differs[candidates] = (
            np.diff(mismatches[counts_to_offsets(lengths[candidates])]) > 0
        )
        return differs

    def _induce(self, lms_suffixes: Suffixes, carry: bool) -> Suffixes:
        """Induce the order of all suffixes from the LMS suffixes. LCPs stay 0 unless ``carry``."""
        buckets = self._kinds
        queue = _BucketQueue(self._ascending_sizes, self._prefixes)
        queue.push(_Keys(buckets[-1:]), np.array([len(buckets) - 1]), None)
        for block in block_slices(len(lms_suffixes.starts)):
            keys = _Keys(buckets[lms_suffixes.starts[block]])
            lcp = lms_suffixes.common[block][keys.order] if carry else None
            queue.push(keys, lms_suffixes.starts[block][keys.order], lcp)
        del lms_suffixes
        self._sweep(queue, rising=False, carry=carry)

        descending = _reverse_suffixes(queue.tuples, carry)
        queue = _BucketQueue(self._sizes[::-1], self._prefixes)
        for block in block_slices(len(descending.starts)):
            block_buckets = buckets[descending.starts[block]]
            l_type_indices = np.flatnonzero(block_buckets & 1 == 0)
            lcp = descending.common[block][l_type_indices] if carry else None
            keys = _Keys(self._key(block_buckets[l_type_indices], descending=True))
            queue.push(keys, descending.starts[block][l_type_indices], lcp)
        del descending
        self._sweep(queue, rising=True, carry=carry)
        return _reverse_suffixes(queue.tuples, carry)

    def _sweep(self, queue: _BucketQueue, rising: bool, carry: bool) -> None:
        """Drain the queue, pushing suffix ``i - 1`` for each popped ``i`` if its type matches."""
        minima = _RangeMinima(len(self._sizes), self._prefixes) if carry else None
        previous = np.zeros(1, np.int64)
        for rank, suffixes, lcp in queue.pops():
            if carry:
                self._compare_at_seams(np.concatenate([previous, suffixes]), lcp)
                previous = suffixes[-1:]
            induce = (
                self._induce_each if len(suffixes) <= _FEW else self._induce_together
            )
            induce(queue, minima, rising, rank, Suffixes(suffixes, lcp))

    def _induce_together(
        self, queue: _BucketQueue, minima, rising: bool, rank: int, popped: Suffixes
    ):
        prev_buckets = self._kinds[popped.starts - 1]
        source_indices = ((prev_buckets & 1 == rising) & (popped.starts > 0)).nonzero()[
            0
        ]
        keys = _Keys(self._key(prev_buckets[source_indices], rising))
        source_indices = source_indices[keys.order]
        induced = popped.starts[source_indices] - 1
        lcp = None
        if minima:
            lcp = minima.since_last_push(rank, popped.common, keys, source_indices)
            lcp = np.minimum(lcp + self._widths(induced), self._prefixes.depth)
            minima.note(np.arange(rank, rank + len(prev_buckets)), popped.common)
        queue.push(keys, induced, lcp)

    def _induce_each(
        self, queue: _BucketQueue, minima, rising: bool, rank: int, popped: Suffixes
    ):
        for i, suffix in enumerate(popped.starts.tolist()):
            if minima:
                minima.note(rank + i, popped.common.item(i))
            prev_bucket = self._kinds.item(suffix - 1)
            if suffix and prev_bucket & 1 == rising:
                key, lcp = self._key(prev_bucket, rising), 0
                if minima:
                    lcp = minima.since_last_push_of(key, rank + i)
                    lcp = min(lcp + self._widths(suffix - 1), self._prefixes.depth)
                queue.push_one(key, suffix - 1, lcp)

    def _key(self, buckets: np.ndarray | int, descending: bool) -> np.ndarray | int:
        return len(self._sizes) - 1 - buckets if descending else buckets

    def _widths(self, suffixes: np.ndarray | int) -> np.ndarray | int:
        """Return the byte length of each suffix's first symbol."""
        return self._bytes_at(suffixes + 1) - self._bytes_at(suffixes)

    def _compare_at_seams(self, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        """Compute LCPs directly at bucket boundaries; they can only be induced within a bucket."""
        buckets = self._kinds[suffixes]
        boundaries = (buckets[1:] != buckets[:-1]).nonzero()[0]
        if len(boundaries):
            adjacent_offsets = self._bytes_at(suffixes[boundaries]), self._bytes_at(
                suffixes[boundaries + 1]
            )
            lcp[boundaries] = self._prefixes.common(*adjacent_offsets)

    def _valleys_among(self, suffixes: np.ndarray) -> np.ndarray:
        lms_flags = self._kinds[suffixes] & ~self._kinds[suffixes - 1] & 1
        return suffixes[((lms_flags == 1) & (suffixes > 0)).nonzero()[0]]

    def _bytes_at(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes if self._origins is None else self._origins[suffixes]


def _classify_suffixes(symbols: np.ndarray, dtype) -> np.ndarray:
    buckets = spillable_zeros(len(symbols), dtype)
    next_bucket = -1
    for block in reversed(block_slices(len(symbols))):
        base_buckets = 2 * symbols[block].astype(np.int64)
        deltas = np.diff(base_buckets, append=next_bucket)
        run_ends = np.append(np.flatnonzero(deltas[:-1]), len(deltas) - 1)
        buckets[block] = base_buckets + np.repeat(
            deltas[run_ends] > 0, np.diff(run_ends, prepend=-1)
        )
        next_bucket = int(buckets[block.start])
    return buckets


def _reverse_suffixes(suffixes: Suffixes, carry: bool) -> Suffixes:
    """Return a drained queue's suffixes and LCPs in reverse order, reusing its backing files."""
    for block in block_slices(len(suffixes.starts)):
        suffixes.starts[block] -= 1
        if carry:
            suffixes.common[:-1][block] = suffixes.common[1:][block].copy()
    suffixes.common[-1] = 0
    return Suffixes(suffixes.starts[::-1], suffixes.common[::-1])
