"""Compact windows: represent all passages of a text that share a min-hash as one interval.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). In the Cartesian tree of a text's token hashes, a node with centre
``c`` over ``[left, right)`` holds the min-hash of exactly the passages that lie in that range and
contain ``c``. Only nodes wide enough for a passage are built, about two per passage length.
"""

from typing import NamedTuple

import numpy as np

from farehouse.llm.arrays import (
    HASH_MULTIPLIER,
    merge_intervals,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    sliding_minima,
)

_LOW_32_BITS_MASK = 0xFFFFFFFF
_TIE_BREAK_MULTIPLIER = HASH_MULTIPLIER >> 32 | 1


class Windows(NamedTuple):
    """Passages starting in ``[first, last]`` share the min-hash at position ``centre``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Windows:
    """Build windows for the ``width``-token passages of each text, as indices into ``hashes``.

    The trees are built level by level. Ties between equal hashes are broken by hashed position,
    which keeps the tree shallow even when a text repeats a single word.
    """
    counts = np.diff(offsets)
    tie_breakers = concat_ranges(np.zeros_like(counts), counts).astype(
        np.uint32
    ) * np.uint32(_TIE_BREAK_MULTIPLIER)
    minima = sliding_minima(hashes >> 32 << 32 | tie_breakers, width)
    doc_start = offsets[:-1]
    left = offsets[:-1]
    right = offsets[1:]
    windows = [(left[:0], left[:0], left[:0])]
    while (is_wide := right - left >= width).any():
        doc_start = doc_start[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        min_keys = _range_minima(minima, left, right, width)
        centre = doc_start + (
            min_keys * pow(_TIE_BREAK_MULTIPLIER, -1, 2**32) & _LOW_32_BITS_MASK
        ).astype(np.int64)
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, right - width)
        windows.append((first, last, centre))
        doc_start = doc_start.repeat(2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return Windows(*map(np.concatenate, zip(*windows)))


def _range_minima(minima: np.ndarray, left: np.ndarray, right: np.ndarray, width: int):
    """Compute the minimum of each range from the minima of the passages that tile it."""
    n_tiles = -((left - right) // width)
    starts = left.repeat(n_tiles) + width * concat_ranges(
        np.zeros_like(n_tiles), n_tiles
    )
    tile_minima = minima[np.minimum(starts, (right - width).repeat(n_tiles))]
    return np.minimum.reduceat(tile_minima, counts_to_offsets(n_tiles)[:-1])


def find_covered_intervals(starts: np.ndarray, ends: np.ndarray, min_coverage: int):
    """Return sorted, disjoint ranges covered by at least ``min_coverage`` half-open intervals."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)
    overlapping = np.flatnonzero(starts < ends[: len(starts)])
    return merge_intervals(starts[overlapping], ends[overlapping])


def intersect_intervals(
    starts: np.ndarray, ends: np.ndarray, others: tuple[np.ndarray, np.ndarray]
):
    """Intersect intervals with sorted, disjoint ``others``; return input indices, starts and ends."""
    first = np.searchsorted(others[1], starts, "right")
    counts = np.searchsorted(others[0], ends) - first
    idx = counts_to_parent_indices(counts)
    other_idx = concat_ranges(first, counts)
    return (
        idx,
        np.maximum(starts[idx], others[0][other_idx]),
        np.minimum(ends[idx], others[1][other_idx]),
    )


def merge_intervals_by_group(
    group_keys: tuple[np.ndarray, ...], starts: np.ndarray, ends: np.ndarray
):
    """Merge intervals per group; return a representative row index, start and end for each result."""
    order = np.lexsort(group_keys[::-1])
    is_group_start = mark_run_starts(*(values[order] for values in group_keys))
    group_offset = np.cumsum(is_group_start) - 1 << 32
    starts, ends = merge_intervals(
        group_offset + starts[order], group_offset + ends[order]
    )
    return (
        order[is_group_start][starts >> 32],
        starts & _LOW_32_BITS_MASK,
        ends & _LOW_32_BITS_MASK,
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of two 32-bit token sequences per sliding window."""
    union_size = sliding_distinct_count(_interleave(left, right), 2 * width)[::2]
    return (
        sliding_distinct_count(left, width)
        + sliding_distinct_count(right, width)
        - union_size
    ) / union_size


def sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens per sliding window by subtracting repeat occurrences from ``width``."""
    keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    repeat_indices = np.flatnonzero(np.diff(keys) < width)
    prev_pos, next_pos = (
        (keys[repeat_indices + n] & _LOW_32_BITS_MASK).astype(np.int64) for n in (0, 1)
    )
    pairs_entering = np.bincount(
        np.maximum(next_pos - width + 1, 0), minlength=len(tokens)
    )
    duplicate_counts = np.cumsum(
        pairs_entering - np.bincount(prev_pos + 1, minlength=len(tokens))
    )
    return width - duplicate_counts[: len(tokens) - width + 1]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
