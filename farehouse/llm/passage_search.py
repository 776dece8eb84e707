"""Exact search for an earlier near duplicate among all passages that share a min-hash.

A tile contains runs of passages with the same min-hash, each a query or a candidate source.
Identical sources are deduplicated, keeping the earliest, and indexed by token. A near duplicate can
miss only a few of a query's tokens, so it must contain one of the rarest. Candidates are pruned
with the prefix and length filters of Xiao et al., "Efficient similarity joins for near duplicate
detection" (2008). The remaining runs are verified at every alignment, in small batches, until one
reaches the threshold or none is left.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from farehouse.llm.arrays import (
    Batches,
    bounded_slices,
    columns_to_numpy,
    count_pairs,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    release_memory,
    mark_run_starts,
    sliding_minima,
    unpack_binary,
    rebatch_by_key,
)
from farehouse.llm.compact_windows import sliding_distinct_count

_TOKEN_BATCH_SIZE = 2**17
_MAX_STEP = 64


def find_sources(batches: Batches, width: int, threshold: float) -> Batches:
    """Yield ``source_id`` and ``source_start`` for each query passage with a match in its tile.

    Each input row holds the ``tokens`` of ``count`` passages of ``width`` tokens, and ``asks``
    marks the queries. Rows must be sorted by ``tile``, ``doc_id``, ``start`` and ``asks``.
    """
    for runs in rebatch_by_key(batches, "tile"):
        tiles = _Tiles(runs, width, threshold)
        query_positions = tiles.asking()
        for chunk in bounded_slices(
            np.full(len(query_positions), width), _TOKEN_BATCH_SIZE
        ):
            sources = tiles.sources_of(query_positions[chunk])
            has_match = sources >= 0
            columns = [
                *tiles.located(query_positions[chunk][has_match]),
                *tiles.located(sources[has_match]),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "source_id", "source_start"]
            )
    release_memory()


class _Tiles:
    """Concatenated runs of complete tiles. Passages are identified by first-token position."""

    def __init__(self, runs: pa.RecordBatch, width: int, threshold: float):
        self.width = width
        self.threshold = threshold
        self.asks = np.asarray(runs["asks"])
        self.doc_ids, self.starts, self.counts = columns_to_numpy(
            runs, "doc_id", "start", "count"
        )
        tokens, self.offsets = unpack_binary(runs["tokens"], np.uint32)
        self.lengths = np.diff(self.offsets)
        self.rows = counts_to_parent_indices(self.lengths)
        tile_keys = np.cumsum(mark_run_starts(runs["tile"].to_numpy())) << 32
        self.codes, unique_keys = pd.factorize(tile_keys[self.rows] | tokens)
        self.sizes = sliding_distinct_count(self.codes, width)

        dedup_keys = tile_keys | runs["tokens"].dictionary_encode().indices.to_numpy()
        source_runs = np.flatnonzero(~self.asks)
        source_runs = source_runs[
            np.unique(dedup_keys[source_runs], return_index=True)[1]
        ]
        self.cells, self.holders = self._postings(source_runs)
        posting_codes = self.cells // (width + 1)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, posting_codes, self.doc_ids[self.holders])
        seen_earlier = min_doc_ids[self.codes] < self.doc_ids[self.rows]
        self.frequencies = (
            np.bincount(posting_codes, minlength=len(unique_keys))[self.codes]
            * seen_earlier
        )

    def asking(self) -> np.ndarray:
        """Return the query passages that share enough tokens with earlier documents to match."""
        positions = concat_ranges(self.offsets[:-1][self.asks], self.counts[self.asks])
        seen_cumsum = counts_to_offsets(self.frequencies > 0)
        upper_bounds = (
            seen_cumsum[positions + self.width] - seen_cumsum[positions]
        ) / self.sizes[positions]
        return positions[upper_bounds >= self.threshold]

    def sources_of(self, positions: np.ndarray) -> np.ndarray:
        """Return each passage's near duplicate in an earlier document, -1 if its tile has none."""
        spans = positions[:, None] + np.arange(self.width)
        query_keys = (
            np.arange(len(positions))[:, None] << 32 | np.sort(self.codes[spans])
        ).ravel()
        queries, low, high = self._probes(spans)
        sources, step = np.full(len(positions), -1), 1
        while (is_active := (low < high) & (sources[queries] < 0)).any():
            queries = queries[is_active]
            low = low[is_active]
            high = high[is_active]
            n_postings = np.minimum(high - low, step)
            pair_queries, pair_runs, _ = count_pairs(
                queries.repeat(n_postings), self.holders[concat_ranges(low, n_postings)]
            )
            is_earlier = (
                self.doc_ids[pair_runs]
                < self.doc_ids[self.rows[positions[pair_queries]]]
            )
            pair_queries = pair_queries[is_earlier]
            pair_runs = pair_runs[is_earlier]
            for chunk in bounded_slices(self.lengths[pair_runs], _TOKEN_BATCH_SIZE):
                matched, new_sources = self._matches(
                    positions, query_keys, pair_queries[chunk], pair_runs[chunk]
                )
                sources[matched] = np.where(
                    sources[matched] < 0, new_sources, sources[matched]
                )
            low = low + n_postings
            step = min(2 * step, _MAX_STEP)
        return sources

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's document id and start offset within that document."""
        rows = self.rows[positions]
        return self.doc_ids[rows], self.starts[rows] + positions - self.offsets[rows]

    def _postings(self, source_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted index keys and their runs.

        A key encodes a token and the minimum set size among the run's passages.
        """
        starts = self.offsets[source_runs]
        counts = self.counts[source_runs]
        lengths = self.lengths[source_runs]
        min_sizes = np.minimum.reduceat(
            self.sizes[concat_ranges(starts, counts)], counts_to_offsets(counts)[:-1]
        )
        index_keys = self.codes[concat_ranges(starts, lengths)] * (
            self.width + 1
        ) + min_sizes.repeat(lengths)
        postings = np.sort(index_keys * len(self.asks) + source_runs.repeat(lengths))
        return np.divmod(postings[mark_run_starts(postings)], len(self.asks))

    def _probes(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the posting ranges that cover all matches, as (query index, start, end)."""
        tokens_by_freq = np.sort(self.frequencies[spans] << 32 | self.codes[spans])
        is_first = np.diff(tokens_by_freq, prepend=-1) > 0
        # If this is a source's rarest shared token, the source is missing all preceding tokens.
        n_missing = np.cumsum(is_first, axis=1) - 1
        sizes = self.sizes[spans[:, :1]]
        max_overlap = sizes - n_missing
        is_probed = (
            is_first
            & (tokens_by_freq >> 32 > 0)
            & (max_overlap / sizes >= self.threshold)
        )
        max_overlap = max_overlap[is_probed]
        n_missing = n_missing[is_probed]
        union_sizes = np.arange(1, 2 * self.width + 1)
        max_union = (
            np.arange(self.width + 1)[:, None] / union_sizes >= self.threshold
        ).sum(axis=1)
        max_sizes = np.minimum(max_union[max_overlap] - n_missing, self.width)
        index_keys = (tokens_by_freq[is_probed] & 0xFFFFFFFF) * (self.width + 1)
        low, high = np.searchsorted(
            self.cells, [index_keys, index_keys + max_sizes + 1]
        )
        return is_probed.nonzero()[0], low, high

    def _matches(
        self, positions, query_keys, queries, source_runs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each matched query and the most similar passage in its first matching run."""
        counts = self.counts[source_runs]
        lengths = self.lengths[source_runs]
        codes = self.codes[concat_ranges(self.offsets[source_runs], lengths)]
        lookup_keys = queries.repeat(lengths) << 32 | codes
        is_shared = (
            query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        # Map all unshared tokens to one sentinel, then exclude it from the distinct count.
        overlap = sliding_distinct_count((codes + 1) * is_shared, self.width)
        overlap -= ~sliding_minima(is_shared, self.width)
        overlap = overlap[concat_ranges(counts_to_offsets(lengths)[:-1], counts)]
        queries = queries.repeat(counts)
        sources = concat_ranges(self.offsets[source_runs], counts)
        similarities = overlap / (
            self.sizes[positions[queries]] + self.sizes[sources] - overlap
        )
        hits = np.flatnonzero(similarities >= self.threshold)
        hits = hits[
            np.lexsort((-similarities[hits], self.rows[sources[hits]], queries[hits]))
        ]
        best_hits = hits[mark_run_starts(queries[hits])]
        return queries[best_hits], sources[best_hits]
