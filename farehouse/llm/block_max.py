"""Exact top-k search over sparse vectors with a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Rows are
split into blocks, and each posting list stores its maximum weight per block, giving an upper bound
on the block's scores. A query scores blocks in descending order of upper bound and stops at the
first block that cannot beat its k-th best result. Each step is vectorised over a batch of queries.
"""

from typing import NamedTuple

import numpy as np

from farehouse.llm.arrays import (
    bounded_slices,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

BLOCK_ROWS = 128
_TERM_BATCH_SIZE = 2**13


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` starts at ``offsets[i]``, with sorted terms and positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        return SparseRows(
            self.terms[entries], self.weights[entries], counts_to_offsets(counts)
        )


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term, block and row, with ``starts`` and ``maxima`` per term and block."""

    places: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, n_terms: int) -> "BlockMaxIndex":
        """Build an index over the rows. Bounds are tighter when similar rows are adjacent."""
        n_blocks = (len(rows.offsets) - 1) // BLOCK_ROWS + 1
        blocks, local_rows = np.divmod(
            counts_to_parent_indices(np.diff(rows.offsets)), BLOCK_ROWS
        )
        keys = rows.terms.astype(np.int64) * n_blocks + blocks
        order = np.argsort(keys, kind="stable")
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, keys, rows.weights)
        starts = counts_to_offsets(np.bincount(keys, minlength=len(maxima)))
        local_rows = local_rows[order].astype(np.uint8)
        return cls(
            local_rows, rows.weights[order], starts, maxima.reshape(n_terms, n_blocks)
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by inner product for each query, along with their scores.

        Ties go to the lower row index. If fewer than ``k`` rows share a term with the query, the
        result is padded with row -1 and score 0.
        """
        term_counts = np.diff(queries.offsets)
        rows = np.full((len(term_counts), k), -1)
        scores = np.zeros((len(term_counts), k))
        nonempty = np.flatnonzero(term_counts)
        for batch in bounded_slices(term_counts[nonempty], _TERM_BATCH_SIZE):
            rows[nonempty[batch]], scores[nonempty[batch]] = self._search(
                queries.take(nonempty[batch]), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        n_queries = len(queries.offsets) - 1
        n_blocks = self.maxima.shape[1]
        # Sum bounds in the same order as scores so rounding cannot push a score above its bound.
        bins = counts_to_parent_indices(np.diff(queries.offsets))[
            :, None
        ] * n_blocks + np.arange(n_blocks)
        term_bounds = queries.weights[:, None] * self.maxima[queries.terms]
        bounds = np.bincount(bins.ravel(), term_bounds.ravel()).reshape(
            n_queries, n_blocks
        )
        rows = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        active = np.arange(n_queries)
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, blocks[active]]
            first_row = blocks[active] * BLOCK_ROWS
            active = active[
                _outranks(bound, first_row, scores[active, -1], rows[active, -1])
            ]
            if not len(active):
                break
            candidate_scores = self._score_blocks(queries.take(active), blocks[active])
            block_rows = blocks[active, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
            improves = _outranks(
                candidate_scores, block_rows, scores[active, -1:], rows[active, -1:]
            ).any(axis=1)
            changed = active[improves]
            candidate_rows = np.hstack([rows[changed], block_rows[improves]])
            candidate_scores = np.hstack([scores[changed], candidate_scores[improves]])
            top_k = np.lexsort((candidate_rows, -candidate_scores), axis=1)[:, :k]
            rows[changed] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[changed] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every row in its block."""
        query_indices = counts_to_parent_indices(np.diff(queries.offsets))
        keys = (
            queries.terms.astype(np.int64) * self.maxima.shape[1]
            + blocks[query_indices]
        )
        lengths = self.starts[keys + 1] - self.starts[keys]
        postings = concat_ranges(self.starts[keys], lengths)
        bins = np.repeat(query_indices, lengths) * BLOCK_ROWS + self.places[postings]
        term_scores = np.repeat(queries.weights, lengths) * self.weights[postings]
        return np.bincount(bins, term_scores, len(blocks) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )


def _outranks(
    score: np.ndarray, row: np.ndarray, other_score: np.ndarray, other_row: np.ndarray
):
    return (score > other_score) | ((score == other_score) & (row < other_row))
