"""Exact top-k inner product search using score-at-a-time evaluation of an impact-ordered index.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006). Each vector
component is quantised to an impact, and vectors with the same impact and sign in a dimension form
a posting segment. Segments are added to the accumulators in descending order of impact.

The error in a partial score is the query's inner product with the vector's residual (unprocessed
components plus quantisation error), so it is bounded by the product of their norms. A vector is
pruned if its accumulator plus this bound is below the k-th best exact score. A query terminates
when few candidates remain or the segments are exhausted; all candidates are then rescored exactly.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, floor, lit, transform, when

from farehouse.llm.arrays import counts_to_offsets
from farehouse.llm.vector_shards import (
    SHARD_SIZE,
    Arrays,
    Block,
    Hits,
    Vectors,
    search_shards,
)

SCALE = 256

_IMPACT_LEVELS = 32
_EARLY_TERMINATION_LEVELS = (8, 4, 2, 1)
_CANDIDATES_PER_RESULT = 16
_ROUNDING_MARGIN = 1e-9
_MAX_SQUARED_NORM = 9.2e18


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``, and the score is the integer inner product. A query never
    matches its own id, ties go to the lower ``vec_id``, and results are not padded to ``k`` rows.

    Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is
    large enough that scores could overflow 64 bits. Rows are deduplicated by id, and shorter
    vectors are zero-padded. The result is empty if either input is empty.
    """

    def quantize(vector: Column) -> Column:
        squared_norm = aggregate(
            vector, lit(0.0), lambda acc, x: acc + (x * scale) ** 2
        )
        return when(
            squared_norm < _MAX_SQUARED_NORM,
            transform(vector, lambda x: floor(x * scale)),
        )

    candidates = Vectors.of(vectors, quantize)
    query_vectors = Vectors.of(queries, quantize)
    return search_shards(
        candidates,
        query_vectors,
        _build_impact_index,
        partial(_search, k=k),
        k,
        shard_size,
    )


def _quantization_step(shard: Block) -> int:
    """Return the step size between impact levels for this shard."""
    return max(-(-int(np.abs(shard.matrix).max()) // _IMPACT_LEVELS), 1)


def _build_impact_index(shard: Block) -> Arrays:
    """Sort postings by descending impact, dimension and sign; add residual norms for pruning."""
    step = _quantization_step(shard)
    segments_per_level = 2 * shard.matrix.shape[1]
    impacts = (np.abs(shard.matrix) + step // 2) // step
    rows, dimensions = impacts.nonzero()
    is_negative = shard.matrix[rows, dimensions] < 0
    segments = (
        (_IMPACT_LEVELS - impacts[rows, dimensions]) * segments_per_level
        + 2 * dimensions
        + is_negative
    )
    residuals = [
        np.abs(shard.matrix) - step * impacts * (impacts >= impact)
        for impact in _EARLY_TERMINATION_LEVELS
    ]
    return {
        "postings": rows[np.argsort(segments, kind="stable")],
        "segments": counts_to_offsets(
            np.bincount(segments, minlength=_IMPACT_LEVELS * segments_per_level)
        ),
        # Halve the norms so the largest one fits in 32 bits.
        "half_norms_left": np.ceil(np.linalg.norm(residuals, axis=2) / 2).ravel(),
    }


def _search(shard: Block, index: Arrays, queries: Block, k: int) -> Hits:
    step = _quantization_step(shard)
    active = np.arange(len(queries.ids))
    hits = []
    residual_norms = 2.0 * index["half_norms_left"].reshape(-1, len(shard.ids))
    residual_norms += _ROUNDING_MARGIN * np.linalg.norm(shard.matrix, axis=1)
    segments = iter(np.split(index["postings"], index["segments"][1:-1]))
    accumulators = np.where(shard.ids[:, None] == queries.ids, -np.inf, 0.0)
    for impact in range(_IMPACT_LEVELS, 0, -1):
        query_matrix = queries.matrix[active]
        for contribution in np.ascontiguousarray(query_matrix.T) * float(impact * step):
            accumulators[next(segments)] += contribution
            accumulators[next(segments)] -= contribution
        if impact not in _EARLY_TERMINATION_LEVELS:
            continue
        level_norms = residual_norms[_EARLY_TERMINATION_LEVELS.index(impact)]
        bounds = accumulators + np.outer(
            level_norms, np.linalg.norm(query_matrix, axis=1)
        )
        is_candidate = (
            bounds >= _compute_top_k_threshold(shard, query_matrix, accumulators, k)
        ) & np.isfinite(accumulators)
        is_done = (is_candidate.sum(axis=0) <= _CANDIDATES_PER_RESULT * k) | (
            impact == 1
        )
        for query_idx in np.flatnonzero(is_done):
            rows = np.flatnonzero(is_candidate[:, query_idx])
            scores = shard.matrix[rows] @ query_matrix[query_idx]
            hits.append((np.full(len(rows), active[query_idx]), rows, scores))
        active = active[~is_done]
        accumulators = np.ascontiguousarray(accumulators[:, ~is_done])
        if not len(active):
            break
    return Hits(*map(np.concatenate, zip(*hits)))


def _compute_top_k_threshold(
    shard: Block, query_matrix: np.ndarray, accumulators: np.ndarray, k: int
) -> np.ndarray:
    """Return the minimum exact score among each query's current top ``k`` vectors."""
    if len(accumulators) <= k:
        return np.full(len(query_matrix), -np.inf)
    top_k_rows = np.argpartition(accumulators.T, -k, axis=1)[:, -k:]
    return np.einsum("qkd,qd->qk", shard.matrix[top_k_rows], query_matrix).min(axis=1)
