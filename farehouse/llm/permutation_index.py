"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Based on Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate
similarity search" (2014). Each vector is represented by a ranking of its nearest pivots and added
to each pivot's posting list with that pivot's rank. A query reads the posting lists of its own
nearest pivots, orders the vectors by the Spearman footrule distance between the two rankings, and
reranks the top candidates by exact cosine similarity.

The required rerank depth depends on the data: small if it is clustered, large otherwise. The
fraction to rerank is therefore calibrated against brute-force search on the pivot sample.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exists, lit, when, xxhash64

from farehouse.llm.arrays import counts_to_offsets, concat_ranges
from farehouse.llm.vector_shards import (
    SHARD_SIZE,
    Arrays,
    Block,
    Hits,
    Vectors,
    search_shards,
)

NUM_PIVOTS = 1024
PREFIX_LENGTH = 96
SAMPLE_SIZE = 8192
TARGET_RECALL = 0.99

_NUM_PROBES = 400
_MIN_RERANKED_PER_RESULT = 20


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    pivots: int = NUM_PIVOTS,
    prefix: int = PREFIX_LENGTH,
    sample_size: int = SAMPLE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision. Each vector is indexed by the nearest ``prefix`` out of
    ``pivots`` pivots. The pivots and the rerank depth needed to reach ``recall`` are fitted on at
    most ``sample_size`` vectors. A query never matches its own id, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns fewer rows.

    Rows are dropped if the id or vector is null, the vector is zero, or a component is null or not
    finite. Duplicate ids count once, and shorter vectors are zero-padded. If either input is empty,
    no rows are returned.
    """

    def null_if_zero(vector: Column) -> Column:
        return when(exists(vector, lambda x: x != 0), vector)

    candidates = Vectors.of(vectors, null_if_zero)
    query_vectors = Vectors.of(queries, null_if_zero)
    sample = candidates.rows.orderBy(xxhash64("vec_id", lit("sample"))).limit(
        sample_size
    )
    dimensions = max(candidates.dimensions, query_vectors.dimensions)
    model = _Pivots.fit(
        Block.of(sample.toArrow(), dimensions), pivots, prefix, k, recall
    )
    return search_shards(
        candidates,
        query_vectors,
        model.index,
        partial(model.search, k=k),
        k,
        shard_size,
    )


@dataclass(frozen=True)
class _Pivots:
    directions: np.ndarray
    prefix: int
    reranked_share: float = 1.0

    @classmethod
    def fit(
        cls, sample: Block, pivots: int, prefix: int, k: int, recall: float
    ) -> "_Pivots":
        """Select pivots from the sample and calibrate the rerank depth for the target recall."""
        rng = np.random.default_rng(0)
        unique_vectors = rng.permutation(
            np.unique(_normalize_rows(sample.matrix), axis=0)
        )
        model = cls(unique_vectors[:pivots], min(prefix, len(unique_vectors[:pivots])))
        if len(unique_vectors) <= k:
            return model
        index = model.index(Block(np.arange(len(unique_vectors)), unique_vectors))
        depths = []
        probes = np.arange(len(unique_vectors))[-_NUM_PROBES:]
        for probe, permutation in zip(probes, model._orders(unique_vectors[probes])):
            footrule = np.delete(
                model._footrule(index, permutation, len(unique_vectors)), probe
            )
            nearest = np.argsort(
                np.delete(unique_vectors @ unique_vectors[probe], probe)
            )[-k:]
            depths.extend((footrule <= footrule[nearest, None]).mean(axis=1))
        return replace(model, reranked_share=float(np.quantile(depths, recall)))

    def index(self, shard: Block) -> Arrays:
        """Build each pivot's posting list: the rows whose prefix contains it, with its position."""
        pivots = self._orders(shard.matrix).ravel()
        rows, positions = np.divmod(np.argsort(pivots, kind="stable"), self.prefix)
        offsets = counts_to_offsets(np.bincount(pivots, minlength=len(self.directions)))
        return {"files": offsets, "rows": rows, "positions": positions}

    def search(self, shard: Block, index: Arrays, queries: Block, k: int) -> Hits:
        """Return exact cosine similarities for each query's top-ranked candidates."""
        size, hits = len(shard.ids), []
        depth = max(math.ceil(self.reranked_share * size), _MIN_RERANKED_PER_RESULT * k)
        shard_matrix = _rescale_rows(shard.matrix)
        query_matrix = _rescale_rows(queries.matrix)
        shard_norms = np.linalg.norm(shard_matrix, axis=1)
        query_norms = np.linalg.norm(query_matrix, axis=1)
        for query, permutation in enumerate(self._orders(queries.matrix)):
            sort_keys = self._footrule(index, permutation, size) * size + np.arange(
                size
            )
            rows = np.argpartition(sort_keys, min(depth, size - 1))[: depth + 1]
            rows = rows[shard.ids[rows] != queries.ids[query]]
            dot_products = (shard_matrix[rows] * query_matrix[query]).sum(axis=1)
            cosines = dot_products / (shard_norms[rows] * query_norms[query])
            hits.append((np.full(len(rows), query), rows, cosines))
        return Hits(*map(np.concatenate, zip(*hits)))

    def _orders(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's permutation prefix: its nearest pivots by ascending distance."""
        permutations = []
        for rows in np.array_split(
            _normalize_rows(matrix), math.ceil(len(matrix) / 1024)
        ):
            distances = -(rows @ self.directions.T)
            nearest = np.argpartition(distances, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            by_distance = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            permutations.append(np.take_along_axis(nearest, by_distance, axis=1))
        return np.vstack(permutations)

    def _footrule(
        self, index: Arrays, permutation: np.ndarray, size: int
    ) -> np.ndarray:
        """Return each row's Spearman footrule distance from ``permutation``.

        A pivot missing from a prefix is ranked just past the end of that prefix.
        """
        lengths = index["files"][permutation + 1] - index["files"][permutation]
        postings = concat_ranges(index["files"][permutation], lengths)
        max_positions = np.maximum(
            index["positions"][postings], np.repeat(np.arange(self.prefix), lengths)
        )
        overlap_scores = np.bincount(
            index["rows"][postings], 2 * (self.prefix - max_positions), size
        )
        return self.prefix * (self.prefix + 1) - overlap_scores


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to keep squared values in range without changing cosines."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
