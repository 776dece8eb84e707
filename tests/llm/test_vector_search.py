"""Tests that compare exact and approximate vector search with a brute-force baseline."""

import math

import numpy as np
import pytest

from farehouse.llm.impact_search import _build_impact_index, _search, top_inner_products
from farehouse.llm.permutation_index import nearest_by_cosine
from farehouse.llm.vector_shards import Block
from tests.llm.texts import make_df

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    (-50, None),
    (-100, [1.0, None]),
    (-150, [math.nan]),
    (-200, [math.inf]),
    (None, [1.0]),
]


def make_random_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate random vectors with varying norms. The last 40 are duplicates of the first."""
    rng = np.random.default_rng(count)
    matrix = rng.normal(size=(count, dimensions)) * rng.uniform(0.05, 0.4, (count, 1))
    matrix[-40:] = matrix[0]
    return matrix.astype(np.float32).astype(float)


def search(spark, search_fn, matrix: np.ndarray, **options) -> list[tuple]:
    rows = [*enumerate(matrix.tolist()), (0, matrix[0].tolist()), *INVALID_VECTORS]
    vectors_df = make_df(spark, rows, SCHEMA)
    result_df = search_fn(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, **options
    )
    return sorted(map(tuple, result_df.collect()))


def brute_force_neighbours(scores: np.ndarray) -> list[tuple]:
    return [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in range(0, len(scores), 50)
        for rank, vec_id in enumerate(
            [
                idx
                for idx in np.argsort(-scores[query_id], kind="stable")
                if idx != query_id
            ][:5],
            1,
        )
    ]


@pytest.mark.parametrize(
    "scale, shard_size", [(1, 8192), (1, 64), (0.01, 8192), (1e6, 200)]
)
def test_inner_products_are_exact(spark, scale, shard_size):
    matrix = (make_random_vectors(700, 12) * scale).astype(np.float32).astype(float)
    matrix[50] = 0
    quantized = np.floor(256 * matrix).astype(np.int64)
    actual = search(spark, top_inner_products, matrix, shard_size=shard_size)
    assert actual == brute_force_neighbours(quantized @ quantized.T)


def test_most_vectors_are_pruned_without_rescoring():
    shard = Block(
        np.arange(4000), np.floor(256 * make_random_vectors(4000, 32)).astype(np.int64)
    )
    hits = _search(
        shard, _build_impact_index(shard), Block(shard.ids[:20], shard.matrix[:20]), 5
    )
    assert len(hits.rows) < 0.03 * 20 * 4000


@pytest.mark.parametrize("shard_size", [8192, 700])
def test_recall_is_high_and_scores_are_exact(spark, shard_size):
    matrix = make_random_vectors(4000, 48)
    norms = np.linalg.norm(matrix, axis=1)
    cosines = np.round(matrix @ matrix.T / np.outer(norms, norms), 13)
    actual = search(spark, nearest_by_cosine, matrix, shard_size=shard_size)
    expected = brute_force_neighbours(cosines)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert all(abs(row[3] - cosines[row[::2]]) < 1e-12 for row in actual)
    assert [row[2] for row in actual[:5]] == list(range(3960, 3965))


def test_handles_small_input_with_short_and_zero_vectors(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [-1.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [3e38, 3e38]),
        *INVALID_VECTORS,
    ]
    vectors_df = make_df(spark, rows, SCHEMA)
    queries_df = vectors_df.filter("vec_id <= 0")
    products = (
        top_inner_products(vectors_df, queries_df, 5, shard_size=2)
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in products] == [(2, 0), (3, 0), (1, -65536)]
    cosines = nearest_by_cosine(vectors_df, queries_df, 5).orderBy("rank").collect()
    assert [(row.vec_id, round(row.score, 6)) for row in cosines] == [
        (4, 1.0),
        (1, -0.707107),
    ]


@pytest.mark.parametrize("method", [top_inner_products, nearest_by_cosine])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, method, rows):
    vectors_df = make_df(spark, rows, SCHEMA)
    assert method(vectors_df, vectors_df, 5).collect() == []
