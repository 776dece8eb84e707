"""Sharded vector search: each query block is searched against the index of every shard.

Queries and candidates may both be too large for one machine, so neither is broadcast. Each shard,
with its index, is serialized into one row, as is each query block. A task holds one of each at a
time and emits the top k per query. Vectors are hash-partitioned by id, so heavily duplicated
vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from farehouse.files.scratch import materialize
from farehouse.llm.arrays import Batches, list_lengths, mark_run_starts

SHARD_SIZE = 8192
BLOCK_SIZE = 4096
_QUERY_BATCH_SIZE = 128
_INDEX_SCHEMA = "map<string, array<int>>"

Arrays = dict[str, np.ndarray]


class Block(NamedTuple):
    """Vectors stored as matrix rows, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int) -> "Block":
        """Build a block from ``vec_id`` and ``vector`` columns, zero-padding shorter vectors."""
        rows = rows.sort_by("vec_id")
        vectors = rows["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        matrix = np.zeros((len(rows), dimensions), values.dtype)
        matrix[np.arange(dimensions) < list_lengths(vectors)[:, None]] = values
        return cls(rows["vec_id"].to_numpy(), matrix)


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, shard row indices and scores."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Vectors:
    """A materialized table with one ``vector`` per unique ``vec_id``."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame, preprocess: Callable[[Column], Column]) -> "Vectors":
        """Build from rows with an id and a finite ``embedding`` that is non-null after ``preprocess``.

        Valid rows are deduplicated by id, keeping the lexicographically greatest vector.
        """
        embedding = col("embedding").cast("array<double>")
        is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
        rows = materialize(
            df.filter(col("vec_id").isNotNull() & is_finite)
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max(preprocess(embedding)).alias("vector"))
            .filter("vector IS NOT NULL")
        )
        count, dimensions = rows.agg(F.count("*"), F.max(size("vector"))).first()
        return cls(rows, count, dimensions or 1)


def search_shards(
    candidates: Vectors,
    queries: Vectors,
    build_index: Callable[[Block], Arrays],
    search: Callable[[Block, Arrays, Block], Hits],
    k: int,
    shard_size: int,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``build_index(shard)`` builds flat integer arrays once per shard. ``search(shard, index,
    queries)`` returns scored pairs, which must include each query's best matches. Ties are broken
    by the smaller id.
    """
    dimensions = max(candidates.dimensions, queries.dimensions)
    element_type = candidates.rows.schema["vector"].dataType.elementType.simpleString()
    n_shards = max(math.ceil(candidates.count / shard_size), 1)
    n_blocks = max(math.ceil(queries.count / min(BLOCK_SIZE, shard_size)), 1)

    def partition_and_replicate(
        vectors: Vectors,
        n_partitions: int,
        n_replicas: int,
        indexer: Callable[[Block], Arrays],
    ):
        def serialize(rows: pa.Table) -> pa.Table:
            return _serialize_block(rows, dimensions, indexer)

        schema = f"part long, ids array<long>, matrix array<{element_type}>, index {_INDEX_SCHEMA}"
        partition_id = pmod(xxhash64("vec_id"), n_partitions)
        serialized = (
            vectors.rows.withColumn("part", partition_id)
            .groupBy("part")
            .applyInArrow(serialize, schema)
        )
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        return serialized.select("part", replica_id, struct("ids", "matrix", "index"))

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            for shard, block in zip(batch["candidates"], batch["queries"]):
                yield from _search_shard(shard, block, search, k)

    shards = partition_and_replicate(candidates, n_shards, n_blocks, build_index).toDF(
        "shard", "block", "candidates"
    )
    blocks = partition_and_replicate(queries, n_blocks, n_shards, lambda _: {}).toDF(
        "block", "shard", "queries"
    )
    shard_hits = shards.join(blocks.hint("merge"), ["shard", "block"]).mapInArrow(
        search_batches, f"query_id long, vec_id long, score {element_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _serialize_block(
    rows: pa.Table, dimensions: int, build_index: Callable[[Block], Arrays]
) -> pa.Table:
    block = Block.of(rows, dimensions)
    index = {
        name: values.astype(np.int32) for name, values in build_index(block).items()
    }
    return pa.table(
        {
            "part": rows["part"][:1],
            "ids": [block.ids],
            "matrix": [block.matrix.ravel()],
            "index": pa.array(
                [list(index.items())], pa.map_(pa.string(), pa.list_(pa.int32()))
            ),
        }
    )


def _deserialize_block(serialized: pa.StructScalar) -> tuple[Block, Arrays]:
    ids = serialized["ids"].values.to_numpy()
    matrix = serialized["matrix"].values.to_numpy()
    index = {
        entry[0].as_py(): entry[1].values.to_numpy()
        for entry in serialized["index"].values
    }
    return Block(ids, matrix.reshape(len(ids), -1)), index


def _search_shard(
    candidates: pa.StructScalar, queries: pa.StructScalar, search, k: int
) -> Iterator:
    (shard, index), (block, _) = _deserialize_block(candidates), _deserialize_block(
        queries
    )
    for start in range(0, len(block.ids), _QUERY_BATCH_SIZE):
        query_batch = Block(
            *(values[start : start + _QUERY_BATCH_SIZE] for values in block)
        )
        hits = search(shard, index, query_batch)
        order = np.lexsort((hits.rows, -hits.scores, hits.queries))
        is_first_hit = mark_run_starts(hits.queries[order])
        top_k = order[
            np.arange(len(order))
            - np.flatnonzero(is_first_hit)[np.cumsum(is_first_hit) - 1]
            < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_batch.ids[hits.queries[top_k]],
                "vec_id": shard.ids[hits.rows[top_k]],
                "score": hits.scores[top_k],
            }
        )
