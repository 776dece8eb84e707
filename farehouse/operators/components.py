"""Connected components using iterative graph contraction."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from farehouse.files.scratch import materialize
from farehouse.operators.joins import join_lookup_table

_EDGE_COLUMNS = ("node", "neighbour")


def aggregate_components(
    nodes: DataFrame, edges: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row per connected component, aggregating node attributes with ``agg_exprs``.

    ``nodes`` has a unique integer ``node`` column. ``edges`` is undirected and has ``node`` and
    ``neighbour`` columns. Each expression in ``agg_exprs`` must be aliased to its input column and
    be safe to reapply to partial results, like sum, min and max.
    """
    for labels in _iter_contractions(edges):
        nodes = (
            nodes.join(labels, "node", "left")
            .groupBy(coalesce("name", "node").alias("node"))
            .agg(*agg_exprs)
        )
    return nodes


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with the minimum node ID of its component as ``lowest``."""
    contractions = _iter_contractions(edges)
    labels = next(
        contractions, edges.select("node", col("node").alias("name")).limit(0)
    )
    for next_labels in contractions:
        joined_df = labels.join(next_labels.toDF("name", "newer"), "name", "left")
        labels = joined_df.select("node", coalesce("newer", "name").alias("name"))
    labels = materialize(labels)
    min_node_ids = labels.groupBy("name").agg(F.min("node").alias("lowest"))
    return join_lookup_table(labels, min_node_ids, ["name"]).select("node", "lowest")


def _iter_contractions(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a mapping from ``node`` to its new label (``name``) per iteration until no edges remain.

    In each iteration, a node is labelled with the lowest-hash node reachable within one Arrow batch
    of edges, and nodes with the same label are merged. Direct neighbours are always reachable, so
    the iteration count is at worst logarithmic in the size of the largest component (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Two or three iterations
    suffice when neighbours have nearby IDs. Large components shrink instead of causing join skew.
    """
    edges = materialize(edges.select(*_EDGE_COLUMNS).orderBy(*_EDGE_COLUMNS))
    for iteration in count():
        if edges.isEmpty():
            return
        labels = materialize(_choose_node_labels(edges, iteration))
        yield labels
        edges = materialize(_relabel_edges(edges, labels))


def _choose_node_labels(edges: DataFrame, iteration: int) -> DataFrame:
    # Nested so that it is pickled by value and workers do not need to import this package.
    def label_batch_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints, endpoint_hashes = np.array(batch.columns).reshape(2, -1)
            hashes, first_indices, inverse = np.unique(
                endpoint_hashes, return_index=True, return_inverse=True
            )
            pairs = inverse.reshape(2, -1)
            root = np.arange(len(hashes))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            node_ids = endpoints[first_indices]
            yield pa.record_batch(
                {"node": node_ids, "name": node_ids[root], "hash": hashes[root]}
            )

    # xxhash64 is bijective on a single 64-bit integer, so node hashes cannot collide.
    hashed_edges = edges.withColumns(
        {f"{column}_hash": xxhash64(lit(iteration), column) for column in _EDGE_COLUMNS}
    )
    candidate_labels = hashed_edges.mapInArrow(
        label_batch_components, "node long, name long, hash long"
    )
    return candidate_labels.groupBy("node").agg(min_by("name", "hash").alias("name"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for column in _EDGE_COLUMNS:
        edges = (
            edges.join(labels.toDF(column, "name"), column)
            .drop(column)
            .withColumnRenamed("name", column)
        )
    return edges.filter("node != neighbour").distinct()
