"""Find hashed document features that occur more than once in the corpus.

There is about one feature per word, too many to shuffle as rows, so they are packed into blocks:

1. Each document batch sends one lookup per distinct key to that key's bucket. Occurrences that
   repeat within the batch are routed back to the same batch.
2. Each bucket returns the first occurrence of every key that it received from multiple batches.
3. Each batch merges the lookup results with its local repeats.

As with a map-side combine, even a hot key found in a third of all documents reaches its bucket
only once per batch. Most features are unique and go through only the first shuffle. Keys within a
bucket are compared on 32 bits, so about one unique key in 8,000 is a false positive. There are no
false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    Batches,
    pack_binary,
    mark_run_starts,
    split_batches_by_size,
    unpack_binary,
)
from farehouse.llm.corpus import Corpus

_KEYS_PER_BUCKET = 2**19
_SHUFFLE_BLOCK_SCHEMA = "bucket long, batch long, is_local boolean, records binary"


@dataclass(frozen=True)
class FeatureExtractor:
    """A feature extraction function and its record layout.

    ``extract(doc_ids, texts)`` returns well-mixed 64-bit keys and one record of dtype ``record``
    per key, in document order. Records must have a ``doc_id`` field. ``per_byte`` estimates the
    number of features per byte of text and is used only to size the buckets.
    """

    extract: Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]
    record: np.dtype
    per_byte: float

    @property
    def question(self) -> np.dtype:
        return np.dtype([("tag", "u4"), ("own", self.record)])

    @property
    def repeat(self) -> np.dtype:
        return np.dtype([("key", "i8"), ("own", self.record), ("first", self.record)])


def map_repeated_keys(
    corpus: Corpus,
    extractor: FeatureExtractor,
    map_func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_func`` to the occurrences of repeated keys in each batch of whole documents.

    Each call receives at least one occurrence, in no particular order. An occurrence has a ``key``
    (equal for equal input keys), its ``own`` record, and that key's ``first`` record in the
    document with the lowest id.
    """
    n_buckets = corpus.shards_for(corpus.n_bytes * extractor.per_byte, _KEYS_PER_BUCKET)

    def emit_lookups(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            yield from _emit_key_lookups(batch, extractor, n_buckets)

    def resolve_lookups(blocks: pa.Table) -> pa.Table:
        return _resolve_key_lookups(blocks, extractor)

    def merge_and_map(blocks: pa.Table) -> pa.Table:
        return map_func(_merge_lookup_results(blocks, extractor))

    # Sort so that a retried task produces the same batches.
    lookups_df = corpus.texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_lookups, _SHUFFLE_BLOCK_SCHEMA
    )
    results_df = lookups_df.groupBy("bucket").applyInArrow(
        resolve_lookups, _SHUFFLE_BLOCK_SCHEMA
    )
    return results_df.groupBy("batch").applyInArrow(merge_and_map, schema)


def _emit_key_lookups(
    docs: pa.RecordBatch, extractor: FeatureExtractor, n_buckets: int
) -> Batches:
    doc_ids = docs["doc_id"].to_numpy()
    hashes, records = extractor.extract(doc_ids, docs["text"])
    keys = ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    codes, distinct_keys = pd.factorize(keys)
    first_indices = np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))
    lookups = _build_records(
        extractor.question, tag=distinct_keys, own=records.take(first_indices)
    )
    bucket_ids, payloads = _partition_records(
        lookups, (distinct_keys >> 32).astype(np.min_scalar_type(n_buckets))
    )
    yield _build_shuffle_blocks(bucket_ids, doc_ids[0], False, payloads)

    repeat_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
    if len(repeat_indices):
        occurrences = records.take(repeat_indices)
        first_occurrences = records.take(first_indices[codes[repeat_indices]])
        repeats = _build_records(
            extractor.repeat,
            key=keys[repeat_indices],
            own=occurrences,
            first=first_occurrences,
        )
        passthrough_bucket = hash((int(doc_ids[0]), n_buckets)) % n_buckets
        yield _build_shuffle_blocks(
            passthrough_bucket,
            doc_ids[0],
            True,
            pack_binary(repeats, [0, len(repeats)]),
        )


def _resolve_key_lookups(blocks: pa.Table, extractor: FeatureExtractor) -> pa.Table:
    local_blocks, lookup_blocks = _split_local_and_remote(blocks)
    lookups, offsets = unpack_binary(lookup_blocks["records"], extractor.question)
    codes, _ = pd.factorize(lookups["tag"])
    repeat_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeat_indices = repeat_indices[
        np.lexsort((lookups["own"]["doc_id"][repeat_indices], codes[repeat_indices]))
    ]
    is_first = mark_run_starts(codes[repeat_indices])
    occurrences = lookups.take(repeat_indices)
    first_occurrences = lookups.take(repeat_indices[is_first][np.cumsum(is_first) - 1])
    keys = blocks["bucket"][0].as_py() << 32 | occurrences["tag"].astype(np.int64)
    repeats = _build_records(
        extractor.repeat,
        key=keys,
        own=occurrences["own"],
        first=first_occurrences["own"],
    )
    source_batch_ids = np.repeat(lookup_blocks["batch"].to_numpy(), np.diff(offsets))[
        repeat_indices
    ]
    batch_ids, payloads = _partition_records(repeats, source_batch_ids)
    result_blocks = pa.table(_build_shuffle_blocks(0, batch_ids, False, payloads))
    return pa.concat_tables([result_blocks, local_blocks.cast(result_blocks.schema)])


def _merge_lookup_results(blocks: pa.Table, extractor: FeatureExtractor) -> np.ndarray:
    local_repeats, results = (
        unpack_binary(part["records"], extractor.repeat)[0]
        for part in _split_local_and_remote(blocks)
    )
    result_indices = pd.Index(results["key"].copy()).get_indexer(local_repeats["key"])
    local_repeats = local_repeats.copy()
    has_result = result_indices >= 0
    local_repeats["first"][has_result] = results["first"][result_indices[has_result]]
    return np.concatenate(
        [local_repeats, np.delete(results, result_indices[has_result])]
    )


def _split_local_and_remote(blocks: pa.Table) -> tuple[pa.Table, pa.Table]:
    return blocks.filter(blocks["is_local"]), blocks.filter(
        pc.invert(blocks["is_local"])
    )


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields["own"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _partition_records(
    records: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(partition_ids[order]))
    return partition_ids[order[starts]], pack_binary(
        records.take(order), np.append(starts, len(order))
    )


def _build_shuffle_blocks(
    bucket_ids, batch_ids, is_local: bool, records: pa.Array
) -> pa.RecordBatch:
    n_blocks = len(records)
    return pa.record_batch(
        {
            "bucket": np.full(n_blocks, bucket_ids, np.int64),
            "batch": np.full(n_blocks, batch_ids, np.int64),
            "is_local": np.full(n_blocks, is_local),
            "records": records,
        }
    )
