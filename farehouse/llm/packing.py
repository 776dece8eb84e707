"""Pack documents into training sequences so that related texts share a context window.

Texts are tokenised once, and the tokens are reused as the terms of a BM25 index with corpus-wide
document frequencies. The corpus is partitioned into roughly equal shards that co-locate documents
with the same min-hash term. Within a shard, the first document of a window is its seed: the index
returns its unpacked neighbours by descending score until the window is full. The document that
overflows seeds the next window, so only the last sequence of a shard needs padding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, pmod, xxhash64

from farehouse.files.scratch import materialize
from farehouse.llm.arrays import (
    MAX_SLICE_BYTES,
    Batches,
    bounded_slices,
    columns_to_numpy,
    count_pairs,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_binary,
    concat_ranges,
    splitmix64,
    split_batches_by_size,
    unpack_binary,
)
from farehouse.llm.bpe import Vocabulary
from farehouse.llm.corpus import Corpus

SEQUENCE_LENGTH = 4096
SHARD_TOKENS = 2**21

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_DENSE_TERM_FRACTION = 1 / 16


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Append ``eos_id`` to each document and pack its chunks into sequences of ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous
    from 0) and ``relevance`` (the document's BM25 score for the seed that retrieved it, null for
    the first document of a shard). Every token belongs to exactly one chunk.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Ties
    go to the smaller ``doc_id``. Rows with a null ``doc_id`` are dropped, duplicate ids count once
    (see ``Corpus.of``), and other columns are ignored. Empty input returns no rows.
    """
    dtype = np.min_scalar_type(max(vocabulary.size, eos_id))

    def tokenise(batches: Batches) -> Batches:
        return _tokenise(batches, vocabulary, eos_id, dtype)

    schema = "doc_id long, doc_tokens long, topic int, ids binary"
    tokens = materialize(Corpus.of(docs).texts.mapInArrow(tokenise, schema))
    topics = _Topics.of(tokens)
    bm25 = _Bm25.of(tokens, dtype, max(vocabulary.size, eos_id + 1), topics)

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("doc_id"), dtype, bm25, window)

    return (
        topics.with_shards(tokens, shard_tokens)
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            "doc_id long, start long, length long, ids binary, doc_tokens long, "
            "sequence_id long, offset long, relevance double",
        )
    )


def _tokenise(
    batches: Batches, vocabulary: Vocabulary, eos_id: int, dtype: np.dtype
) -> Batches:
    encode = vocabulary.coder()
    terms = np.arange(max(vocabulary.size, eos_id + 1))
    terms_by_hash = np.lexsort((splitmix64(terms), terms == eos_id)).astype(np.int32)
    hash_rank = np.argsort(terms_by_hash).astype(dtype)
    for batch in split_batches_by_size(batches, "text"):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids.astype(dtype), offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "topic": terms_by_hash[
                    np.minimum.reduceat(hash_rank.take(ids), offsets[:-1])
                ],
                "ids": pack_binary(ids, offsets),
            }
        )


@dataclass(frozen=True)
class _Topics:
    """Document and token counts per min-hash term, with at most one entry per vocabulary token."""

    topic: np.ndarray
    docs: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, tokens: DataFrame) -> "_Topics":
        totals = tokens.groupBy("topic").agg(count("*"), F.sum("doc_tokens")).toArrow()
        return cls(*columns_to_numpy(totals.sort_by("topic"), *totals.column_names))

    def with_shards(self, tokens: DataFrame, shard_tokens: int) -> DataFrame:
        """Assign shards as equal ranges of the cumulative token count, splitting skewed topics."""
        starts = counts_to_offsets(self.tokens)
        total_tokens = max(int(starts[-1]), 1)
        topic_ranges = pa.table(
            {"topic": self.topic, "begin": starts[:-1], "extent": self.tokens}
        )
        position = col("begin") + pmod(xxhash64("doc_id"), "extent")
        shard = floor(position / total_tokens * math.ceil(total_tokens / shard_tokens))
        joined = tokens.join(
            broadcast(tokens.sparkSession.createDataFrame(topic_ranges)), "topic"
        )
        return joined.select(shard.alias("shard"), "doc_id", "ids")


@dataclass(frozen=True)
class _Bm25:
    """Corpus-wide statistics for BM25 scoring."""

    idf: np.ndarray
    mean_length: float

    @staticmethod
    def of(tokens: DataFrame, dtype: np.dtype, size: int, topics: _Topics) -> "_Bm25":
        def count_documents(batches: Batches) -> Batches:
            counts = np.zeros(size, np.int64)
            for batch in split_batches_by_size(batches, "ids"):
                ids, offsets = unpack_binary(batch["ids"], dtype)
                _, terms, _ = count_pairs(
                    counts_to_parent_indices(np.diff(offsets)), ids
                )
                counts += np.bincount(terms, minlength=size)
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "docs": counts[counts > 0]}
            )

        partial_counts = tokens.select("ids").mapInArrow(
            count_documents, "term long, docs long"
        )
        total_counts = (
            partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
        )
        doc_freqs = np.bincount(
            *columns_to_numpy(total_counts, "term", "docs"), minlength=size
        )
        n_docs = max(int(topics.docs.sum()), 1)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return _Bm25(idf.astype(np.float32), topics.tokens.sum() / n_docs)

    def postings(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (document, term, weight) postings, one per document and unique term."""
        offsets = counts_to_offsets(lengths)
        for batch in bounded_slices(lengths, MAX_SLICE_BYTES // 8):
            tokens = ids[offsets[batch.start] : offsets[batch.stop]]
            docs, terms, term_freqs = count_pairs(
                batch.start + counts_to_parent_indices(lengths[batch]), tokens
            )
            length_norm = _K1 * (1 - _B + _B * lengths[docs] / self.mean_length)
            weights = (
                self.idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
            )
            yield docs.astype(np.int32), terms.astype(ids.dtype), weights.astype(
                np.float32
            )


class _ShardIndex:
    """Inverted index over one shard. Posting lists of common terms are stored as dense rows."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, bm25: _Bm25):
        docs, terms, weights = map(np.concatenate, zip(*bm25.postings(ids, lengths)))
        self._terms = terms
        self._term_offsets = counts_to_offsets(np.bincount(docs))

        doc_freqs = np.bincount(terms)
        is_common = doc_freqs > _DENSE_TERM_FRACTION * len(lengths)
        self._row_of = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._rows = np.zeros((is_common.sum(), len(lengths)), np.float32)
        dense = np.flatnonzero(is_common[terms])
        sparse = np.flatnonzero(~is_common[terms])
        self._rows[self._row_of[terms[dense]], docs[dense]] = weights[dense]

        sparse = sparse[np.argsort(terms[sparse], kind="stable")]
        self._list_sizes = np.where(is_common, 0, doc_freqs)
        self._list_starts = counts_to_offsets(self._list_sizes)
        self._docs = docs[sparse]
        self._weights = weights[sparse]

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed's distinct terms as the query."""
        terms = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        rows = self._row_of[terms]
        scores = self._rows.take(rows[rows >= 0], axis=0).sum(axis=0)
        postings = concat_ranges(self._list_starts[terms], self._list_sizes[terms])
        return scores + np.bincount(
            self._docs[postings], self._weights[postings], len(scores)
        )


def _fill_sequences(
    index: _ShardIndex, lengths: np.ndarray, window: int
) -> Iterator[tuple]:
    """Yield each document's index and its score for the current seed, in packing order."""
    remaining = np.arange(1, len(lengths))
    seed = 0
    n_tokens = lengths[0]
    yield seed, None
    while len(remaining):
        scores = index.scores(seed)[remaining]
        n_tokens = n_tokens % window
        ranking = np.argsort(-scores, kind="stable")[:window]
        end_offsets = n_tokens + np.cumsum(lengths[remaining[ranking]])
        selected = ranking[: np.searchsorted(end_offsets, window) + 1]
        yield from zip(remaining[selected].tolist(), scores[selected].tolist())
        seed = remaining[selected[-1]]
        n_tokens = end_offsets[len(selected) - 1]
        remaining = np.delete(remaining, selected)


def _pack_shard(shard: pa.Table, dtype: np.dtype, bm25: _Bm25, window: int) -> pa.Table:
    ids, offsets = unpack_binary(shard["ids"], dtype)
    lengths = np.diff(offsets)
    order, relevance = zip(
        *_fill_sequences(_ShardIndex(ids, lengths, bm25), lengths, window)
    )
    shard = shard.take(list(order))
    token_stream, offsets = unpack_binary(shard["ids"], dtype)
    boundaries = np.union1d(offsets, np.arange(0, len(token_stream), window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": pack_binary(token_stream.astype("<u4"), boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": shard["shard"][0].as_py() << 32 | starts // window,
            "offset": starts % window,
            "relevance": pa.array(relevance, pa.float64()).take(doc_indices),
        }
    )
