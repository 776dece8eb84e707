"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a ``length``-byte substring of one document, and its *anchor* (minimizer) is the
minimum hash of its byte n-grams. Identical windows have the same anchor, so sharding by anchor
co-locates all copies of a window across the corpus. Consecutive windows with the same anchor are
shuffled as one *fragment*. Fragments whose anchor occurs only once are never shuffled, and
identical fragments are deduplicated before sorting. Each shard is then suffix-sorted on disk: a
window is repeated if its suffix shares a ``length``-byte prefix with that of another window.
"""

from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from farehouse.files.scratch import materialize, working_space
from farehouse.llm.arrays import (
    MAX_SLICE_BYTES,
    Batches,
    to_list_array,
    bounded_slices,
    byte_lengths,
    columns_to_numpy,
    flatten_records,
    merge_intervals,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64,
    sliding_hashes,
    sliding_minima,
    split_batches_by_size,
    find_true_runs,
    unpack_binary,
)
from farehouse.llm.corpus import Corpus, text_or_empty
from farehouse.llm.induced_sort import (
    block_slices,
    memory_map,
    sort_suffixes,
    create_spill_file,
)
from farehouse.llm.repeated_keys import FeatureExtractor, map_repeated_keys
from farehouse.operators.joins import broadcast_if_small

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 4 * 2**20

_LOCATION_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
_FRAGMENT_SCHEMA = "doc_id long, start long, anchor long, bytes binary"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CONTENTS_SCHEMA = pa.schema({"digest": pa.binary(), "size": pa.int64()})
_SEPARATOR = b"\xff"
_NO_WINDOW, _SEEN_ONCE, _REPEATED = range(3)


def remove_repeated_strings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are read as UTF-8. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries. Returns the documents with
    three added columns, which replace any existing columns of the same names:

    - ``removed``: the maximal removed spans as ``start`` and ``end`` byte offsets, ascending;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, dropping characters split by a span boundary.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with a
    null ``doc_id`` are dropped, and rows sharing one count as one document (see ``Corpus.of``).
    Empty input gives an empty result. ``shard_bytes`` sets the amount of text per sort task and
    does not affect the result.
    """
    corpus = Corpus.of(docs)
    with working_space(docs.sparkSession) as persist_result:
        fragments = _find_candidate_fragments(corpus, length)
        fragments, n_bytes = _split_skewed_anchors(fragments, length, shard_bytes)
        runs_df = _find_repeated_runs(
            fragments, length, corpus.shards_for(n_bytes, shard_bytes)
        )
        doc_runs_df = runs_df.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("runs")
        )
        removed_df = persist_result(
            doc_runs_df.mapInArrow(_merge_runs, f"doc_id long, removed {_SPANS_SCHEMA}")
        )
    annotated_df = corpus.docs_with(removed_df).withColumn(
        "removed", coalesce("removed", array().cast(_SPANS_SCHEMA))
    )
    udf_args = text_or_empty().cast("binary"), col("removed")
    return annotated_df.withColumns(
        {
            "kept_bytes": arrow_udf(_remove_byte_spans, "binary")(*udf_args),
            "kept_text": arrow_udf(_remove_text_spans, "string")(*udf_args),
        }
    )


def _anchor_lengths(length: int) -> list[int]:
    """Return the initial anchor length, then longer ones up to ``length`` to split hot anchors."""
    return sorted({max(length * percent // 100, 1) for percent in (32, 64, 96, 100)})


def _find_candidate_fragments(corpus: Corpus, length: int) -> DataFrame:
    anchor_length = _anchor_lengths(length)[0]

    def extract_anchors(
        doc_ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, starts, ends, anchors, anchor_recurs = _split_into_fragments(
            texts, length, anchor_length
        )
        locations = np.rec.fromarrays(
            [doc_ids[rows], starts, ends], dtype=_LOCATION_DTYPE
        )
        return anchors.repeat(1 + anchor_recurs), locations.repeat(1 + anchor_recurs)

    extractor = FeatureExtractor(
        extract_anchors, _LOCATION_DTYPE, per_byte=2 / (length - anchor_length + 2)
    )
    schema = "doc_id long, places array<struct<start: int, end: int, anchor: long>>"
    locations_df = materialize(
        map_repeated_keys(corpus, extractor, _group_locations_by_document, schema)
    )
    return materialize(
        corpus.texts_with(locations_df).mapInArrow(_extract_fragments, _FRAGMENT_SCHEMA)
    )


def _split_into_fragments(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into fragments so that every window belongs to exactly one.

    Returns each fragment's row, start, end and anchor, and whether the anchor recurs within the
    fragment, in which case it may contain internal repeats.
    """
    data, offsets = unpack_binary(texts, np.uint8)
    n_windows = max(len(data) - length + 1, 0)
    byte_hashes = splitmix64(np.arange(256))
    anchors = np.empty(n_windows, np.uint64)
    ends_in_anchor = np.empty(n_windows, bool)
    for block in block_slices(n_windows):
        hashes = byte_hashes.take(data[block.start : block.stop + length - 1])
        ngram_hashes = sliding_hashes(hashes, anchor_length)
        anchors[block] = sliding_minima(ngram_hashes, length - anchor_length + 1)
        ends_in_anchor[block] = ngram_hashes[length - anchor_length :] == anchors[block]
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.sort(np.concatenate([anchor_changes, offsets, start_limits]))
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    # Periodic text keeps the same anchor indefinitely; chunking it yields identical fragments.
    fragment_counts = np.where(
        boundaries[:-1] < start_limits[rows], -(-np.diff(boundaries) // length), 0
    )
    run_indices = counts_to_parent_indices(fragment_counts)
    starts = boundaries[run_indices] + length * concat_ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    ends = np.minimum(starts + length, boundaries[run_indices + 1]) + length - 1
    row_offsets = offsets[rows[run_indices]]
    anchor_hits = np.flatnonzero(ends_in_anchor)
    anchor_recurs = anchor_hits.searchsorted(
        starts, "right"
    ) < anchor_hits.searchsorted(ends - length, "right")
    return (
        rows[run_indices],
        starts - row_offsets,
        ends - row_offsets,
        splitmix64(anchors[starts]),
        anchor_recurs,
    )


def _group_locations_by_document(repeats: np.ndarray) -> pa.Table:
    repeats = repeats.take(
        np.lexsort((repeats["own"]["start"], repeats["own"]["doc_id"]))
    )
    repeats = repeats[
        mark_run_starts(repeats["own"]["doc_id"], repeats["own"]["start"])
    ]
    locations = repeats["own"]
    doc_starts = np.flatnonzero(mark_run_starts(locations["doc_id"]))
    fields = {
        "start": locations["start"],
        "end": locations["end"],
        "anchor": repeats["key"],
    }
    locations_by_doc = to_list_array(fields, np.append(doc_starts, len(locations)))
    return pa.table(
        {"doc_id": locations["doc_id"][doc_starts], "places": locations_by_doc}
    )


def _extract_fragments(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        locations, rows = flatten_records(batch["places"])
        starts, ends, anchors = columns_to_numpy(locations, "start", "end", "anchor")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts.astype(np.int64),
                "anchor": anchors,
                "bytes": _slice_texts(batch["text"], rows, starts, ends),
            }
        )


def _slice_texts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data, offsets = unpack_binary(texts, np.uint8)
    data, row_offsets = data.tobytes(), offsets[rows]
    bounds = zip((row_offsets + starts).tolist(), (row_offsets + ends).tolist())
    return pa.array([data[start:end] for start, end in bounds], pa.binary())


def _digest() -> Column:
    return unhex(md5("bytes")).alias("digest")


def _split_skewed_anchors(
    fragments: DataFrame, length: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Split anchors too large for a shard; return the fragments and the byte count left to sort.

    A common phrase in many different contexts causes skew by giving many distinct fragments the
    same anchor. These are re-split with progressively longer anchors, up to the hash of the whole
    window. The result covers the same windows as the input.
    """
    balanced_df, n_bytes = fragments.limit(0), 0
    for next_anchor_length in [*_anchor_lengths(length)[1:], None]:
        anchor_stats_df = materialize(
            fragments.groupBy(
                "anchor", xxhash64("bytes"), F.length("bytes").alias("size")
            )
            .count()
            .groupBy("anchor")
            .agg(F.sum("size").alias("load"), (F.min("count") == 1).alias("is_open"))
        )
        is_hot = (col("load") > shard_bytes) & lit(next_anchor_length is not None)
        bytes_to_sort = when(~is_hot & anchor_stats_df.is_open, anchor_stats_df.load)
        n_hot, n_balanced_bytes = anchor_stats_df.agg(
            count_if(is_hot), F.sum(bytes_to_sort)
        ).first()
        n_bytes += n_balanced_bytes or 0
        if not n_hot:
            break
        hot_anchors_df = broadcast_if_small(
            anchor_stats_df.filter(is_hot).select("anchor")
        )
        balanced_df = balanced_df.unionByName(
            fragments.join(hot_anchors_df, "anchor", "left_anti")
        )
        resplit = partial(
            _resplit_fragments, length=length, anchor_length=next_anchor_length
        )
        skewed_df = fragments.join(hot_anchors_df, "anchor", "left_semi")
        fragments = materialize(skewed_df.mapInArrow(resplit, _FRAGMENT_SCHEMA))
    return balanced_df.unionByName(fragments), n_bytes


def _resplit_fragments(batches: Batches, length: int, anchor_length: int) -> Batches:
    for batch in split_batches_by_size(batches, "bytes"):
        rows, starts, ends, anchors, _ = _split_into_fragments(
            batch["bytes"], length, anchor_length
        )
        for chunk in bounded_slices(ends - starts, 4 * MAX_SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[chunk]),
                    "start": batch["start"].to_numpy()[rows[chunk]] + starts[chunk],
                    "anchor": anchors[chunk].view(np.int64),
                    "bytes": _slice_texts(
                        batch["bytes"], rows[chunk], starts[chunk], ends[chunk]
                    ),
                }
            )


def _find_repeated_runs(fragments: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the document byte ranges covered by repeated windows. Ranges may overlap."""
    # Skip sorting anchors whose fragments all have exact duplicates; it would find no new repeats.
    needs_sort = F.min("copies").over(Window.partitionBy("shard", "anchor")) == 1
    runs_df = (
        fragments.groupBy("anchor", "bytes")
        .agg(count("*").alias("copies"))
        .withColumn("shard", pmod(xxhash64("anchor"), n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .select(_digest(), "bytes", "copies", needs_sort.alias("is_open"))
        .mapInArrow(
            partial(_search_shard, length=length), "digest binary, low long, high long"
        )
    )
    locations_df = fragments.select(_digest(), "doc_id", "start")
    return locations_df.join(materialize(runs_df).hint("merge"), "digest").selectExpr(
        "doc_id", "start + low AS start", "start + high AS end"
    )


def _search_shard(fragments: Batches, length: int) -> Batches:
    """Suffix-sort a shard's ``is_open`` fragments and yield the repeated runs of all fragments."""
    with create_spill_file() as text_file, create_spill_file() as states_file, create_spill_file() as manifest_file:
        with pa.ipc.new_stream(manifest_file, _CONTENTS_SCHEMA) as manifest_writer:
            for batch in fragments:
                duplicates = batch.filter(pc.invert(batch["is_open"]))
                sizes = byte_lengths(duplicates["bytes"]).astype(np.int64)
                yield pa.record_batch(
                    {"digest": duplicates["digest"], "low": 0 * sizes, "high": sizes}
                )
                to_sort = batch.filter(batch["is_open"])
                manifest_writer.write(
                    _spool_fragments(to_sort, length, text_file, states_file)
                )
        if not states_file.tell():
            return
        states = memory_map(states_file, np.uint8)
        _mark_repeats(*sort_suffixes(text_file, length), length, states)
        manifest_file.seek(0)
        for manifest_batch in pa.ipc.open_stream(manifest_file):
            offsets = counts_to_offsets(manifest_batch["size"].to_numpy())
            starts, ends = find_true_runs(states[: offsets[-1]] == _REPEATED)
            states, rows = (
                states[offsets[-1] :],
                np.searchsorted(offsets, starts, "right") - 1,
            )
            low, high = starts - offsets[rows], ends - offsets[rows] + length - 1
            yield pa.record_batch(
                {
                    "digest": manifest_batch["digest"].take(rows),
                    "low": low,
                    "high": high,
                }
            )


def _spool_fragments(
    batch: pa.RecordBatch, length: int, text_file: BinaryIO, states_file: BinaryIO
) -> pa.RecordBatch:
    """Append fragments and per-byte states to the spill files; return their digests and sizes."""
    sizes = byte_lengths(batch["bytes"]).astype(np.int64) + len(_SEPARATOR)
    states = np.full((len(batch), 2), _NO_WINDOW, np.uint8)
    states[:, 0] = np.where(batch["copies"].to_numpy() > 1, _REPEATED, _SEEN_ONCE)
    run_lengths = np.column_stack([sizes - length, np.full(len(batch), length)])
    states_file.write(np.repeat(states.ravel(), run_lengths.ravel()))
    text_file.write(
        _SEPARATOR.join([*batch["bytes"].to_numpy(zero_copy_only=False), b""])
    )
    return pa.record_batch([batch["digest"], sizes], _CONTENTS_SCHEMA)


def _mark_repeats(
    suffix_array: np.ndarray, lcp: np.ndarray, length: int, states: np.ndarray
) -> None:
    """Mark repeated windows by grouping adjacent suffixes that share a ``length``-byte prefix."""
    window_starts = np.zeros(0, np.int64)
    window_groups = np.zeros(0, np.int64)
    last_group_id = 0
    for block in block_slices(len(suffix_array)):
        group_ids = last_group_id + np.cumsum(lcp[block] < length)
        is_window = states[suffix_array[block]] != _NO_WINDOW
        last_group_id = group_ids[-1]
        window_starts = np.concatenate(
            [window_starts[-1:], suffix_array[block][is_window]]
        )
        window_groups = np.concatenate([window_groups[-1:], group_ids[is_window]])
        repeat_indices = np.flatnonzero(window_groups[1:] == window_groups[:-1])
        states[window_starts[repeat_indices]] = states[
            window_starts[repeat_indices + 1]
        ] = _REPEATED


def _merge_runs(batches: Batches) -> Batches:
    for batch in batches:
        runs, rows = flatten_records(batch["runs"])
        starts, ends = columns_to_numpy(runs, "start", "end")
        starts, ends = merge_intervals(rows << 32 | starts, rows << 32 | ends)
        spans = {"start": starts & 0xFFFFFFFF, "end": ends & 0xFFFFFFFF}
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "removed": to_list_array(spans, offsets)}
        )


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return _remove_spans(texts, removed, lambda segment: segment)


def _remove_text_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    cleaned_texts = _remove_spans(
        texts, removed, lambda segment: segment.decode(errors="ignore").encode()
    )
    return cleaned_texts.cast(pa.string(), safe=False)


def _remove_spans(texts: pa.Array, removed: pa.Array, clean_segment) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(removed), 0)
    cleaned_texts = []
    for text, spans in zip(
        texts.filter(has_spans).to_pylist(), removed.filter(has_spans).to_pylist()
    ):
        starts, ends = [0, *(span["end"] for span in spans)], [
            *(span["start"] for span in spans),
            None,
        ]
        cleaned_texts.append(
            b"".join(clean_segment(text[start:end]) for start, end in zip(starts, ends))
        )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
