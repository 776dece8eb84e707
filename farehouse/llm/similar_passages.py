"""Remove passages that are near duplicates of a passage in an earlier document.

Tokens are word shingles. For each of several hash functions, a document's compact windows group its
passages by MinHash. An interval join finds the passages whose MinHashes occur earlier under enough
hash functions. Each candidate is first verified by its exact Jaccard similarity with the aligned
passage in the earliest document containing each MinHash. This resolves most candidates, and a
passage that appears in a million documents costs a million matches rather than an all-pairs join.

The earliest documents may contain only parts of a passage, or contain them at a different
alignment. Unverified passages therefore fall back to a search over all passages of all earlier
documents that share the MinHash.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farehouse.files.scratch import materialize, working_space
from farehouse.llm.arrays import (
    MAX_SLICE_BYTES,
    Batches,
    to_list_array,
    bounded_slices,
    columns_to_numpy,
    flatten_records,
    merge_intervals,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_binary,
    concat_ranges,
    splitmix64,
    split_batches_by_size,
    find_true_runs,
    unpack_binary,
    rebatch_by_key,
)
from farehouse.llm.compact_windows import (
    build_compact_windows,
    find_covered_intervals,
    intersect_intervals,
    merge_intervals_by_group,
    sliding_jaccard,
)
from farehouse.llm.corpus import Corpus, text_or_empty
from farehouse.llm.passage_search import find_sources
from farehouse.llm.repeated_keys import FeatureExtractor, map_repeated_keys
from farehouse.llm.words import SHINGLE_WORDS, WORD_PATTERN, shingle_sequences

_WINDOW_DTYPE = np.dtype(
    [("doc_id", "i8"), ("centre", "i4"), ("first", "u2"), ("last", "u2")]
)
_MATCH_SCHEMA = "doc_id long, start long, count long, source_id long, source_start long"
_CANDIDATE_OR_WINDOW_SCHEMA = f"{_MATCH_SCHEMA}, key long"
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, source_id: long, source_start: long>>"
)
_STARTS_PER_CANDIDATE = 1024
_RUNS_PER_TILE_SIDE = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate passages of ``words`` words.

    A pair is verified if at least ``agreeing`` of ``hashes`` MinHashes match. With the defaults,
    recall is 97% for pairs exactly at the threshold and 100% for exact duplicates. This also holds
    for passages that contain repeated shingles, because every alignment is tried.
    """

    words: int = 50
    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 8
    agreeing: int = 4

    @property
    def width(self) -> int:
        """Number of tokens in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def searched_hashes(self) -> int:
        """Number of hash functions to search to find every pair with enough matching MinHashes."""
        return self.hashes - self.agreeing + 1


def remove_similar_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove passages that are near duplicates of one in a document with a smaller ``doc_id``.

    Returns the documents with two added columns, replacing any existing ones of the same names:

    - ``passages``: ascending word ranges ``[start, end)``, each with the ``source_id`` and
      ``source_start`` that it duplicates; ranges from different sources may overlap;
    - ``kept_text``: the text with these words and their trailing whitespace removed.

    The earliest document keeps its passage, even among exact duplicates, and duplicates within a
    document are kept. Null texts are treated as empty, and texts shorter than a passage are
    unchanged. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``
    (see ``Corpus.of``). Empty input gives an empty result.
    """
    corpus = Corpus.of(docs)
    with working_space(docs.sparkSession) as materialize_result:
        candidates, windows = _find_candidates_and_windows(corpus, likeness)
        verified = _verify_candidates(corpus, candidates, likeness)
        matches = verified.unionByName(
            _search_unverified_passages(corpus, windows, verified, likeness)
        )
        match_list = collect_list(struct("start", "count", "source_id", "source_start"))
        passages = materialize_result(
            matches.groupBy("doc_id")
            .agg(match_list.alias("matches"))
            .mapInArrow(
                partial(_merge_matches_into_passages, words=likeness.words),
                f"doc_id long, passages {_PASSAGES_SCHEMA}",
            )
        )
    annotated_docs = corpus.docs_with(passages).withColumn(
        "passages", coalesce("passages", array().cast(_PASSAGES_SCHEMA))
    )
    kept_text = arrow_udf(_remove_passages, "binary")(
        text_or_empty().cast("binary"), "passages"
    )
    return annotated_docs.withColumn("kept_text", kept_text.cast("string"))


def _find_candidates_and_windows(
    corpus: Corpus, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidates and windows, both as runs of ``count`` passages beginning at ``start``.

    A candidate is aligned with a run in a source document. A window has a repeated MinHash as its
    ``key`` and the earliest document containing that MinHash as its ``source_id``.
    """
    windows_per_byte = 2 * likeness.hashes / likeness.width / 6
    extractor = FeatureExtractor(
        partial(_windows, likeness=likeness), _WINDOW_DTYPE, windows_per_byte
    )

    def build_runs(repeats: np.ndarray) -> pa.Table:
        tables = [
            _join_intervals(repeats, likeness),
            _extract_repeated_windows(repeats),
        ]
        return pa.concat_tables(tables, promote_options="default")

    runs = materialize(
        map_repeated_keys(corpus, extractor, build_runs, _CANDIDATE_OR_WINDOW_SCHEMA)
    )
    return runs.filter("key IS NULL").drop("key"), runs.filter("key IS NOT NULL").drop(
        "source_start"
    )


def _windows(doc_ids: np.ndarray, texts: pa.Array, likeness: SimilarityConfig):
    """Return each window's MinHash and record; ``first`` and ``last`` count back from the centre.

    Keys from the first ``searched_hashes`` hash functions are odd, and all others are even.
    """
    tokens, offsets = shingle_sequences(texts, likeness.shingle_words)
    windows_per_hash = []
    for hash_index, multiplier in enumerate(splitmix64(np.arange(likeness.hashes)) | 1):
        hashes = tokens * multiplier
        windows = build_compact_windows(hashes, offsets, likeness.width)
        keys = splitmix64(hashes[windows.centre]) << 1 | (
            hash_index < likeness.searched_hashes
        )
        windows_per_hash.append((keys, *windows))
    keys, first, last, centre = map(np.concatenate, zip(*windows_per_hash))
    rows = counts_to_parent_indices(np.diff(offsets))[centre]
    fields = [doc_ids[rows], centre - offsets[rows], centre - first, centre - last]
    order = np.argsort(rows.astype(np.min_scalar_type(len(doc_ids))), kind="stable")
    return keys[order], np.rec.fromarrays(fields, dtype=_WINDOW_DTYPE).take(order)


def _extract_repeated_windows(repeats: np.ndarray) -> pa.Table:
    repeats = repeats.take(np.argsort(repeats["own"]["doc_id"], kind="stable"))
    windows = repeats["own"]
    return pa.table(
        {
            "doc_id": windows["doc_id"].copy(),
            "start": windows["centre"].astype(np.int64) - windows["first"],
            "count": windows["first"].astype(np.int64) - windows["last"] + 1,
            "source_id": repeats["first"]["doc_id"].copy(),
            "key": repeats["key"].copy(),
        }
    )


def _join_intervals(repeats: np.ndarray, likeness: SimilarityConfig) -> pa.Table:
    repeats = repeats.take(np.flatnonzero(repeats["own"] != repeats["first"]))
    windows = repeats["own"]
    source_windows = repeats["first"]
    centre = windows["centre"].astype(np.int64)
    starts = centre - windows["first"]
    ends = centre - windows["last"] + 1
    shifts = source_windows["centre"] - centre
    # Offset each document into a disjoint range so intervals never overlap across documents.
    doc_offsets = np.unique(windows["doc_id"], return_inverse=True)[1] << 32
    covered = find_covered_intervals(
        doc_offsets + starts, doc_offsets + ends, likeness.agreeing
    )

    rows, starts, ends = merge_intervals_by_group(
        (doc_offsets, source_windows["doc_id"], shifts), starts, ends
    )
    indices, starts, ends = intersect_intervals(
        doc_offsets[rows] + starts, doc_offsets[rows] + ends, covered
    )
    n_chunks = -((starts - ends) // _STARTS_PER_CANDIDATE)
    rows = rows[indices].repeat(n_chunks)
    ends = ends.repeat(n_chunks)
    starts = starts.repeat(n_chunks) + _STARTS_PER_CANDIDATE * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    counts = np.minimum(ends - starts, _STARTS_PER_CANDIDATE)
    return pa.table(
        {
            "doc_id": windows["doc_id"][rows],
            "start": starts - doc_offsets[rows],
            "count": counts,
            "source_id": source_windows["doc_id"][rows],
            "source_start": starts - doc_offsets[rows] + shifts[rows],
        }
    )


def _verify_candidates(
    corpus: Corpus, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the runs of passages that meet the Jaccard threshold at their candidate alignment."""
    run_cols = ["doc_id", "start", "count"]
    source_cols = ["source_id", "source_start", "count"]
    runs = candidates.select(run_cols).union(candidates.select(source_cols))
    with working_space(candidates.sparkSession) as materialize_result:
        excerpts = materialize(_add_tokens(corpus, runs, likeness))
        pairs = candidates.join(
            excerpts.toDF(*source_cols, "source_tokens"), source_cols
        ).join(excerpts, run_cols)
        return materialize_result(
            pairs.mapInArrow(partial(_verify_batches, likeness=likeness), _MATCH_SCHEMA)
        )


def _add_tokens(
    corpus: Corpus, runs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Deduplicate the runs and append a ``tokens`` column. The first column must be ``doc_id``."""
    distinct_runs = collect_set(struct(*runs.columns[1:]))
    runs_per_doc = materialize(
        runs.groupBy("doc_id").agg(distinct_runs.alias("wanted"))
    )
    schema = runs.withColumn("tokens", lit(None).cast("binary")).schema
    return corpus.texts_with(runs_per_doc).mapInArrow(
        partial(_extract_run_tokens, likeness=likeness), schema
    )


def _extract_run_tokens(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield each requested run's tokens, padding out-of-bounds positions with non-matching ones."""
    for batch in split_batches_by_size(batches, "text"):
        tokens, offsets = shingle_sequences(batch["text"], likeness.shingle_words)
        runs, rows = flatten_records(batch["wanted"])
        starts, counts = columns_to_numpy(runs, "start", "count")
        lengths = counts + likeness.width - 1
        for chunk in bounded_slices(lengths, MAX_SLICE_BYTES // 4):
            row, length = rows[chunk], lengths[chunk]
            positions = concat_ranges(offsets[row] + starts[chunk], length)
            clipped = positions.clip(
                offsets[row].repeat(length), (offsets[row + 1] - 1).repeat(length)
            )
            excerpts = tokens[clipped].astype(np.uint32) + (positions - clipped).astype(
                np.uint32
            )
            packed_tokens = pack_binary(excerpts, counts_to_offsets(length))
            columns = [batch["doc_id"].take(row), *runs[chunk].columns, packed_tokens]
            yield pa.record_batch(columns, ["doc_id", *runs.column_names, "tokens"])


def _verify_batches(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in split_batches_by_size(batches, "tokens"):
        tokens, offsets = unpack_binary(batch["tokens"], np.uint32)
        source_tokens, _ = unpack_binary(batch["source_tokens"], np.uint32)
        counts = batch["count"].to_numpy()
        starts = concat_ranges(offsets[:-1], counts)
        similarities = sliding_jaccard(tokens, source_tokens, likeness.width)
        is_cross_doc = np.not_equal(
            *columns_to_numpy(batch, "doc_id", "source_id")
        ).repeat(counts)
        is_match = (similarities[starts] >= likeness.threshold) & is_cross_doc
        is_verified = np.zeros(len(tokens), bool)
        is_verified[starts] = is_match
        run_starts, run_ends = find_true_runs(is_verified)
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["start"].to_numpy()[rows] + run_starts - offsets[rows],
                "count": run_ends - run_starts,
                "source_id": batch["source_id"].take(rows),
                "source_start": batch["source_start"].to_numpy()[rows]
                + run_starts
                - offsets[rows],
            }
        )


def _search_unverified_passages(
    corpus: Corpus, windows: DataFrame, verified: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find the earliest match, if any, for each unverified passage with enough equal MinHashes."""
    run_cols = ["doc_id", "start", "count"]
    later_windows = windows.filter("doc_id > source_id").select(*run_cols, "key")
    query_runs = materialize(
        later_windows.unionByName(verified.select(run_cols), allowMissingColumns=True)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_find_unverified_windows, agreeing=likeness.agreeing),
            later_windows.schema,
        )
        .filter("key % 2 = 1")
    )
    query_keys = materialize(
        query_runs.groupBy("key").agg(F.max("doc_id").alias("last_id"))
    )
    source_runs = windows.join(query_keys.hint("shuffle_hash"), "key").filter(
        "doc_id < last_id"
    )
    runs = materialize(
        query_runs.withColumn("asks", lit(True)).union(
            source_runs.select(*run_cols, "key", lit(False))
        )
    )
    search = partial(find_sources, width=likeness.width, threshold=likeness.threshold)
    hits = (
        _add_tokens(corpus, _partition_into_tiles(runs), likeness)
        .repartition(corpus.shards_for(runs.count(), 8 * _RUNS_PER_TILE_SIDE), "tile")
        .sortWithinPartitions("tile", "doc_id", "start", "asks")
        .mapInArrow(
            search, "doc_id long, start long, source_id long, source_start long"
        )
    )
    earliest_source = F.min(struct("source_id", "source_start")).alias("source")
    matches = hits.groupBy("doc_id", "start").agg(earliest_source)
    return matches.select(
        "doc_id", "start", lit(1).cast("long").alias("count"), "source.*"
    )


def _find_unverified_windows(batches: Batches, agreeing: int) -> Batches:
    """Yield the window segments covered by at least ``agreeing`` windows but by no verified run.

    Verified runs are the input rows with a null ``key``.
    """
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_ids, starts, counts = columns_to_numpy(batch, "doc_id", "start", "count")
        doc_offsets = np.unique(doc_ids, return_inverse=True)[1] << 32
        starts, ends = doc_offsets + starts, doc_offsets + starts + counts
        is_verified = np.asarray(batch["key"].is_null())
        verified_starts, verified_ends = merge_intervals(
            starts[is_verified], ends[is_verified]
        )
        gaps = np.append(-1, verified_ends), np.append(verified_starts, ends.max() + 1)
        rows = np.flatnonzero(~is_verified)
        starts, ends = starts[rows], ends[rows]
        for intervals in (gaps, find_covered_intervals(starts, ends, agreeing)):
            indices, starts, ends = intersect_intervals(starts, ends, intervals)
            rows = rows[indices]
        columns = [
            doc_ids[rows],
            starts - doc_offsets[rows],
            ends - starts,
            batch["key"].take(rows),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "count", "key"])


def _partition_into_tiles(runs: DataFrame) -> DataFrame:
    """Salt each ``key`` into bounded tiles so that every query/source pair shares exactly one."""
    is_query = col("asks")
    grid_sizes = runs.groupBy("key").agg(
        ceil(count_if(is_query) / _RUNS_PER_TILE_SIDE).alias("rows"),
        ceil(count_if(~is_query) / _RUNS_PER_TILE_SIDE).alias("columns"),
    )
    skewed_keys = grid_sizes.filter((col("rows") > 1) | (col("columns") > 1))
    tiled = runs.join(materialize(skewed_keys), "key", "left").fillna(
        1, ["rows", "columns"]
    )
    for axis, is_salted in (("rows", is_query), ("columns", ~is_query)):
        hashed_salt = array(pmod(xxhash64("doc_id", "start"), axis))
        salts = when(is_salted, hashed_salt).otherwise(sequence(lit(0), col(axis) - 1))
        tiled = tiled.withColumn(axis, explode(salts))
    tile = xxhash64("key", "rows", "columns").alias("tile")
    return tiled.select("doc_id", "start", "count", "asks", tile)


def _merge_matches_into_passages(batches: Batches, words: int) -> Batches:
    for batch in batches:
        matches, doc_indices = flatten_records(batch["matches"])
        starts, counts, source_ids, source_starts = columns_to_numpy(
            matches, *matches.column_names
        )
        shifts = source_starts - starts
        ends = starts + counts + words - 1
        rows, starts, ends = merge_intervals_by_group(
            (doc_indices, source_ids, shifts), starts, ends
        )
        order = np.lexsort((starts, doc_indices[rows]))
        rows, starts = rows[order], starts[order]
        passages = {
            "start": starts,
            "end": ends[order],
            "source_id": source_ids[rows],
            "source_start": np.maximum(starts + shifts[rows], 0),
        }
        offsets = np.searchsorted(doc_indices[rows], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "passages": to_list_array(passages, offsets)}
        )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    has_passages = pc.greater(pc.list_value_length(passages), 0)
    pattern = f"({WORD_PATTERN})".encode()
    kept_texts = []
    for text, doc_passages in zip(
        texts.filter(has_passages).to_pylist(), passages.filter(has_passages)
    ):
        bounds = (
            doc_passages.values.field(name).to_numpy() for name in ("start", "end")
        )
        starts, ends = merge_intervals(*bounds)
        parts = re.split(pattern, text)
        for start, end in zip(starts[::-1], ends[::-1]):
            del parts[2 * start + 1 : 2 * end + 1]
        kept_texts.append(b"".join(parts))
    return pc.replace_with_mask(texts, has_passages, pa.array(kept_texts, texts.type))
