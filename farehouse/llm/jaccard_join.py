"""Exact Jaccard similarity self-join on word shingles that shares work between similar sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017), using both of its skipping techniques:

- Highly similar sets are grouped into a family of bounded size, stored as a leader plus a delta per
  member. A member's overlaps are derived from the leader's (``set_families``).
- Candidate family pairs come from an inverted index on their members' rarest shingles. Each posting
  list is split into blocks by set size and sorted by position. A probe skips the rest of a block at
  the first entry whose position in its set is too late to reach the threshold.

Before the join, sets that share too few shingles with the rest of the corpus are pruned, and
identical sets are deduplicated. Links are counted and reduced to a spanning forest locally, so
document pairs are never shuffled. Family assignment affects performance, never the result.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from farehouse.files.scratch import materialize, working_space
from farehouse.llm.arrays import (
    Batches,
    columns_to_numpy,
    count_pairs,
    counts_to_parent_indices,
    pack_binary,
    concat_ranges,
    mark_run_starts,
    split_batches_by_size,
    rebatch_by_key,
)
from farehouse.llm.corpus import Corpus
from farehouse.llm.repeated_keys import FeatureExtractor, map_repeated_keys
from farehouse.llm.set_families import FAMILY_SCHEMA, Family, form_families
from farehouse.llm.words import SHINGLE_WORDS, shingle_sets
from farehouse.operators.components import find_connected_components
from farehouse.operators.joins import broadcast_if_small

SIMILARITY_THRESHOLD = 0.75
MAX_FAMILY_SIZE = 256

_POSTING_DTYPE = np.dtype([("doc_id", "i8")])
_LINK_SCHEMA = "set_id long, root long, n_links long"


def link_similar(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    family_size: int = MAX_FAMILY_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to ``threshold``. ``n_links`` counts the linked documents, including exact duplicates, and
    ``component_id`` is the smallest id in the connected component. Shingles are compared by 64-bit
    hashes of their words, with A-Z lower-cased.

    A text shorter than ``shingle_words`` words yields one shingle. A null or blank text has no
    shingles and no links. Rows with a null ``doc_id`` are dropped, duplicate ids count once (see
    ``Corpus.of``), and other columns are ignored. Empty input returns no rows. ``family_size``
    limits both the sets per family and the families of a posting list compared in one step.
    """
    return _build_similarity_graph(
        Corpus.of(docs), threshold, shingle_words, family_size
    )


def deduplicate_by_component(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the document with the smallest id in each ``link_similar`` component, unchanged."""
    corpus = Corpus.of(docs)
    graph = _build_similarity_graph(corpus, threshold, shingle_words, MAX_FAMILY_SIZE)
    duplicate_ids = graph.where("doc_id != component_id").select("doc_id")
    return corpus.docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _build_similarity_graph(
    corpus: Corpus, threshold: float, shingle_words: int, family_size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with working_space(corpus.docs.sparkSession) as persist_result:
        sets = _build_candidate_sets(corpus, min_similarity, shingle_words)
        distinct_sets = materialize(
            sets.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        )
        families = _group_into_families(sets, distinct_sets, family_size)
        links = _compute_links(
            families,
            _find_candidate_pairs(families, min_similarity, family_size),
            min_similarity,
        )
        edges = links.where("set_id != root").selectExpr(
            "root AS node", "set_id AS neighbour"
        )
        components = (
            distinct_sets.join(links.groupBy("set_id").sum("n_links"), "set_id", "left")
            .join(
                find_connected_components(edges).toDF("set_id", "lowest"),
                "set_id",
                "left",
            )
            .select(
                "digest",
                coalesce("lowest", "set_id").alias("component_id"),
                (zeroifnull("sum(n_links)") + col("copies") - 1).alias("n_links"),
            )
        )
        return persist_result(
            sets.join(
                broadcast_if_small(materialize(components)), "digest", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                zeroifnull("n_links").alias("n_links"),
            )
        )


def _build_candidate_sets(
    corpus: Corpus, least: Fraction, shingle_words: int
) -> DataFrame:
    """Return each document's set size, plus its shingles if enough occur in other documents."""

    def extract_postings(
        doc_ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = shingle_sets(texts, shingle_words)
        return shingles, np.repeat(doc_ids, np.diff(offsets)).view(_POSTING_DTYPE)

    def shingle_and_prune(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            n_shared = batch["n_shared"].fill_null(0).to_numpy()
            is_pruned = (n_shared * least.denominator < sizes * least.numerator) | (
                sizes == 0
            )
            packed_shingles = pack_binary(shingles, offsets).take(
                pa.array(np.arange(len(batch)), mask=is_pruned)
            )
            columns = [
                batch["doc_id"],
                sizes,
                batch["low"],
                batch["high"],
                packed_shingles,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "low", "high", "shingles"]
            )

    extractor = FeatureExtractor(extract_postings, _POSTING_DTYPE, per_byte=1 / 6)
    schema = "doc_id long, n_shared long, low long, high long"
    shared_stats = materialize(
        map_repeated_keys(corpus, extractor, _summarize_shared_shingles, schema)
    )
    sets = corpus.texts_with(shared_stats, "left").mapInArrow(
        shingle_and_prune,
        "doc_id long, n_shingles long, low long, high long, shingles binary",
    )
    return materialize(sets.withColumn("digest", unhex(sha2("shingles", 256))))


def _summarize_shared_shingles(repeats: np.ndarray) -> pa.Table:
    """Return each document's shared shingle count and two min-hashes to group near duplicates."""
    keys = pa.table({"doc_id": repeats["own"]["doc_id"], "key": repeats["key"]})
    stats = keys.group_by("doc_id", use_threads=False).aggregate(
        [("key", "count"), ("key", "min"), ("key", "max")]
    )
    return stats.rename_columns(
        {"key_count": "n_shared", "key_min": "low", "key_max": "high"}
    )


def _group_into_families(
    sets: DataFrame, distinct_sets: DataFrame, family_size: int
) -> DataFrame:
    """Group sets into families, sorting by min-hash to make near duplicates adjacent.

    Range partitioning splits the largest groups.
    """
    representatives = broadcast_if_small(distinct_sets.select("set_id", "copies"))
    members = sets.selectExpr("doc_id AS set_id", "low", "high", "shingles").join(
        representatives, "set_id"
    )
    sorted_members = members.orderBy("low", "high", "set_id")
    schema = f"family long, members int, sets {FAMILY_SCHEMA}"
    return materialize(
        sorted_members.mapInArrow(partial(form_families, size=family_size), schema)
    )


def _find_candidate_pairs(
    families: DataFrame, least: Fraction, bucket_size: int
) -> DataFrame:
    """Return pairs of different families (``family``, ``other``) whose sets may be linked."""
    family_shingles = families.select(
        "family", explode("sets.shingles").alias("shingle")
    )
    shingle_counts = family_shingles.groupBy("shingle").agg(count("*").alias("holders"))
    shared_shingles = (
        family_shingles.join(
            broadcast_if_small(materialize(shingle_counts.where("holders > 1"))),
            "shingle",
        )
        .groupBy("family")
        .agg(collect_list(struct("shingle", "holders")).alias("shared"))
    )
    entries = families.join(shared_shingles, "family").mapInArrow(
        partial(_build_index_entries, least=least),
        "family long, shingle long, holders long, size long, position long",
    )
    # Split long posting lists into buckets and join each pair of buckets separately.
    n_buckets = ceil(col("holders") / bucket_size)
    bucket = pmod(xxhash64("family"), n_buckets)
    tile_key = xxhash64("shingle", F.least(bucket, "part"), greatest(bucket, "part"))
    return (
        entries.withColumn("part", explode(sequence(lit(0), n_buckets - 1)))
        .select(tile_key.alias("list"), "size", "position", "family")
        .repartition("list")
        .sortWithinPartitions("list", "size", "position")
        .mapInArrow(
            partial(_probe_posting_lists, least=least), "family long, other long"
        )
        .distinct()
    )


def _build_index_entries(batches: Batches, least: Fraction) -> Batches:
    for batch in batches:
        entries = [
            Family.read(sets).index_entries(
                pa.RecordBatch.from_struct_array(shared.values), least
            )
            for sets, shared in zip(batch["sets"], batch["shared"])
        ]
        yield pa.concat_batches(entries)


def _probe_posting_lists(batches: Batches, least: Fraction) -> Batches:
    """Yield candidate pairs by probing each entry's list for sets of equal or smaller size."""
    for batch in rebatch_by_key(batches, "list"):
        list_ids, sizes, positions, families = columns_to_numpy(
            batch, "list", "size", "position", "family"
        )
        is_list_start = mark_run_starts(list_ids)
        is_block_start = mark_run_starts(list_ids, sizes)
        block_ids = np.cumsum(is_block_start) - 1
        block_starts = np.flatnonzero(is_block_start)
        first_block = block_ids[is_list_start][np.cumsum(is_list_start) - 1]
        block_counts = block_ids - first_block + 1
        probes = counts_to_parent_indices(block_counts)
        blocks = concat_ranges(first_block, block_counts)

        starts = block_starts[blocks]
        scaled_size_sums = (sizes[probes] + sizes[starts]) * least.numerator
        min_overlap = -(-scaled_size_sums // (least.numerator + least.denominator))
        max_keys = (blocks << 33) + sizes[starts] - min_overlap
        stops = np.minimum(
            np.searchsorted((block_ids << 33) + positions, max_keys, "right"), probes
        )
        n_candidates = np.where(
            sizes[probes] - positions[probes] >= min_overlap, stops - starts, 0
        )

        codes, family_ids = pd.factorize(families, sort=True)
        endpoints = (
            codes[np.repeat(probes, n_candidates)],
            codes[concat_ranges(starts, n_candidates)],
        )
        low, high, _ = count_pairs(np.minimum(*endpoints), np.maximum(*endpoints))
        yield pa.record_batch(
            {
                "family": family_ids[low[low < high]],
                "other": family_ids[high[low < high]],
            }
        )


def _compute_links(
    families: DataFrame, candidates: DataFrame, least: Fraction
) -> DataFrame:
    """Return each linked set's link count and smallest connected set id, per family pair."""
    other_families = families.selectExpr("family AS other", "sets AS other_sets")
    inter_family = (
        candidates.join(families, "family")
        .join(other_families, "other")
        .select("sets", "other_sets")
    )
    intra_family = families.where("members > 1").select("sets")

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.concat_batches(
                Family.read(sets).links(
                    Family.read(other) if other.is_valid else None, least
                )
                for sets, other in zip(batch["sets"], batch["other_sets"])
            )

    pairs = inter_family.unionByName(intra_family, allowMissingColumns=True)
    return materialize(pairs.mapInArrow(verify_pairs, _LINK_SCHEMA))
