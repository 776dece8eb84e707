"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

A few abusive words barely affect the cosine similarity of two long texts, so vectors use only
discriminative terms, selected by a likelihood-ratio test. Terms are words and their stems, which
lets a rare inflection match related forms. An extra background term represents all ordinary words,
so that a passing mention in a long text is far from a short abusive text. TF-IDF cosine similarity
over these terms is computed exactly, using a block-max index of the examples. Neighbours cast votes
whose weights decrease with distance, and a logistic regression fitted on leave-one-out votes
calibrates the share of toxic votes into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from farehouse.files.scratch import materialize, working_space
from farehouse.llm.arrays import (
    MAX_SLICE_BYTES,
    Batches,
    to_list_array,
    bounded_slices,
    byte_lengths,
    columns_to_numpy,
    count_pairs,
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    splitmix64,
    split_batches_by_size,
)
from farehouse.llm.block_max import BlockMaxIndex, SparseRows
from farehouse.llm.corpus import Corpus, text_or_empty, limit_arrow_batch_size
from farehouse.llm.logistic import fit_logistic, logit, sigmoid
from farehouse.llm.words import (
    SHINGLE_WORDS,
    CachedWordEncoder,
    TokenizedTexts,
    find_lowercase_matches,
    shingle_sequences,
    split_words,
)

TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 15
MAX_EXAMPLES = 30_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WORD_END = "$"
_STEM_LENGTHS = range(3, 10)
_NUM_MINHASHES = 4
# With many examples, even stop words like "in" and "that" differ significantly between the labels.
# A term is discriminative only if texts with it are toxic this many times as often as texts without.
_MIN_RISK_RATIO = 2
# Vector weight of an ordinary word; a discriminative term has a weight of at least 1.
_BACKGROUND_TERM_WEIGHT = 0.5
# Weight of the prior (the base rate of toxic examples) that smooths the neighbours' votes.
_PRIOR_VOTES = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their vocabulary and calibration, broadcast to the executors."""

    tables: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = NUM_NEIGHBOURS,
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityModel":
        """Fit the model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        At most ``max_examples`` are sampled by a hash of their ids, which bounds the model size.
        All discriminative terms are kept. Document frequencies are computed over all of ``docs``.
        Near duplicates count as one example. Null ids and labels are ignored, and an id with
        conflicting labels is treated as toxic. With no examples, every score is 0.5.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        with working_space(spark):
            examples = _select_training_examples(docs, labels, max_examples)
            n_examples, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
            terms = _select_discriminative_terms(examples, n_examples, n_toxic)
            tables = {
                "terms": terms,
                "idf": _compute_idf(docs, terms),
                "base_rate": (n_toxic + 1) / (n_examples + 2),
                "neighbours": neighbours,
            }
            schema = (
                "doc_id long, toxic boolean, terms array<int>, weights array<double>"
            )
            vectorize = partial(_vectorize_examples, tables=tables)
            vectors = examples.mapInArrow(vectorize, schema).toArrow()
        return cls(
            spark.sparkContext.broadcast(_build_index_and_calibrate(vectors, tables))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``evidence``, replacing any existing columns of those names.

        The evidence lists the nearest examples as ``doc_id``, ``similarity`` and ``toxic``, with
        ties broken deterministically. Only the text is read, and it is not truncated. A text with
        no discriminative terms, such as a null or empty one, has no evidence and scores like the
        training examples that had none. Rows are scored independently, so duplicate rows are
        preserved and empty input gives an empty result.
        """
        prediction = self._verdict()
        return docs.withColumns(
            {"score": prediction.score, "evidence": prediction.evidence}
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._verdict().score < threshold)

    def _verdict(self) -> Column:
        tables = self.tables
        evidence_schema = (
            "array<struct<doc_id: long, similarity: double, toxic: boolean>>"
        )

        @arrow_udf(f"score double, evidence {evidence_schema}")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _build_term_encoder(tables.value["terms"])
            for texts in batches:
                for rows in bounded_slices(byte_lengths(texts), MAX_SLICE_BYTES):
                    yield _score_vectors(
                        _compute_tfidf_vectors(
                            encoder, texts[rows], tables.value["idf"]
                        ),
                        tables.value,
                    )

        return predict(text_or_empty())


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, dropping any that share a MinHash with an earlier one of the same label.

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    minhashes = arrow_udf(_compute_minhashes, "array<long>")("text")
    labelled = materialize(
        texts.join(broadcast(sampled_labels), "doc_id").withColumn("marks", minhashes)
    )
    labelled = Corpus.of(labelled).docs
    doc_hashes = labelled.select("doc_id", "toxic", explode("marks").alias("mark"))
    first_doc_ids = doc_hashes.groupBy("toxic", "mark").agg(
        F.min("doc_id").alias("first")
    )
    duplicates = doc_hashes.join(broadcast(first_doc_ids), ["toxic", "mark"]).filter(
        "doc_id > first"
    )
    duplicates = materialize(duplicates.select("doc_id"))
    return labelled.drop("marks").join(broadcast(duplicates), "doc_id", "left_anti")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    signatures = []
    for rows in bounded_slices(byte_lengths(texts), MAX_SLICE_BYTES):
        shingles, offsets = shingle_sequences(texts[rows], SHINGLE_WORDS)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        minhashes = [
            np.minimum.reduceat(splitmix64(shingles, seed), starts)
            for seed in range(_NUM_MINHASHES)
        ]
        values = np.column_stack(minhashes).ravel().view(np.int64)
        signatures.append(
            to_list_array(values, counts_to_offsets(has_words * _NUM_MINHASHES))
        )
    return pa.concat_arrays(signatures)


def _extract_terms(tokens: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the terms (whole words and their stems) of raw tokens, with per-token offsets."""
    words, offsets = find_lowercase_matches(_WORD_PATTERN, tokens)
    word_lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    terms = [pc.binary_join_element_wise(words, _WORD_END, "")]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(word_lengths > length))
        terms.append(pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length))
    word_indices = np.concatenate(word_indices)
    terms_per_word = np.bincount(word_indices, minlength=len(words))
    order = np.argsort(word_indices, kind="stable")
    return (
        pa.concat_arrays(terms).take(order),
        counts_to_offsets(terms_per_word)[offsets],
    )


def _count_terms_by_label(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        tokens = split_words(batch["text"])
        terms, offsets = _extract_terms(tokens.distinct)
        terms = terms.dictionary_encode()
        doc_indices, codes, _ = count_pairs(
            counts_to_parent_indices(np.diff(tokens.offsets)), tokens.codes
        )
        counts = np.diff(offsets)[codes]
        term_ids = terms.indices.to_numpy()[concat_ranges(offsets[codes], counts)]
        doc_indices, term_ids, _ = count_pairs(np.repeat(doc_indices, counts), term_ids)
        toxic_counts = np.bincount(
            term_ids, np.asarray(batch["toxic"])[doc_indices]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                "n": np.bincount(term_ids),
                "toxic": toxic_counts,
            }
        )


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> pa.Array:
    """Select the terms overrepresented in toxic examples, by G-test and minimum risk ratio."""
    term_counts = (
        examples.mapInArrow(_count_terms_by_label, "term string, n long, toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )

    def log_likelihood(n: Column, toxic: Column) -> Column:
        parts = [
            zeroifnull(count * log(try_divide(count, n)))
            for count in (toxic, n - toxic)
        ]
        return parts[0] + parts[1]

    g_statistic = 2 * (
        log_likelihood(term_counts.n, term_counts.toxic)
        + log_likelihood(n_examples - term_counts.n, n_toxic - term_counts.toxic)
        - log_likelihood(lit(n_examples), lit(n_toxic))
    )
    # Correct for multiple testing: more examples mean more terms that look significant by chance.
    min_g_statistic = 2 * math.log(n_examples + 1)
    rate_without_term = try_divide(
        n_toxic - term_counts.toxic, n_examples - term_counts.n
    )
    exceeds_risk_ratio = (
        term_counts.toxic / term_counts.n > _MIN_RISK_RATIO * rate_without_term
    )
    selected = term_counts.withColumn("g", g_statistic).filter(
        exceeds_risk_ratio & (col("g") >= min_g_statistic)
    )
    terms = selected.select("term", "g").toArrow()
    return terms.sort_by([("g", "descending"), ("term", "ascending")])[
        "term"
    ].combine_chunks()


def _build_term_encoder(vocabulary: pa.Array) -> CachedWordEncoder:
    def lookup_term_ids(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms, offsets = _extract_terms(tokens)
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        return term_ids[term_ids >= 0], counts_to_offsets(term_ids >= 0)[offsets]

    return CachedWordEncoder(lookup_term_ids)


def _count_terms(
    encoder: CachedWordEncoder, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, offsets = encoder.of_words(words)
    return count_pairs(counts_to_parent_indices(np.diff(offsets)), terms)


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_documents(batches: Batches) -> Batches:
        encoder = _build_term_encoder(terms)
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in split_batches_by_size(batches, "text"):
            _, term_ids, _ = _count_terms(encoder, split_words(batch["text"]))
            counts += np.append(np.bincount(term_ids, minlength=len(terms)), len(batch))
        yield pa.record_batch({"term": np.arange(len(counts)), "docs": counts})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_documents, "term long, docs long"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    )
    *doc_freqs, n_docs = np.bincount(
        *columns_to_numpy(total_counts, "term", "docs"), len(terms) + 1
    )
    return 1 + np.log((1 + n_docs) / (1 + np.array(doc_freqs)))


def _compute_tfidf_vectors(
    encoder: CachedWordEncoder, texts: pa.Array, idf: np.ndarray
) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with logarithmic term frequencies.

    A text with any discriminative term gets a trailing background term for its ordinary words. Its
    weight is the norm of a vector with ``_BACKGROUND_TERM_WEIGHT`` for each word in the text.
    """
    words = split_words(texts)
    rows, terms, counts = _count_terms(encoder, words)
    weights = (1 + np.log(counts)) * idf[terms]
    rows_with_terms = np.unique(rows)
    ends = np.searchsorted(rows, rows_with_terms, "right")
    background_weights = _BACKGROUND_TERM_WEIGHT * np.sqrt(
        np.diff(words.offsets)[rows_with_terms]
    )
    rows = np.insert(rows, ends, rows_with_terms)
    terms = np.insert(terms, ends, len(idf))
    weights = np.insert(weights, ends, background_weights)
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return SparseRows(
        terms, weights, counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    )


def _vectorize_examples(batches: Batches, tables: dict) -> Batches:
    encoder = _build_term_encoder(tables["terms"])
    for batch in split_batches_by_size(batches, "text"):
        terms, weights, offsets = _compute_tfidf_vectors(
            encoder, batch["text"], tables["idf"]
        )
        vector_columns = to_list_array(terms.astype(np.int32), offsets), to_list_array(
            weights, offsets
        )
        names = ["doc_id", "toxic", "terms", "weights"]
        yield pa.record_batch([batch["doc_id"], batch["toxic"], *vector_columns], names)


def _build_index_and_calibrate(examples: pa.Table, tables: dict) -> dict:
    terms, weights = (examples[name].combine_chunks() for name in ("terms", "weights"))
    offsets = counts_to_offsets(list_lengths(terms))
    vectors = SparseRows(
        terms.flatten().to_numpy(), weights.flatten().to_numpy(), offsets
    )
    # Sort by most discriminative term, then background weight, so similar examples share a block.
    # This tightens the block-max bounds.
    has_terms = np.diff(offsets) > 0
    top_terms = np.where(has_terms, np.append(vectors.terms, 0)[offsets[:-1]], -1)
    background_weights = has_terms * np.append(0, vectors.weights)[offsets[1:]]
    order = np.lexsort((examples["doc_id"].to_numpy(), background_weights, top_terms))
    doc_ids, toxic = columns_to_numpy(examples.take(order), "doc_id", "toxic")
    vectors = vectors.take(order)
    index = BlockMaxIndex.of(vectors, len(tables["terms"]) + 1)
    tables = tables | {"index": tuple(index), "doc_ids": doc_ids, "toxic": toxic}

    rows, similarities = index.nearest(vectors, tables["neighbours"] + 1)
    is_held_out = rows == np.arange(len(rows))[:, None]
    is_held_out[:, -1] |= ~is_held_out.any(axis=1)
    features = _build_vote_features(
        rows, np.where(is_held_out, 0, similarities), tables
    )
    prior = np.array([logit(tables["base_rate"]), 0, 1])
    return tables | {
        "calibration": fit_logistic(features, toxic, np.ones(len(rows)), prior, 1.0)
    }


def _build_vote_features(
    rows: np.ndarray, similarities: np.ndarray, tables: dict
) -> np.ndarray:
    """Build the calibration features: no-votes flag, has-votes flag and toxic vote log-odds."""
    weights = similarities**2
    toxic_votes = (weights * np.append(tables["toxic"], False)[rows]).sum(axis=1)
    total_votes = weights.sum(axis=1)
    toxic_share = (toxic_votes + _PRIOR_VOTES * tables["base_rate"]) / (
        total_votes + _PRIOR_VOTES
    )
    has_votes = weights.any(axis=1)
    return np.column_stack([~has_votes, has_votes, has_votes * logit(toxic_share)])


def _score_vectors(vectors: SparseRows, tables: dict) -> pa.StructArray:
    rows, similarities = BlockMaxIndex(*tables["index"]).nearest(
        vectors, tables["neighbours"]
    )
    features = _build_vote_features(rows, similarities, tables)
    scores = sigmoid((features * tables["calibration"]).sum(axis=1))
    is_match = similarities > 0
    evidence = {
        "doc_id": tables["doc_ids"][rows[is_match]],
        "similarity": similarities[is_match],
        "toxic": tables["toxic"][rows[is_match]],
    }
    evidence_lists = to_list_array(evidence, counts_to_offsets(is_match.sum(axis=1)))
    return pa.StructArray.from_arrays([scores, evidence_lists], ["score", "evidence"])
