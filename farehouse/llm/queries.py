"""Queries that run each corpus operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
    zeroifnull,
)

from farehouse.llm import (
    bpe,
    impact_search,
    jaccard_join,
    packing,
    permutation_index,
    pii,
    repeated_strings,
    similar_passages,
    toxicity,
    url_filter,
)
from farehouse.operators.frames import create_local_dataframe
from farehouse.sources.inputs import read_input

EOS_TOKEN_ID = 2
RESULTS_PER_QUERY = 5
QUERY_SAMPLE_INTERVAL = 50
# Production URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""
    docs = read_input(spark, data_dir, "documents")

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pii_df = pii.PiiModel.fit(docs).find(docs)
    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*pii.BASE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicates of earlier passages, their sources and the kept text per document."""
    deduped_df = similar_passages.remove_similar_passages(
        read_input(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        (zeroifnull(length("text")) - length("kept_text"))
        .cast("long")
        .alias("n_removed"),
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        col("kept_text").alias("text"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the exact top five others by integer inner product."""
    vectors = read_input(spark, data_dir, "embeddings")
    return impact_search.top_inner_products(
        vectors, _sample_query_vectors(vectors), RESULTS_PER_QUERY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a third of the labels."""
    scored_df = toxicity_model(spark, data_dir).score(
        read_input(spark, data_dir, "documents")
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster and link count."""
    return jaccard_join.link_similar(read_input(spark, data_dir, "documents"))


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find five approximate cosine neighbours via a permutation index."""
    vectors = read_input(spark, data_dir, "embeddings")
    return permutation_index.nearest_by_cosine(
        vectors, _sample_query_vectors(vectors), RESULTS_PER_QUERY
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte repeats and hash the remaining bytes."""
    deduped_df = repeated_strings.remove_repeated_strings(
        read_input(spark, data_dir, "documents")
    )
    span_sizes = transform("removed", lambda span: span.end - span.start)
    n_removed = aggregate(span_sizes, lit(0).cast("long"), lambda acc, size: acc + size)
    return deduped_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 4,096-token training sequences."""
    chunks_df = pack_documents(read_input(spark, data_dir, "documents"))
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied URL rule and verdict."""
    rules_df = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = url_filter.apply_url_rules(
        read_input(spark, data_dir, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(spark, bpe.resolve_tokenizer_path())
    encoded_df = bpe.encode(read_input(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return training sequence chunks and their token ids, using the production vocabulary."""
    vocabulary = bpe.Vocabulary.load(docs.sparkSession, bpe.resolve_tokenizer_path())
    return packing.pack_sequences(docs, vocabulary, EOS_TOKEN_ID)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels_df = read_input(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.ToxicityModel.fit(
        read_input(spark, data_dir, "documents"), train_labels_df
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
