"""Convert raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage consumes the previous stage's output. All stages except packing preserve the input
schema and keep ``n_chars`` in sync with the text. Empty inputs are supported. Rows with a null or
duplicate ``doc_id`` are dropped by the first stage that compares documents.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from farehouse.files.scratch import materialize
from farehouse.llm.jaccard_join import deduplicate_by_component
from farehouse.llm.pii import PiiModel
from farehouse.llm.queries import pack_documents, toxicity_model
from farehouse.llm.repeated_strings import remove_repeated_strings
from farehouse.session import start_session
from farehouse.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labels in ``sf_dir``. Null text is scored as an empty string.
    """
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with null or blank text."""
    return deduplicate_by_component(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and drop documents that become empty as a result.

    Text without repeats, including null and empty text, is unchanged.
    """
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_strings(docs.select("doc_id", "text", other_columns))
    text = when(size("removed") > 0, col("kept_text")).otherwise(col("text"))
    is_fully_removed = exists(
        "removed", lambda span: span.end - span.start == octet_length("text")
    )
    result_df = deduped_df.filter(~is_fully_removed).select(
        col("row").withField("text", text).alias("row")
    )
    return _add_char_count(result_df.select("row.*"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, preserving all rows and null text."""
    return _add_char_count(PiiModel.fit(docs).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their IDs.

    Null text becomes a single end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="a folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run_pipeline(start_session(), options.data).write.parquet(options.output)


def _add_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
