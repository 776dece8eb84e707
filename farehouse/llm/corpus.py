"""A document table with exactly one row per ``doc_id``."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, octet_length, struct

from farehouse.files.scratch import materialize

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    The JVM and the Python worker each hold several copies of a batch, which can reach 64 MB by
    default. The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, used as the input to cross-document operators."""

    docs: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus from a table with ``doc_id`` and ``text``, deduplicating by id.

        Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
        Texts are shuffled only if there are duplicates.
        """
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.filter(col("doc_id").isNotNull())
        if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
            max_text_row = max_by(struct("*"), text_or_empty()).alias("row")
            docs = materialize(docs.groupBy("doc_id").agg(max_text_row).select("row.*"))
        return cls(docs)

    @cached_property
    def n_bytes(self) -> int:
        """The total size of all texts in bytes."""
        return self.docs.agg(F.sum(octet_length("text"))).first()[0] or 0

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, both non-null."""
        return self.docs.select(col("doc_id").cast("long"), text_or_empty())

    def texts_with(self, results_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``texts`` on ``doc_id`` with materialized results for a subset of the documents.

        Results grow with the corpus, so a shuffle hash join avoids both a broadcast and a sort.
        """
        return self.texts.join(results_df.hint("shuffle_hash"), "doc_id", how)

    def docs_with(self, results_df: DataFrame) -> DataFrame:
        """Left join materialized results onto the documents, replacing columns of the same name."""
        docs = self.docs.drop(*results_df.drop("doc_id").columns)
        return docs.join(results_df.hint("shuffle_hash"), "doc_id", "left")

    def shards_for(self, total_size: float, max_shard_size: int) -> int:
        """Return the shard count needed to stay within ``max_shard_size``, at least one per core."""
        cores = self.docs.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(total_size / max_shard_size), cores)
