"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.operators.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score ids start count bytes digest shard row spans removed passages rule host".split()


def prose(seed: object, words: int) -> str:
    """Generate text with the given number of synthetic words, deterministic for each seed."""
    rng = random.Random(str(seed))
    syllables = ["ba", "ké", "li", "mo", "nu", "ra", "so", "tü", "ve", "zi", "an", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [words[position], new_word]]
        )
    return " ".join(words)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def with_duplicate_and_null_ids(texts: list[str | None]) -> list[tuple]:
    """Return (doc_id, text) rows, plus rows with duplicate or null IDs that must be ignored."""
    return [*enumerate(texts), (0, texts[0]), (1, None), (None, texts[2])]
