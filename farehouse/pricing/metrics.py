"""Accuracy and F1 computed from confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, try_divide, zeroifnull

from farehouse.functions.bands import FARE_LABELS


def compute_classification_metrics(
    df: DataFrame, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``trip_count``, ``scored_rows``, ``accuracy``, ``f1`` and ``majority_share`` by group.

    The ``weight`` column holds each row's trip count. A row is scored only if ``fare_label`` and
    ``prediction`` are both non-null. F1 is the support-weighted average across classes.
    """

    def count_trips(condition: str) -> Column:
        is_scored = "fare_label IS NOT NULL AND prediction IS NOT NULL"
        return expr(
            f"zeroifnull(sum({weight}) FILTER (WHERE {is_scored} AND {condition}))"
        )

    scored_rows = count_trips("true")
    supports, weighted_f1s = [], []
    for label in FARE_LABELS:
        actual = count_trips(f"fare_label = {label}")
        predicted = count_trips(f"prediction = {label}")
        true_pos = count_trips(f"fare_label = {label} AND prediction = {label}")
        supports.append(actual)
        weighted_f1s.append(
            actual * zeroifnull(try_divide(2 * true_pos, actual + predicted))
        )
    return df.groupBy(*by).agg(
        zeroifnull(F.sum(weight)).alias("trip_count"),
        scored_rows.alias("scored_rows"),
        try_divide(count_trips("fare_label = prediction"), scored_rows).alias(
            "accuracy"
        ),
        try_divide(sum(weighted_f1s), scored_rows).alias("f1"),
        try_divide(greatest(*supports), scored_rows).alias("majority_share"),
    )
