"""Reports on raw data quality and its impact on published metrics."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnan,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions import rules
from farehouse.functions.clock import month_start
from farehouse.functions.measures import measures
from farehouse.functions.numeric import is_finite, to_fixed_point
from farehouse.operators.frames import (
    explode_records,
    create_local_dataframe,
    alias_columns,
)
from farehouse.schemas import CHARGE_COLUMNS

# Profiling unpivots all columns into one DataFrame. Each type family has its own value column
# to avoid losing precision.
_PROFILE_VALUE_TYPES = {
    "whole": "long",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def funnel(trips: DataFrame) -> DataFrame:
    """Count remaining and dropped rows after each group of quality rules, in a single scan."""
    counts = rules.funnel_counts()
    stages = list(counts)
    steps = enumerate(pairwise([stages[0], *stages]), start=1)
    return trips.agg(*alias_columns(counts)).select(
        explode_records(
            {
                "stage_no": stage_no,
                "stage": stage,
                "row_count": col(stage),
                "dropped": col(previous_stage) - col(stage),
            }
            for stage_no, (previous_stage, stage) in steps
        )
    )


def count_failures_by_vendor_month(trips: DataFrame) -> DataFrame:
    """Count violations of each rule and total rejected rows per vendor and pickup month."""
    counts = {
        "raw_rows": count("*"),
        **{
            f"bad_{rule}": count_if(violated)
            for rule, violated in rules.rule_violations().items()
        },
        "rejected_rows": count_if(rules.is_rejected()),
    }
    return (
        trips.groupBy(
            "vendor_id", month_start(col("pickup_datetime")).alias("month_start")
        )
        .agg(*alias_columns(counts))
        .withColumn("rejected_share", col("rejected_rows") / col("raw_rows"))
    )


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``trip_count`` per ``feature`` and ``category`` for all features in a single scan."""
    values = explode_records(
        {"feature": name, "category": col(name).cast("string")} for name in features
    )
    return (
        df.groupBy(*features)
        .count()
        .select(values, "count")
        .groupBy("feature", "category")
        .agg(F.sum("count").alias("trip_count"))
    )


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and the range of each column in a single scan.

    Pre-aggregating by (column, value) distributes the work across all tasks, even for a column of
    unique IDs.
    """
    fields = df.schema.fields
    unpivoted = df.select(
        explode_records(_slots(index, field) for index, field in enumerate(fields))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Add a zero-count row per column so every column is reported even when the input is empty.
    zero_counts = [(index, 0) for index in range(len(fields))]
    placeholders = create_local_dataframe(
        df.sparkSession, zero_counts, "index int, count long"
    )

    is_nan = isnan("real")
    is_null = rules.all_of(isnull(name) for name in _PROFILE_VALUE_TYPES)
    numeric_value = when(~is_nan, coalesce("real", col("whole").cast("double")))
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(is_null, col("count")).otherwise(0)),
        "nan_count": F.sum(when(is_nan, col("count")).otherwise(0)),
        "distinct_count": count_if(~is_null & ~is_nan),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "min_time": F.min("time"),
        "max_time": F.max("time"),
    }
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("index")
        .agg(*alias_columns(metrics))
        .select(get(lit(df.columns), "index").alias("column_name"), *metrics)
    )


def _slots(index: int, field: StructField) -> dict[str, Column | int]:
    match field.dataType:
        case IntegralType():
            target = "whole"
        case FractionalType():
            target = "real"
        case TimestampNTZType() | TimestampType():
            target = "time"
        case _:
            target = "text"
    values = {
        name: col(field.name) if name == target else lit(None)
        for name in _PROFILE_VALUE_TYPES
    }
    return {"index": index} | {
        name: values[name].cast(dtype) for name, dtype in _PROFILE_VALUE_TYPES.items()
    }


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find trip IDs with multiple valid rows, with their variant count and overcounted revenue.

    Only the ID, the amount and a 128-bit row fingerprint are shuffled. The first shuffle is keyed
    on all three, so distinct rows of a hot key stay distributed and exact duplicates are
    pre-aggregated.
    """
    # The hash function skips nulls, so include a null indicator for each column.
    hash_inputs = [*trips.columns, *map(isnull, trips.columns)]
    fingerprint = [
        xxhash64(lit(salt), *hash_inputs).alias(f"half_{salt}") for salt in range(2)
    ]
    variants = (
        trips.filter(rules.passes_rules())
        .groupBy("trip_id", "total_amount", *fingerprint)
        .agg(count("*").alias("copies"))
    )
    amount = col("total_amount")
    copies = col("copies")
    metrics = {
        "row_count": F.sum(copies),
        "variant_count": count("*"),
        "counted_revenue": F.sum(amount * copies),
        "excess_revenue": _sum_without_largest(amount, copies),
    }
    return (
        variants.groupBy("trip_id").agg(*alias_columns(metrics)).filter("row_count > 1")
    )


def _sum_without_largest(amount: Column, copies: Column) -> Column:
    """Sum ``amount`` weighted by ``copies``, excluding one occurrence of the largest amount.

    NaN and infinity sort highest but cannot be subtracted from a sum, so they are counted instead.
    """
    finite_sum = zeroifnull(F.sum(when(is_finite(amount), amount * copies)))
    non_finite_count = F.sum(when(~is_finite(amount), copies))
    return (
        when(F.sum(when(isnan(amount), copies)) > 1, math.nan)
        .when(non_finite_count > 1, math.inf)
        .when(non_finite_count == 1, finite_sum)
        .otherwise(finite_sum - F.max(amount))
    )


def fare_reconciliation(silver: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their itemized charges, per vendor and month."""
    total, *charges = (
        to_fixed_point(col(name), 2) for name in ("total_amount", *CHARGE_COLUMNS)
    )
    difference = col("difference")
    discrepancy = when(is_finite(difference), difference)
    return (
        silver.withColumn("difference", total - sum(charges))
        .groupBy("vendor_id", month_start(col("pickup_datetime")).alias("month_start"))
        .agg(
            *measures("trip_count"),
            count_if(discrepancy.isNull()).alias("incomplete_trips"),
            count_if(discrepancy != 0).alias("mismatched_trips"),
            F.sum(greatest(discrepancy, lit(0.0))).try_cast("long").alias("over_cents"),
            F.sum(greatest(-discrepancy, lit(0.0)))
            .try_cast("long")
            .alias("under_cents"),
        )
    )
