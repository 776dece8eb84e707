"""Boundary and edge case tests for column expressions."""

import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from farehouse.functions import bands, clock, numeric, trips
from farehouse.operators.frames import (
    create_local_dataframe,
    alias_columns,
    sum_columns,
)
from tests.compare import assert_same_rows, rounded

INPUT_COLUMN = "x"


def evaluate(spark, function, values, data_type="double") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"{INPUT_COLUMN} {data_type}"
    )
    return [row[0] for row in df.select(function(col(INPUT_COLUMN))).collect()]


def test_rounding_uses_decimal_representation_at_half_cent_boundaries(spark):
    midpoints = [(2 * step + 1) / 200 for step in range(-1500, 1500)]
    values = [
        math.nextafter(mid, mid + offset) for mid in midpoints for offset in (-1, 0, 1)
    ]
    actual = evaluate(spark, lambda x: numeric.round_half_up(x, 2), values)
    assert actual == [rounded(value) for value in values]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=100),
    st.integers(1, 3),
)
def test_rounding_matches_decimal_arithmetic(spark, values, places):
    actual = evaluate(spark, lambda x: numeric.round_half_up(x, places), values)
    assert actual == [rounded(value, places) for value in values]


def test_rounding_preserves_special_values_and_normalizes_negative_zero(spark):
    values = [None, math.nan, -math.inf, -0.001]
    actual = evaluate(spark, lambda x: numeric.round_half_up(x, 2), values)
    assert list(map(repr, actual)) == ["None", "nan", "-inf", "0.0"]


def test_numeric_predicates_never_return_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.5]
    assert evaluate(spark, numeric.is_number, values) == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert evaluate(spark, numeric.is_finite, values) == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_sum_recovers_after_retracting_non_finite_or_extreme_amount(spark):
    extremes = [math.nan, math.inf, -math.inf, 1e18]
    entries = [(n, 12.34, 1) for n in range(len(extremes))] + [
        (9, math.nan, 1),
        (9, 1.0, 1),
    ]
    entries += [
        (n, amount, sign) for n, amount in enumerate(extremes) for sign in (1, -1)
    ]
    parts = {
        name: part * col("sign")
        for name, part in numeric.split_retractable_parts(INPUT_COLUMN).items()
    }
    totals_df = (
        create_local_dataframe(
            spark, entries, f"key int, {INPUT_COLUMN} double, sign int"
        )
        .select("key", *alias_columns(parts))
        .groupBy("key")
        .agg(*sum_columns(parts))
    )
    expected = [(n, 12.34) for n in range(len(extremes))] + [(9, math.nan)]
    assert_same_rows(
        totals_df.select("key", numeric.combine_partial_sums(INPUT_COLUMN)), expected
    )


def test_trip_type_boundaries_are_one_five_and_fifteen_miles(spark):
    types = evaluate(spark, trips.trip_type, [0.99, 1.0, 5.0, 5.01, 15.0, 15.01, None])
    assert types == [
        "Local",
        "Medium",
        "Medium",
        "Long",
        "Long",
        "Very_Long",
        "Very_Long",
    ]


def test_every_hour_maps_to_its_time_period(spark):
    periods = (
        ["Night"] * 6 + ["Morning_Rush"] * 4 + ["Off_Peak"] * 7 + ["Evening_Rush"] * 4
    )
    assert (
        evaluate(spark, trips.time_period, [*range(24), None], "int")
        == periods + ["Off_Peak"] * 4
    )


def test_unit_fare_is_zero_for_null_or_non_positive_units(spark):
    actual = evaluate(
        spark, lambda x: trips.unit_fare(lit(2.01), x), [2.0, 0.0, -1.0, None]
    )
    assert actual == [1.01, 0.0, 0.0, 0.0]


def test_payment_method_normalizes_only_ascii_case_and_surrounding_spaces(spark):
    raw_values = ["CASH", " credit ", "no charge", "Crédito", "Cash\n", "", None]
    actual = evaluate(spark, trips.payment_method, raw_values, "string")
    assert actual == ["Cash", "Credit", "No Charge"] + ["Other"] * 4


def test_fare_on_threshold_gets_lower_class(spark):
    fares = [3.48, 3.49, 4.76, 4.77, math.nan, None]
    actual = evaluate(spark, lambda x: bands.fare_label(x, 3.48, 4.76), fares)
    assert actual == [0, 1, 1, 2, None, None]


def test_band_labels_format_edges_to_two_decimals(spark):
    edges = [lit(edge) for edge in (-0.001, 2.675, 4.76, 1234.5)]
    assert spark.range(1).select(bands.format_band_labels(edges)).first()[0] == [
        "Tarifa Baja  ($0.00 - $2.68)",
        "Tarifa Media ($2.68 - $4.76)",
        "Tarifa Alta  ($4.76 - $1234.50)",
    ]


def test_class_labels_map_to_short_names(spark):
    names = evaluate(spark, bands.class_name, [0, 1, 2, None], "int")
    assert names == ["Low \U0001f7e2", "Mid \U0001f7e1", "High \U0001f534", None]


def test_hour_start_preserves_local_time_in_dst_gap(spark):
    actual = evaluate(
        spark, clock.hour_start, [datetime(2024, 3, 10, 2, 30)], "timestamp_ntz"
    )
    assert actual == [datetime(2024, 3, 10, 2)]
