"""Tests for physical plan properties that determine performance on large inputs."""

import re

import pytest

from farehouse.catalog import get_all_queries
from farehouse.plans import gold
from farehouse.plans.silver import read_clean_trips
from farehouse.session import overridden_settings
from farehouse.sources.deliveries import Delivery
from farehouse.sources.inputs import read_input

QUERIES = get_all_queries()
# The JVM does not JIT-compile methods above this size, which makes a stage about five times slower.
JIT_LIMIT_BYTES = 8000
FULL_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "9999",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "simple") -> str:
        with overridden_settings(spark, FULL_PLAN_CONF):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_avoids_shuffle(spark, city_data, plan_of):
    plan = plan_of(read_clean_trips(spark, city_data))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(trip_distance,0.0\)", plan)
    assert "Exchange" not in plan


def test_aggregation_prunes_unused_columns(spark, city_data, plan_of):
    plan = plan_of(gold.by_zone(read_clean_trips(spark, city_data)))
    [columns] = re.findall(r"ReadSchema: (\S+)", plan)
    assert (
        "total_amount" in columns
        and "vendor_id" not in columns
        and "tip_amount" not in columns
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_quarter_comparison_uses_partition_pruning(spark, awkward_data, plan_of):
    plan = plan_of(QUERIES["fact_quarter_comparison"](spark, awkward_data))
    [partition_filters] = re.findall(r"PartitionFilters: \[([^]]*)]", plan)
    assert "IN (2024,2023)" in partition_filters and "pickup_month" in partition_filters


def test_top_zones_applies_window_group_limit_before_shuffle(spark, city_data, plan_of):
    plan = plan_of(QUERIES["top_zones_by_period"](spark, city_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_duplicate_audit_prunes_shuffle_columns_and_avoids_trip_id_skew(
    spark, city_data, plan_of
):
    plan = plan_of(QUERIES["repeated_trips_audit"](spark, city_data), "formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan)
    assert len(shuffles) == 2 and int(shuffles[0][0]) == 5
    assert re.match(
        r"hashpartitioning\(trip_id\S+, total_amount\S+, \S+, \S+, ", shuffles[0][1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_trips",
        "training_features",
        "sample_rows",
        "split_train_test",
        "fit_pricing_model",
        "fit_sampled_pricing_model",
        "fit_fare_estimator",
        "fare_percentile_ranks",
        "fare_outlier_trips",
        "trip_anomaly_scores",
        "limit_rows",
    ],
)
def test_per_trip_queries_avoid_shuffle_and_stay_below_jit_limit(
    spark, awkward_data, plan_of, name
):
    result_df = QUERIES[name](spark, awkward_data)
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan_of(result_df))
    assert max_method_size(plan_of(result_df, "codegen")) < JIT_LIMIT_BYTES


def test_delivery_parsing_codegen_stays_below_jit_limit(spark, awkward_data, plan_of):
    delivery = Delivery.from_texts(read_input(spark, awkward_data, "trip_files"))
    assert max_method_size(plan_of(delivery.lines, "codegen")) < JIT_LIMIT_BYTES


def max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
