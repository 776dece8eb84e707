"""Test the generic operators against plain Python and NumPy, including with skewed keys."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, substring

from farehouse.operators import joins, selection
from farehouse.operators.components import (
    find_connected_components,
    aggregate_components,
)
from farehouse.operators.frames import create_local_dataframe, sum_columns, union_all
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.running import with_running_total, with_sorted_blocks
from farehouse.plans import queries as plans
from farehouse.pricing import queries as pricing
from farehouse.session import overridden_settings
from farehouse.sources.inputs import read_input
from tests.compare import assert_same_rows, to_pandas, collect_rows

PROBABILITIES = {
    "least": 0,
    "p01": 0.01,
    "p33": 0.33,
    "median": 0.5,
    "p99": 0.99,
    "most": 1,
}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(2000)],
        "one hot value": [4.5] * 1000
        + [round(rng.uniform(0, 9), 2) for _ in range(2000)],
        "signed zeros": [-0.0, 0.0, 0.0, -1e-300, 1e-300],
        "single": [7.25],
        None: [1.0, 2.0],
    }
    rows = [
        (key, x) for key, values in groups.items() for x in [*values, None, math.nan]
    ]
    actual_df = exact_quantiles(
        create_local_dataframe(spark, rows, "k string, x double"),
        "x",
        PROBABILITIES,
        ["k"],
    )
    expected = [
        (
            key,
            len(values) + 2,
            *np.quantile(values, list(PROBABILITIES.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_exact_quantiles_treat_weights_as_frequencies(spark):
    df = create_local_dataframe(
        spark, [(1.0, 3), (5.0, 1), (9.0, 2)], "x double, trips long"
    )
    assert collect_rows(exact_quantiles(df, "x", {"median": 0.5}, weight="trips")) == [
        (6, 3.0)
    ]


def test_running_totals_carry_over_between_blocks(spark):
    names = sorted(f"{random.Random(n).random():.9f}" for n in range(500))
    df = create_local_dataframe(
        spark, list(enumerate(names))[::-1], "amount long, name string"
    )
    blocks_df = with_sorted_blocks(df, "name").withColumn(
        "block", substring("name", 1, 3)
    )
    actual_df = with_running_total(blocks_df, col("amount"), "name", col("block"))
    expected = [(*pair, sum(range(500))) for pair in zip(names, accumulate(range(500)))]
    assert_same_rows(actual_df.select("name", "running_total", "group_total"), expected)


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_long_chain_star_and_isolated_node_form_three_components(spark, batch_rows):
    chain = [(n, n + 1) for n in range(199)]
    star = [(leaf, 200) for leaf in range(201, 500)]
    nodes_df = spark.range(501).selectExpr("id AS node", "1L AS size", "id AS lowest")
    edges_df = create_local_dataframe(spark, chain + star, "node long, neighbour long")
    with overridden_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = aggregate_components(
            nodes_df,
            edges_df,
            [*sum_columns(["size"]), F.min("lowest").alias("lowest")],
        )
    assert_same_rows(
        components_df.select("lowest", "size"), [(0, 200), (200, 300), (500, 1)]
    )


@pytest.mark.parametrize(
    "room, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, room, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    df = create_local_dataframe(spark, [("a",), (None,), ("z",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, found int"
    )
    joined_df = joins.join_lookup_table(df, lookup_df, ["key"])
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(joined_df, [("a", 1), (None, 2), ("z", None)])


def test_union_all_matches_columns_by_position_and_keeps_duplicates(spark):
    dfs = [
        create_local_dataframe(spark, [(1, 2)], schema)
        for schema in ("a int, b int", "b int, a int")
    ]
    assert collect_rows(union_all(dfs)) == [(1, 2), (1, 2)]


def test_limit_scan_returns_exact_row_count_across_files(spark, tmp_path):
    spark.range(0, 30, numPartitions=3).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    for limit in (0, 10, 17, 30, 31):
        assert_same_rows(
            selection.limit_scan(df, limit), [(n,) for n in range(min(limit, 30))]
        )
    with pytest.raises(ValueError, match="negative"):
        selection.limit_scan(df, -1)


def test_limit_rows_returns_unmodified_raw_rows(spark, awkward_data):
    raw = Counter(map(repr, collect_rows(read_input(spark, awkward_data, "trips"))))
    rows = collect_rows(plans.limit_rows(spark, awkward_data, (10**6, 350)))
    full, limited = (
        Counter(repr(row[1:]) for row in rows if row[0] == n) for n in (10**6, 350)
    )
    assert full == raw
    assert limited.total() == 350 and limited <= raw


def test_sample_and_split_match_expected_fraction_per_category(spark, city_data):
    full_pdf = to_pandas(pricing.split_train_test(spark, city_data))
    subsets = {
        0.2: full_pdf[full_pdf.split == "test"],
        0.82: to_pandas(pricing.sample_rows(spark, city_data)),
    }
    for fraction, subset_pdf in subsets.items():
        assert (
            abs(len(subset_pdf) - fraction * len(full_pdf))
            <= 2 * len(full_pdf) ** 0.5 + 2
        )
        for column in ("trip_type", "time_period", "vendor_id"):
            totals = full_pdf[column].value_counts()
            deviation = (
                subset_pdf[column]
                .value_counts()
                .sub(fraction * totals, fill_value=0)
                .abs()
            )
            assert deviation.le(2 * totals**0.5 + 2).all()
    assert full_pdf.groupby("trip_id").split.nunique().max() == 1


def test_sample_and_split_depend_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(2000).toDF("trip_id")
    for sampler in (selection.sample_rows, selection.split_train_test):
        baseline = set(collect_rows(sampler(df)))
        assert (
            set(collect_rows(sampler(df.orderBy(desc("trip_id")).repartition(3))))
            == baseline
        )
        assert set(collect_rows(sampler(df, seed=7))) != baseline
        with pytest.raises(ValueError, match="between 0 and 1"):
            sampler(df, 1.5)


def test_connected_components_label_nodes_with_minimum_node_id(spark):
    chain = random.Random(1).sample(range(1000, 1600), 600)
    edges = [*zip(chain, chain[1:]), *((7, leaf) for leaf in range(-3, 300))]
    with overridden_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual_df = find_connected_components(
            create_local_dataframe(spark, edges, "node long, neighbour long")
        )
    assert_same_rows(
        actual_df, [*((n, 1000) for n in chain), *((n, -3) for n in range(-3, 300))]
    )


def test_one_old_trip_id_among_recent_ids_does_not_force_full_scan(
    spark, tmp_path, capsys
):
    spark.range(10_000).toDF("trip_id").write.parquet(str(tmp_path / "log"))
    reports_df = create_local_dataframe(spark, [(3,), (9990,), (9995,)], "trip_id long")
    actual_df = selection.filter_to_reported_trips(
        spark.read.parquet(str(tmp_path / "log")), reports_df
    )
    assert_same_rows(actual_df, reports_df)
    actual_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(trip_id,3)" in plan
        and "GreaterThanOrEqual(trip_id,9990)" in plan
    )
