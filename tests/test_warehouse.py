"""Test table overwrites, refresh idempotency and recovery from interrupted runs."""

import pytest
from pyspark.sql.functions import lit, raise_error

from farehouse.files import scratch
from farehouse.files.storage import Storage
from farehouse.operators.frames import create_local_dataframe, temporary_view
from farehouse.operators.selection import limit_scan
from farehouse.plans import bronze, gold, queries, silver
from farehouse.plans.refresh import refresh
from farehouse.schemas import LINEAGE_COLUMNS
from farehouse.session import overridden_settings
from farehouse.sources.inputs import read_input
from farehouse.sources.warehouse import SchemaMismatchError, Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df, make_valid_trips, trip, write_table


def test_bronze_preserves_source_rows_and_adds_uniform_lineage(spark, awkward_data):
    bronze_df = queries.bronze_ingest(spark, awkward_data)
    assert_same_rows(
        bronze_df.drop(*LINEAGE_COLUMNS), read_input(spark, awkward_data, "trips")
    )
    [(ingested_at, source)] = collect_rows(
        bronze_df.select(*LINEAGE_COLUMNS).distinct()
    )
    assert ingested_at is not None and source == "taxis"


def test_bronze_load_overwrites_rows_and_schema(spark, warehouse):
    bronze.write_bronze(
        warehouse, create_local_dataframe(spark, [(1, 2)], "a int, b int")
    )
    new_df = spark.range(0, 40, numPartitions=8).selectExpr("id AS a", "'x' AS c")
    assert bronze.write_bronze(warehouse, new_df, max_files=2) == 40
    bronze_df = warehouse.read(bronze.BRONZE)
    assert bronze_df.columns == ["a", "c", *LINEAGE_COLUMNS]
    assert len(bronze_df.inputFiles()) == 2


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_row_limited_load_skips_unneeded_files(spark, warehouse, tmp_path, kind):
    source = tmp_path / "all trips é"
    make_df(spark, make_valid_trips(160)).repartition(20).write.save(str(source), kind)
    for unneeded_file in sorted(source.glob("part-*"))[3:-1]:
        unneeded_file.write_text("made-up damage, which fails any read")
    schema = make_df(spark, []).schema
    limited_df = limit_scan(spark.read.load(str(source), kind, schema), 10)
    assert bronze.write_bronze(warehouse, limited_df) == 10


def test_ingest_applies_row_limit_to_orc_source(spark, warehouse, tmp_path):
    source = str(tmp_path / "trips")
    make_df(spark, make_valid_trips(20)).write.orc(source)
    assert bronze.ingest_table(warehouse, source, source_format="orc", row_limit=7) == 7


def test_schema_merge_keeps_existing_columns_and_overwrites_rows(spark, warehouse):
    warehouse.replace_merging_columns(
        "t", create_local_dataframe(spark, [(1, "old")], "a long, b string")
    )
    warehouse.replace_merging_columns(
        "t", create_local_dataframe(spark, [(0.5, 2)], "c double, a int")
    )
    assert warehouse.read("t").dtypes == [
        ("a", "bigint"),
        ("b", "string"),
        ("c", "double"),
    ]
    assert collect_rows(warehouse.read("t")) == [(2, None, 0.5)]


@pytest.mark.parametrize(
    "offered", ["1 a, 2 c", "1 a", "1 a, 2 b, 3 c", "1 a, 'x' b", "1L a, 2 b"]
)
def test_schema_mismatch_raises_and_preserves_existing_rows(spark, warehouse, offered):
    warehouse.replace_rows("t", spark.sql("SELECT 7 a, 8 b"))
    with pytest.raises(SchemaMismatchError):
        warehouse.replace_rows("t", spark.sql(f"SELECT {offered}"))
    assert collect_rows(warehouse.read("t")) == [(7, 8)]


@pytest.mark.parametrize("table", ["gold_by_vendor", gold.FACT_TABLE])
def test_silver_read_failure_leaves_gold_table_unchanged(spark, warehouse, table):
    bronze.write_bronze(warehouse, make_df(spark, [trip()]))
    silver.build_silver(warehouse)
    gold.publish(warehouse, [table])
    published = collect_rows(warehouse.read(table))

    error_expr = raise_error(lit("made-up disk fault")).cast("double")
    failing_df = warehouse.read(silver.SILVER).withColumn("total_amount", error_expr)
    with temporary_view(failing_df, "silver") as view, pytest.raises(
        Exception, match="disk fault"
    ):
        gold.publish(warehouse, [table], view)
    assert collect_rows(warehouse.read(table)) == published


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize(
    "write", ["replace", "replace_merging_columns", "replace_rows"]
)
def test_failed_write_preserves_existing_rows_and_schema(
    spark, warehouse, write, adaptive
):
    original_df = spark.sql("SELECT 7L AS id, 'kept' AS old")
    ids_df = spark.range(0, 4000, numPartitions=4)
    failing_df = ids_df.selectExpr(
        "id", "if(id = 3500, raise_error('made-up fault'), 'new') AS old"
    )
    for _ in range(2):
        warehouse.replace("t", original_df)
        with overridden_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
            with pytest.raises(Exception, match="made-up fault"):
                getattr(warehouse, write)("t", failing_df)
        assert collect_rows(spark.table(warehouse.name_of("t"))) == [(7, "kept")]
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.schema}_again")
    reopened.replace_merging_columns("t", spark.range(1))
    assert collect_rows(warehouse.read("t")) == [(0, None)]


def test_replace_rows_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, warehouse
):
    schema = "n int, month int"
    with overridden_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace_rows(
            "t", create_local_dataframe(spark, [(1, 1), (2, 2)], schema), ["month"]
        )
        warehouse.replace_rows(
            "t", create_local_dataframe(spark, [(3, 2)], schema), ["month"]
        )
    assert collect_rows(spark.read.parquet(warehouse.path_of("t"))) == [(3, 2)]


def test_refresh_is_idempotent_and_recovers_from_interrupted_run(spark, tmp_path):
    source = write_table(
        tmp_path / "trips.parquet", [trip(1), trip(1), trip(2, minutes=0)]
    )
    location = tmp_path / "warehouse"
    first_summary = collect_rows(
        refresh(Warehouse(spark, str(location), "first_application"), source)
    )
    assert [row[1] for row in first_summary] == [3, 2, 1, 1, 1, 1, 1, 2]
    assert [row[2] for row in first_summary] == [21, 30, 10, 5, 7, 6, 5, 26]

    # A different schema name simulates a new application with no tables registered in its catalog.
    next((location / silver.SILVER).glob("*/_v1.json")).unlink()
    resumed = Warehouse(spark, str(location), "second_application")
    assert resumed.read(gold.FACT_TABLE).count() == 2
    with pytest.raises(LookupError, match="silver"):
        refresh(resumed, None, ["gold"])
    assert collect_rows(refresh(resumed, source)) == first_summary


def test_failed_layer_stops_downstream_layers(spark, warehouse, tmp_path):
    source = str(tmp_path / "not_trips")
    spark.range(3).write.parquet(source)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        refresh(warehouse, source)
    assert warehouse.has(bronze.BRONZE)
    assert not any(map(warehouse.has, [silver.SILVER, *gold.GOLD_TABLES]))


def test_opening_existing_schema_at_different_location_raises(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="is kept in"):
        Warehouse(spark, str(tmp_path), warehouse.schema)


def test_published_reports_are_sorted(spark, city_data):
    counts = [
        row.pickup_count for row in queries.gold_by_zone(spark, city_data).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    time_slots = [
        row[:2] for row in queries.gold_temporal_patterns(spark, city_data).collect()
    ]
    assert time_slots == sorted(time_slots)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone_elses").touch()
    with overridden_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            with scratch.short_lived_scratch():
                materialized_df = scratch.materialize(spark.range(3))
                assert all(
                    str(tmp_path) in file for file in materialized_df.inputFiles()
                )
                assert materialized_df.count() == 3
    assert list(tmp_path.iterdir()) == [tmp_path / "someone_elses"]


def test_working_space_deletes_intermediate_files_and_retains_result(spark):
    with scratch.working_space(spark) as retain:
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files = intermediate_df.inputFiles()
        result_df = retain(intermediate_df.groupBy().count())
    assert not any(map(Storage(spark).exists, intermediate_files))
    assert collect_rows(result_df) == [(3,)]
