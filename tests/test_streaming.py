"""Test that streams match an uninterrupted run after restarting and replaying a batch."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farehouse.catalog import get_all_sql
from farehouse.files.batch_log import UpdateLog
from farehouse.files.scratch import get_checkpoint_dir
from farehouse.operators.frames import create_local_dataframe
from farehouse.plans import bronze, gold, silver
from farehouse.plans.refresh import refresh
from farehouse.pricing.classifiers import RandomForestLearner
from farehouse.pricing.model import load_model_by_alias
from farehouse.pricing.scoring import answer_requests
from farehouse.pricing.training import train
from farehouse.schemas import FEED_SCHEMA, HISTORY_SCHEMA, LINEAGE_COLUMNS
from farehouse.sources.deliveries import Delivery
from farehouse.sources.inputs import read_input
from farehouse.sources.landing import LandingFolder
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import answers, feed, layers
from farehouse.streaming.job import StreamJob
from farehouse.streaming.queries import stream_landing_to_gold
from farehouse.streaming.replay import replay, read_parquet_stream
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(
        urlparse(job.warehouse.path_of(f"_checkpoints/{job.table}/commits")).path
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, table, make_job",
    [
        ("stream_silver", "trips", layers.silver_job),
        ("stream_gold_by_hour", "trips", layers.hourly_job),
        ("stream_corrected_vendor_totals", "trip_feed", feed.vendor_totals_job),
        ("stream_zone_demand", "trip_feed", feed.zone_demand_job),
        ("stream_feed_health", "trip_feed", feed.feed_health_job),
        ("stream_answer_requests", "fare_requests", answers.answers_job),
    ],
)
def test_crash_recovery_neither_loses_nor_duplicates_rows(
    spark, warehouse, awkward_data, tmp_path, query, table, make_job
):
    rows = samples.edge_case_tables()[table]
    random.Random(4).shuffle(rows)
    schema = read_input(spark, awkward_data, table).schema
    model_args = [
        load_model_by_alias(read_input(spark, awkward_data, "pricing_models"))
    ]

    for part in range(2):
        samples.write_table(tmp_path / f"{part}.parquet", rows[part::2], table)
        stream_df = read_parquet_stream(spark, str(tmp_path), schema)
        job = make_job(
            warehouse, stream_df, *(model_args if table == "fare_requests" else [])
        )
        job.catch_up()
        delete_last_commit(job)

    actual_df = warehouse.read(job.table).drop(*LINEAGE_COLUMNS)
    assert_matches_sql(actual_df, get_all_sql()[query], awkward_data)


def test_bronze_ingests_late_files_exactly_once_and_cleans_up_scratch(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path))
    scratch_dir = Path(get_checkpoint_dir(spark))
    scratch_before = set(scratch_dir.iterdir())
    batches = [
        {
            "b.csv": samples.make_csv_text(1, 1) + "made-up broken line\n",
            "c.csv": "made-up error page",
        },
        {"a.csv": samples.make_csv_text(1, 2), "d.csv": ""},
        {"e.csv": ""},
    ]
    stored_files = []
    for batch in batches:
        for name, text in batch.items():
            (tmp_path / name).write_text(text)
        job = layers.create_bronze_job(warehouse, landing)
        stored_files.append(set(job.catch_up().inputFiles()))
        delete_last_commit(job)

    bronze_df = warehouse.read(bronze.BRONZE).select("file_path", "trip_id")
    assert_same_rows(
        bronze_df, [("b.csv", 1), ("b.csv", 1), ("a.csv", 1), ("a.csv", 2)]
    )
    assert_same_rows(
        warehouse.read(bronze.MALFORMED_LINES), [("b.csv", "made-up broken line")]
    )
    files_df = warehouse.read(bronze.DELIVERED_FILES).union(
        warehouse.read(layers.EMPTY_FILES)
    )
    skipped_df = files_df.filter("NOT readable").select("file_path")
    assert_same_rows(skipped_df, [("c.csv",), ("d.csv",), ("e.csv",)])
    assert stored_files[0] < stored_files[1]
    assert set(scratch_dir.iterdir()) == scratch_before


def test_streamed_silver_and_gold_match_batch_run(spark, warehouse, tmp_path):
    landing, trips = LandingFolder(spark, str(tmp_path)), samples.make_valid_trips(
        40, days=70
    )
    trips += [
        samples.trip(passenger_count=0),
        samples.trip(vendor_id=None, tip_amount=None),
    ] * 2
    for part in range(2):
        lines = [samples.csv_line(**row) for row in trips[part::2]]
        (tmp_path / f"{part}.csv").write_text("\n".join([samples.HEADER, *lines]))
        layers.run_landing_to_gold(warehouse, landing)
        for jobs in layers.create_layer_jobs(warehouse, landing):
            for job in jobs:
                delete_last_commit(job)

    batch_warehouse = Warehouse.scratch(spark)
    bronze.ingest_files(batch_warehouse, landing)
    refresh(batch_warehouse, None, ["silver", "gold"])
    for table in (silver.SILVER, *gold.GOLD_TABLES):
        streamed_df, batch_df = (
            wh.read(table).drop("_ingested_at") for wh in (warehouse, batch_warehouse)
        )
        assert streamed_df.dtypes == batch_df.dtypes
        assert_same_rows(streamed_df, batch_df)
    assert warehouse.read(silver.SILVER).count() == 42


def test_streamed_gold_trip_counts_reconcile_with_silver(spark, awkward_data):
    counts_df = (
        stream_landing_to_gold(spark, awkward_data)
        .groupBy("table_name")
        .sum("trip_count")
    )
    raw_df = Delivery.from_texts(read_input(spark, awkward_data, "trip_files")).trips()
    expected = dict.fromkeys(
        [silver.SILVER, *gold.GOLD_TABLES], silver.clean_trips(raw_df).count()
    )
    assert dict(counts_df.collect()) == expected | {bronze.BRONZE: raw_df.count()}


def test_streaming_random_forest_scoring_matches_batch(spark, warehouse, awkward_data):
    forest = train(
        silver.read_clean_trips(spark, awkward_data), RandomForestLearner(trees=3)
    ).model
    requests_df = replay(spark, f"{awkward_data}/fare_requests.parquet", batches=2)
    streamed_df = answers.answers_job(warehouse, requests_df, forest).catch_up()
    expected_df = answer_requests(
        read_input(spark, awkward_data, "fare_requests"), forest
    )
    assert_same_rows(streamed_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("make_job", [feed.vendor_totals_job, feed.zone_demand_job])
def test_micro_batch_updates_state_only_for_its_own_trips(
    spark, warehouse, tmp_path, make_job
):
    history = [samples.report(**row) for row in samples.make_valid_trips(1000)]
    for part, rows in enumerate([history, [samples.report(5000)] * 300]):
        samples.write_table(tmp_path / f"{part}.parquet", rows, "trip_feed")
        job = make_job(
            warehouse, read_parquet_stream(spark, str(tmp_path), FEED_SCHEMA)
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    totals_state, trip_state = query.lastProgress.stateOperators
    assert trip_state.numRowsUpdated == 1 and totals_state.numRowsUpdated <= 4


def test_gold_can_be_published_from_streamed_silver(spark, warehouse, tmp_path):
    for trip_id in range(2):
        samples.write_table(tmp_path / f"{trip_id}.parquet", [samples.trip(trip_id)])
        layers.silver_job(
            warehouse, read_parquet_stream(spark, str(tmp_path), HISTORY_SCHEMA)
        ).catch_up()
        gold.publish(warehouse, ["gold_by_vendor"])
        assert warehouse.read("gold_by_vendor").first().total_trips == trip_id + 1


def test_stream_rejects_target_table_written_by_batch_job(spark, warehouse, tmp_path):
    warehouse.replace(silver.SILVER, spark.range(3))
    with pytest.raises(ValueError, match="batch job"):
        layers.silver_job(
            warehouse, read_parquet_stream(spark, str(tmp_path), HISTORY_SCHEMA)
        )


@pytest.mark.parametrize("remember, reports", [("1 day", 1), ("1 millisecond", 2)])
def test_duplicate_is_recounted_only_after_dedup_state_expires(
    spark, warehouse, tmp_path, remember, reports
):
    for part, trip_id in enumerate([1, 2, 3, 1]):
        rows = [samples.report(trip_id, vendor_id=f"V{trip_id}")]
        samples.write_table(tmp_path / f"{part}.parquet", rows, "trip_feed")
        stream_df = read_parquet_stream(spark, str(tmp_path), FEED_SCHEMA)
        health_df = feed.feed_health_job(warehouse, stream_df, remember).catch_up()
    vendor_health_df = health_df.filter("vendor_id = 'V1'")
    assert_same_rows(vendor_health_df.select("row_count", "reports"), [(2, reports)])


def test_single_file_table_is_replayed_in_multiple_batches(
    spark, awkward_data, tmp_path
):
    batch_sizes = []
    replay(spark, f"{awkward_data}/trips.parquet").writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(samples.edge_case_trips())


def test_update_log_reads_from_latest_snapshot(spark, tmp_path):
    batches = [[("a", 0), (None, 0)], [("a", 1)], [("a", None), ("b", 2)], [("b", 3)]]
    batch_dfs = [
        create_local_dataframe(spark, rows, "key string, value int") for rows in batches
    ]
    log = UpdateLog(
        spark, str(tmp_path), batch_dfs[0].schema, ["key"], snapshot_every=3
    )
    for batch_id in (0, 1, 2, 2, 3):
        log.write(batch_dfs[batch_id], batch_id)
    assert_same_rows(log.read(), [("a", None), ("b", 3), (None, 0)])
    assert_same_rows(log.read(before=2), [("a", 1), (None, 0)])
    input_dirs = {"/".join(file.split("/")[-3:-1]) for file in log.read().inputFiles()}
    assert input_dirs == {"snapshots/batch-0000000002", "changes/batch-0000000003"}
