"""Tests for ingesting delivered CSV files. The malformed files are synthetic test data."""

import gzip

import pytest

from farehouse.catalog import get_all_sql
from farehouse.plans import bronze, queries
from farehouse.schemas import LINEAGE_COLUMNS, TRIP_SCHEMA
from farehouse.sources import landing as landing_module
from farehouse.sources.deliveries import NoReadableFileError
from farehouse.sources.landing import LandingFolder
from farehouse.streaming.layers import create_bronze_job
from farehouse.streaming.queries import stream_bronze_files
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import HEADER, make_csv_text


def create_landing_folder(spark, landing_dir, files: dict[str, str]) -> LandingFolder:
    for path, text in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(text)
    return LandingFolder(spark, str(landing_dir))


@pytest.mark.parametrize("load", [queries.bronze_ingest_files, stream_bronze_files])
@pytest.mark.parametrize("data", ["city_data", "awkward_data"])
def test_ingests_all_valid_lines_from_readable_files(spark, request, load, data):
    data_dir = request.getfixturevalue(data)
    columns = ", ".join([*TRIP_SCHEMA.names, "file_path"])
    expected_sql = f"SELECT {columns} FROM ({get_all_sql()['read_to_limit']}) WHERE row_limit > 1000"
    loaded_df = load(spark, data_dir)
    assert_matches_sql(loaded_df.drop(*LINEAGE_COLUMNS), expected_sql, data_dir)
    lineage_df = loaded_df.select("file_path", *LINEAGE_COLUMNS).distinct().dropna()
    assert lineage_df.count() == loaded_df.select("file_path").distinct().count()


def test_skipped_files_and_malformed_lines_are_reported(
    spark, warehouse, tmp_path, caplog
):
    files = {
        "day 1/good+1.csv": make_csv_text(1, 2) + "3,V1,cut short\n",
        "day 1/error.csv": "<html>Export failed</html>",
        "a/b/c/empty.csv": "",
        "day 1/.upload_in_progress": make_csv_text(9),
    }
    assert (
        bronze.ingest_files(warehouse, create_landing_folder(spark, tmp_path, files))
        == 2
    )
    field_count_error = "the first line has 1 fields instead of 18"
    assert_same_rows(
        warehouse.read(bronze.DELIVERED_FILES),
        [
            ("day 1/good+1.csv", True, 2, 1, None, "loaded"),
            ("day 1/error.csv", False, 0, 0, field_count_error, "skipped"),
            ("a/b/c/empty.csv", False, 0, 0, "the file is empty", "skipped"),
        ],
    )
    malformed_df = warehouse.read(bronze.MALFORMED_LINES)
    assert_same_rows(malformed_df, [("day 1/good+1.csv", "3,V1,cut short")])
    assert "error.csv" in caplog.text


def test_ingests_whole_files_until_row_limit_is_reached(spark, warehouse, tmp_path):
    files = {f"{size}.csv": make_csv_text(*range(size)) for size in (3, 4, 5)} | {
        "3b.csv": "broken"
    }
    landing = create_landing_folder(spark, tmp_path, files)
    row_counts = [
        bronze.ingest_files(warehouse, landing, row_limit=limit)
        for limit in (3, 5, 100)
    ]
    assert row_counts == [3, 7, 12]


def test_skips_invalid_files_and_does_not_open_files_past_row_limit(
    spark, warehouse, tmp_path
):
    files = {
        "1.csv": "<html>Export failed</html>" * 30,
        "2.csv": make_csv_text(1, 2),
        "3.csv": make_csv_text(*range(100)),
        "4.csv.gz": "Opening this file fails, because it is not compressed.",
    }
    assert (
        bronze.ingest_files(
            warehouse, create_landing_folder(spark, tmp_path, files), row_limit=2
        )
        == 2
    )
    file_statuses = (
        warehouse.read(bronze.DELIVERED_FILES).orderBy("file_path").collect()
    )
    assert [row.status for row in file_statuses] == [
        "skipped",
        "loaded",
        *["not_reached"] * 2,
    ]


@pytest.mark.parametrize("as_stream", [False, True])
def test_corrupt_files_are_reported_and_yield_no_rows(
    spark, warehouse, tmp_path, as_stream
):
    compressed = gzip.compress(make_csv_text(*range(30_000)).encode())
    for name, content in {
        "cut": compressed[:-200],
        "plain": b"not gzip",
        "whole": compressed,
    }.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    landing = LandingFolder(spark, str(tmp_path))
    if as_stream:
        create_bronze_job(warehouse, landing).catch_up()
    else:
        bronze.ingest_files(warehouse, landing)
    row_counts_df = warehouse.read(bronze.BRONZE).groupBy("file_path").count()
    assert_same_rows(row_counts_df, [("whole.csv.gz", 30_000)])
    skipped_df = warehouse.read(bronze.DELIVERED_FILES).filter(
        "error LIKE '%cannot be read%'"
    )
    assert_same_rows(
        skipped_df.select("file_path"), [("cut.csv.gz",), ("plain.csv.gz",)]
    )


def test_ingest_without_readable_files_raises_and_preserves_bronze(
    spark, warehouse, tmp_path
):
    bronze.write_bronze(warehouse, spark.range(4))
    landing = create_landing_folder(
        spark, tmp_path, {"a.csv": HEADER.replace(",", ";"), "b.csv": ""}
    )
    with pytest.raises(NoReadableFileError):
        bronze.ingest_files(warehouse, landing)
    assert warehouse.read(bronze.BRONZE).count() == 4


@pytest.mark.parametrize("split_bytes", [10_000, 97])
def test_file_split_across_tasks_has_single_header(
    spark, tmp_path, monkeypatch, split_bytes
):
    text = make_csv_text(*range(600))
    landing = create_landing_folder(
        spark, tmp_path, {"large.csv": text, "bad.csv": "id,vendor\n" + text}
    )
    monkeypatch.setattr(landing_module, "SPLIT_BYTES", split_bytes)
    assert landing.splits(landing.sizes()).count() > 10
    delivery = landing.read().stored()
    loaded_df = delivery.trips().select("file_path", "trip_id")
    assert_same_rows(loaded_df, [("large.csv", trip_id) for trip_id in range(600)])
    assert delivery.malformed_lines().isEmpty()
