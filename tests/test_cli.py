"""End-to-end CLI tests, from raw trip ingestion to fare request scoring."""

import uuid

import pytest

from farehouse.catalog import get_all_queries
from farehouse.cli import main
from farehouse.sources.warehouse import Warehouse
from tests import samples
from tests.compare import assert_same_rows


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "trip warehouse"), f"cli_{uuid.uuid4().hex}")


def run_cli(warehouse: Warehouse, command: str, *extra_args: str) -> None:
    warehouse_args = ["--warehouse", warehouse.location, "--schema", warehouse.schema]
    main([*command.split(), *extra_args, *warehouse_args])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        get_all_queries()
    )


def test_query_writes_output_and_fails_if_path_exists(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "funnel")
    command = [
        "query",
        "quality_funnel",
        "--data",
        awkward_data,
        "--output",
        output_path,
    ]
    main(command)
    assert spark.read.parquet(output_path).count() == 4
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_pipeline_runs_end_to_end(target, awkward_data, tmp_path, capsys):
    models_option = f"--models {tmp_path}/models"
    for command in (
        f"refresh --source {awkward_data}/trips.parquet --row-limit 350 --layers bronze silver",
        "quarantine",
        "publish-lookup",
        f"train {models_option} --sample 0.82 --promote if-better",
        f"score {models_option}",
        f"answer {models_option} --input {awkward_data}/fare_requests.parquet",
        "show scored_trips --order-by trip_id:desc --rows 1",
    ):
        run_cli(target, command)
    main(f"promote 1 {models_option} --alias Trial".split())

    assert "Production, Trial" in capsys.readouterr().out
    assert (
        target.read("scored_trips").count() + target.read("quarantine").count() == 350
    )
    assert target.read("answered_requests").count() == len(samples.edge_case_payloads())


def test_ingests_files_then_applies_corrections(target, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(samples.make_csv_text(1, 2))
    feed_path = samples.write_table(
        tmp_path / "feed" / "a.parquet", [samples.report(3)], "trip_feed"
    )
    for command in (
        f"ingest-files --input {tmp_path}/landing",
        "refresh --layers silver",
        f"apply-feed --input {feed_path}",
        f"stream zone-demand --input {tmp_path}/feed",
    ):
        run_cli(target, command)
    assert_same_rows(target.read("gold_by_zone"), [(38.6, -41.25, 3, 2.0, 37.5)])


def test_streams_from_bronze_through_silver_to_gold(target, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(samples.make_csv_text(1, 2))
    run_cli(target, f"stream bronze --input {tmp_path}/landing")
    run_cli(target, "stream silver --input", target.path_of("bronze"))
    assert target.read("silver").count() == 2
    run_cli(target, f"stream-layers --input {tmp_path}/landing")
    assert_same_rows(target.read("gold_by_zone"), [(38.6, -41.25, 2, 2.0, 25.0)])
