"""Test the monthly job and the CLI against a landing directory with a few synthetic trips."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from farehouse.cli import main
from farehouse.models import relations, staging
from farehouse.models.access import load_models
from farehouse.plans import build, load, release
from farehouse.plans.drills import SimulatedFailure, stop_after
from farehouse.plans.monthly import run_monthly_job
from farehouse.quality.data_tests import DataTestsFailed
from farehouse.registry import QUERIES
from farehouse.streaming.ingest import summarize_ingested_deliveries
from tests.builders import (
    ZONE_CSV,
    make_record_json,
    make_df,
    to_parquet_bytes,
    make_raw_row,
    record,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rows = [
        record(),
        record(PULocationID=4, total_amount=60.0),
        record(total_amount=-1.0),
    ]
    (landing_dir / "trips_2024-01.parquet").write_bytes(to_parquet_bytes(rows))
    return landing_dir


@pytest.fixture
def zone_file(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(ZONE_CSV)
    return path


@pytest.fixture
def command(warehouse, capsys):
    """Return a helper that runs a CLI command on the warehouse, checks its exit status and returns its output."""

    def run(name, *args, status=0):
        assert (
            main([name, warehouse.root, "--prefix", warehouse.prefix, *map(str, args)])
            == status
        )
        return "".join(capsys.readouterr())

    return run


def test_interrupted_run_resumes_at_first_incomplete_stage(
    warehouse, landing, zone_file
):
    job_args = (warehouse, str(landing), str(zone_file))
    with pytest.raises(SimulatedFailure):
        run_monthly_job(
            *job_args, run_id="2024-02", after_stage=stop_after("daily_mart")
        )
    stages = []
    summary = dict(
        run_monthly_job(
            *job_args, run_id="2024-02", after_stage=stages.append
        ).collect()
    )
    assert stages == ["hourly_mart", "data_tests"]
    assert (summary["fct_taxi_trips"], summary["gross_revenue"]) == ("2", "73.50")
    assert dict(run_monthly_job(*job_args).collect()) == summary


def test_duplicate_zone_id_fails_data_tests_without_duplicating_trips(
    warehouse, landing, zone_file
):
    zone_file.write_text(ZONE_CSV + '\r\n1,"Aldmere","New Quay","Core"')
    with pytest.raises(DataTestsFailed) as exc_info:
        run_monthly_job(warehouse, str(landing), str(zone_file))
    assert exc_info.value.tests == (
        "unique(dim_zones.location_id)",
        "unique(stg_taxi_zones.location_id)",
    )
    assert (
        warehouse.read(relations.FACT).count(),
        warehouse.read(relations.TEST_REPORT).count(),
    ) == (2, 26)
    assert not warehouse.table(relations.RUN_SUMMARY).exists()
    models = load_models(warehouse.spark, warehouse.root)
    assert (models.zones.count(), models.by_name()[relations.ZONES.name].count()) == (
        5,
        6,
    )


def test_setup_adds_row_number_column_idempotently_without_rewriting_data(
    spark, warehouse
):
    raw_table = warehouse.table(relations.RAW_TRIPS)
    legacy_version = raw_table.replace(
        make_df(spark, "raw_trips_legacy", [make_raw_row(0, make_record_json())])
    )
    load.set_up(warehouse)
    migrated_version = raw_table.latest()
    load.set_up(warehouse)
    assert (
        raw_table.latest() == migrated_version
        and migrated_version.folders == legacy_version.folders
    )
    assert [
        (row.src, row.source_row_number)
        for row in spark.table(raw_table.name).collect()
    ] == [(make_record_json(), None)]


def test_cli_run_produces_queryable_warehouse(
    warehouse, command, landing, zone_file, tmp_path
):
    assert "73.50" in command(
        "run", "--landing", landing, "--zones", zone_file, "--airports", "Old Quay"
    )
    assert "Old Quay" in command(
        "sql",
        f"SELECT zone FROM {warehouse.sql_name(relations.ZONES)} WHERE is_airport",
    )
    assert "kpi_summary" in command("dashboard")
    assert warehouse.read(relations.dashboard_relation("kpi_summary")).first() == (
        2,
        73.5,
        36.75,
        2.5,
        50,
    )

    assert (
        main(
            [
                "query",
                warehouse.root,
                "top_zones_by_revenue",
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "top")["pickup_zone"].to_pylist() == [
        "Halvern Airport",
        "Old Quay",
    ]
    report_df = QUERIES["top_zones_by_revenue"](warehouse.spark, warehouse.root)
    assert all(relations.DAILY_REVENUE.name in path for path in report_df.inputFiles())
    assert (
        QUERIES["layer_reconciliation"](warehouse.spark, warehouse.root)
        .first()
        .rejected_rows
        == 1
    )

    zone_file.write_text(ZONE_CSV.replace("Old Quay", "New Quay"))
    assert "2 trips restated" in command("restate", "--zones", zone_file)
    hourly_rows = warehouse.read(relations.HOURLY_DEMAND).collect()
    assert {row.pickup_zone for row in hourly_rows} == {"New Quay", "Halvern Airport"}


def test_cli_steps_run_individually_and_failed_data_test_exits_nonzero(
    command, landing, zone_file
):
    (landing / "cut off.parquet").write_bytes(b"PAR1")
    assert "unreadable" in command("load", "--landing", landing, "--zones", zone_file)
    assert "fct_taxi_trips" in command("build", "--strict")
    assert "accepted_values(dim_zones.borough)" in command(
        "test", "--boroughs", "Aldmere", status=1
    )


def test_release_fails_on_outlier_trip_and_stale_marts_and_marks_summary_stale(
    warehouse, landing, zone_file
):
    checks = release.SanityChecks()
    summary = run_monthly_job(
        warehouse, str(landing), str(zone_file), checks=checks
    ).collect()
    assert release.summary_state(warehouse) == "current"
    (landing / "more.parquet").write_bytes(
        to_parquet_bytes([record(fare_amount=5000.0), record(fare_amount=float("nan"))])
    )
    load.reload_raw(warehouse, str(landing))
    build.build_fact(warehouse)
    with pytest.raises(DataTestsFailed) as exc_info:
        release.release_summary(warehouse, checks)
    assert exc_info.value.tests == ("amount_range", "daily_mart", "hourly_mart")
    assert {
        row.failures
        for row in warehouse.read(relations.RELEASE_CHECKS)
        .filter("NOT passed")
        .collect()
    } == {1}
    assert sorted(warehouse.read(relations.RUN_SUMMARY).collect()) == sorted(
        (*row, False) for row in summary
    )


def test_run_stages_only_requested_months(
    warehouse, command, landing, zone_file, tmp_path
):
    (landing / "trips_2024-02.parquet").write_bytes(to_parquet_bytes([record()]))
    args = (
        "run",
        "--source",
        landing,
        "--landing",
        tmp_path / "staged",
        "--zones",
        zone_file,
        "--months",
        "2024-01",
    )
    assert "nothing was delivered for 2023-12" in command(*args, "2023-12", status=1)
    assert not (tmp_path / "staged").exists()
    assert "73.50" in command(*args)


def test_cli_prints_all_rows(command, warehouse):
    warehouse.create_view(relations.STAGED_TRIPS, "SELECT id FROM range(500)")
    assert command(
        "sql", f"SELECT * FROM {warehouse.sql_name(relations.STAGED_TRIPS)}"
    ).split()[1:] == list(map(str, range(500)))


def test_load_skips_file_exceeding_invalid_row_threshold(warehouse, landing):
    (landing / "sound.parquet").write_bytes(to_parquet_bytes([record()]))
    report_df = load.reload_raw(warehouse, str(landing), max_invalid_percent=5)
    assert sorted(report_df.select("status", "rows_loaded").collect()) == [
        ("held_back", 0),
        ("loaded", 1),
    ]
    assert warehouse.read(relations.RAW_TRIPS).select("source_file").collect() == [
        ("sound.parquet",)
    ]
    assert (
        warehouse.read(relations.FILE_CHECKS).filter("NOT passed").first().invalid_rows
        == 1
    )


def test_deduplication_is_skipped_until_reloaded_table_is_appended_to(
    warehouse, landing, capsys
):
    def read_current_trips():
        return build.current_trips(
            staging.clean_trips(staging.parse_raw_records(raw_table.read())),
            raw_table.latest(),
        )

    raw_table = warehouse.table(relations.RAW_TRIPS)
    load.reload_raw(warehouse, str(landing))
    read_current_trips().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert read_current_trips().count() == 2
    raw_table.append(raw_table.read())
    assert read_current_trips().count() == 2


def test_full_refresh_removes_invalid_trip_retained_by_merge(
    warehouse, command, landing, zone_file
):
    trip_file = landing / "trips_2024-01.parquet"
    for rows in ([record(), record(PULocationID=777)], [record()]):
        trip_file.write_bytes(to_parquet_bytes(rows))
        command("load", "--landing", landing, "--zones", zone_file, "--max-invalid", 5)
        build.build_models(warehouse)
    assert "777" in command("test", "--store-failures", status=1)
    command("build", "--full-refresh")
    assert [
        warehouse.read(relation).count() for relation in relations.FACT_AND_MARTS
    ] == [1, 1, 1]


def test_ingest_appends_only_new_files(warehouse, command, landing):
    command("ingest", "--landing", landing)
    (landing / "late+1 %C3%A9.parquet").write_bytes(
        to_parquet_bytes([record(tpep_pickup_datetime=datetime(2024, 1, 1))])
    )
    command("ingest", "--landing", landing)
    row_counts = dict(
        warehouse.read(relations.RAW_TRIPS).groupBy("source_file").count().collect()
    )
    assert row_counts == {"trips_2024-01.parquet": 3, "late+1 é.parquet": 1}
    assert command("compact") == ""


def test_ingest_reloads_replaced_file_and_logs_zero_byte_file(
    warehouse, command, landing
):
    command("ingest", "--landing", landing)
    (landing / "trips_2024-01.parquet").write_bytes(
        to_parquet_bytes([record(total_amount=20.0)])
    )
    (landing / "nothing.parquet").touch()
    for _ in range(2):
        command("ingest", "--landing", landing)
    loads_df = (
        summarize_ingested_deliveries(warehouse)
        .orderBy("source_file", "loaded_at")
        .select("raw_rows", "gross_revenue")
    )
    assert loads_df.collect() == [(0, None), (3, 73.5), (1, 20)]


def test_cli_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
