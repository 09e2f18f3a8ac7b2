"""Tests that streaming results are unaffected by arrival order or mid-batch crashes."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse.models import relations, staging
from farehouse.models.marts import DAILY_MART, HOURLY_MART
from farehouse.sources.landing import watch_landing
from farehouse.sources.tables import SCHEMAS
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import Table
from farehouse.streaming.ingest import ingest_files, summarize_ingested_deliveries
from farehouse.streaming.load_quality import watch_loads
from farehouse.streaming.trips import maintain_mart, upsert_trips
from tests.builders import (
    SECOND_LOAD,
    THIRD_LOAD,
    make_zone_dimension,
    to_parquet_bytes,
    record,
    table,
    make_trip,
)

ORIGINAL = make_trip()
CORRECTED = make_trip(
    pickup=datetime(2024, 1, 20, 8),
    loaded_at=SECOND_LOAD,
    pulocationid=2,
    total_amount=20,
)
VOIDED = make_trip(loaded_at=THIRD_LOAD, total_amount=-20)


def run_once(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes source rows and runs a streaming job over all available input."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_job(job, *rows):
        if rows:
            pq.write_table(
                table("trip_records", list(rows)),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        stream_df = staging.cast_flat_rows(
            spark.readStream.schema(SCHEMAS["trip_records"]).parquet(str(source_dir))
        )
        run_once(job(stream_df, str(tmp_path / "checkpoint")))

    return run_job


@pytest.fixture
def crash_once(monkeypatch):
    """Return a helper that fails a relation's next commit, simulating an application crash just before it."""

    def inject_failure(relation):
        original_commit = Table.commit
        pending_failures = [relation.name]

        def commit_or_fail(target_table, version):
            if pending_failures and target_table.path.endswith(f"/{relation.name}"):
                raise OSError(f"made-up crash at {pending_failures.pop()}")
            return original_commit(target_table, version)

        monkeypatch.setattr(Table, "commit", commit_or_fail)
        return pytest.raises(StreamingQueryException, match="made-up crash")

    return inject_failure


@pytest.mark.parametrize(
    "batches", [[ORIGINAL, CORRECTED, VOIDED], [VOIDED, CORRECTED, ORIGINAL]]
)
def test_mart_is_independent_of_version_arrival_order(spark, warehouse, feed, batches):
    for row in batches:
        feed(
            partial(
                maintain_mart,
                warehouse,
                zones=make_zone_dimension(spark),
                mart=HOURLY_MART,
            ),
            row,
            row,
        )
    mart = warehouse.read(relations.HOURLY_DEMAND).select(
        "pickup_hour", "pickup_zone", "trip_count", "gross_revenue"
    )
    assert mart.collect() == [(datetime(2024, 1, 20, 8), "Mill Row", 1, 20)]


def test_recovers_from_crash_between_fact_and_mart_commits(
    spark, warehouse, feed, crash_once
):
    job = partial(
        upsert_trips, warehouse, zones=make_zone_dimension(spark), marts=[DAILY_MART]
    )
    feed(job, ORIGINAL)
    with crash_once(relations.DAILY_REVENUE):
        feed(job, CORRECTED)
    fact_version = warehouse.table(relations.FACT).latest()
    feed(job)
    assert warehouse.table(relations.FACT).latest() == fact_version
    assert warehouse.read(relations.DAILY_REVENUE).select(
        "trip_count", "gross_revenue"
    ).collect() == [(1, 20)]


def test_stream_cleans_up_scratch_space_and_superseded_files(
    spark, warehouse, feed, monkeypatch
):
    monkeypatch.setattr("farehouse.streaming.batches.KEPT_VERSIONS", 2)
    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    before = set(scratch_root.iterdir())
    for day in range(1, 5):
        feed(
            partial(upsert_trips, warehouse, zones=make_zone_dimension(spark)),
            make_trip(loaded_at=datetime(2024, 2, day), total_amount=day),
        )
    fact_table = warehouse.table(relations.FACT)
    assert len(list(Path(fact_table.path.removeprefix("file:"), "data").iterdir())) == 2
    assert set(scratch_root.iterdir()) == before
    assert [row.total_amount for row in spark.table(fact_table.name).collect()] == [4]


def test_crash_between_sink_writes_does_not_duplicate_rows(warehouse, feed, crash_once):
    job = partial(watch_loads, warehouse, alert_percent=30)
    feed(job, make_trip(1))
    with crash_once(relations.QUARANTINED_ROWS):
        feed(job, make_trip(2), make_trip(3, trip_distance=None, seconds=0))
    feed(job)
    assert sorted(
        row.source_row_number for row in warehouse.read(relations.CLEAN_ROWS).collect()
    ) == [1, 2]
    assert warehouse.read(relations.QUARANTINED_ROWS).select("reasons").collect() == [
        ("time_order,distance_range",)
    ]
    assert [row[2:] for row in warehouse.read(relations.LOAD_QUALITY).collect()] == [
        (3, 0, 1, 1, 0, 1, True)
    ]


def test_crash_after_raw_append_does_not_ingest_file_twice(
    spark, warehouse, tmp_path, crash_once
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.parquet").write_bytes(
        to_parquet_bytes([record(), record()])
    )
    writer = ingest_files(
        warehouse,
        watch_landing(spark, str(tmp_path / "landing")),
        str(tmp_path / "checkpoint"),
    )
    with crash_once(relations.DELIVERY_LOG):
        run_once(writer)
    run_once(writer)
    assert [row[2:] for row in summarize_ingested_deliveries(warehouse).collect()] == [
        (True, 2, 2, 2, 27)
    ]
