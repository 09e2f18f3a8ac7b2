"""Tests for reading trip files with arbitrary schemas. The corrupt files are synthetic."""

import errno
import io
import json
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from farehouse.models import relations
from farehouse.models.staging import parse_raw_records
from farehouse.plans.load import reload_raw
from farehouse.sources.landing import list_landing, stage_deliveries
from farehouse.sources.trip_files import SLICE_BYTES, inspect_files, read_records
from tests.builders import (
    FIRST_LOAD,
    NOON,
    SECOND_LOAD,
    make_corrupt_parquet,
    make_df,
    to_parquet_bytes,
    record,
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that writes files to a landing folder and returns their inspection results and raw records."""

    def load_files(
        contents: dict[str, bytes], slice_bytes: int = SLICE_BYTES, **options
    ):
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        inspected_df = inspect_files(list_landing(spark, str(tmp_path)), slice_bytes)
        return inspected_df, read_records(
            inspected_df.withColumn("loaded_at", F.localtimestamp()), **options
        )

    return load_files


@pytest.mark.parametrize("slice_bytes", [SLICE_BYTES, 9000, 500])
@pytest.mark.parametrize(("count", "group_rows"), [(100, 7), (40_000, 35_000)])
def test_row_numbers_match_file_order_across_splits(
    load, slice_bytes, count, group_rows
):
    rows = [
        {"total_amount": float(number), "stops": [number]}
        for number in range(1, count + 1)
    ]
    _, raw_df = load(
        {"long.parquet": to_parquet_bytes(rows, row_group_size=group_rows)}, slice_bytes
    )
    numbered_rows = (
        parse_raw_records(raw_df).select("source_row_number", "total_amount").collect()
    )
    assert sorted(map(tuple, numbered_rows)) == [
        (number, number) for number in range(1, count + 1)
    ]
    assert raw_df.where(
        "variant_get(src, '$.stops[0]', 'bigint') IS DISTINCT FROM source_row_number"
    ).isEmpty()


def test_reading_many_small_files_uses_bounded_task_count(spark, load, widest_stage):
    cores = spark.sparkContext.defaultParallelism
    content = to_parquet_bytes([record()])
    settings = spark.conf.getAll
    names = {f"{number}.parquet" for number in range(40 + 2 * cores)}
    _, raw_df = load(dict.fromkeys(names, content))
    assert sorted(
        row.source_file for row in raw_df.select("source_file").collect()
    ) == sorted(names)
    assert widest_stage() <= max(2 * cores, 8)
    assert spark.conf.getAll == settings


def test_large_files_get_separate_partitions_when_file_sizes_are_skewed(spark, load):
    large_file = to_parquet_bytes(
        pa.table({"total_amount": [number**0.5 for number in range(50_000)]})
    )
    small_file = to_parquet_bytes(pa.table({"total_amount": [1.0]}))
    spark.conf.set("spark.sql.files.minPartitionNum", 4)
    try:
        _, raw_df = load(
            {
                f"{number}.parquet": large_file if number < 3 else small_file
                for number in range(36)
            }
        )
        partition_sizes = [
            row_count
            for _, row_count in raw_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(partition_sizes) == 150_033 and max(partition_sizes) < 100_000


def test_validating_many_small_files_uses_bounded_task_count(
    spark, tmp_path, widest_stage
):
    cores = spark.sparkContext.defaultParallelism
    content = to_parquet_bytes([record()])
    file_count = 300 + 32 * cores
    for number in range(file_count):
        (tmp_path / f"{number}.parquet").write_bytes(content)
    assert (
        inspect_files(list_landing(spark, str(tmp_path))).where("row_count = 1").count()
        == file_count
    )
    assert widest_stage() <= max(cores, 8)


def test_load_plan_has_no_python_udfs(load, capsys):
    narrow, wide = (
        to_parquet_bytes(pa.table({"VendorID": pa.array([7], dtype)}))
        for dtype in (pa.int32(), pa.int64())
    )
    _, raw_df = load(
        {"narrow": narrow, "wide": wide, "other": to_parquet_bytes([record()])}
    )
    raw_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("row_index") >= 2 and plan.count("to_variant_object") == 2
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert sorted(row.vendor_id for row in parse_raw_records(raw_df).collect()) == [
        1,
        7,
        7,
    ]


@pytest.mark.parametrize("slice_bytes", [SLICE_BYTES, 500])
def test_each_file_is_loaded_atomically(load, slice_bytes):
    valid = to_parquet_bytes([record()] * 10)
    corrupt = {
        "late damage": make_corrupt_parquet([record()] * 10),
        "cut": valid[:-9],
        "empty": b"",
        "page": b"<html>503",
    }
    inspected_df, raw_df = load({"sound": valid, **corrupt}, slice_bytes)
    assert {
        row.file_name for row in inspected_df.where("error != ''").collect()
    } == set(corrupt)
    assert dict(raw_df.groupBy("source_file").count().collect()) == {"sound": 10}


@pytest.mark.parametrize(
    "fault",
    [OSError(errno.EIO, "made-up fault"), OSError("made-up fault")],
    ids=["disk", "network"],
)
def test_storage_error_fails_load_and_leaves_raw_table_unchanged(
    warehouse, tmp_path, monkeypatch, fault
):
    content = to_parquet_bytes([record()])
    (tmp_path / "sound.parquet").write_bytes(content)
    reload_raw(warehouse, str(tmp_path))
    before = warehouse.table(relations.RAW_TRIPS).latest()

    class FailingStorage(io.BytesIO):
        def read(self, *_):
            raise fault

    def open_failing_files(batch):
        return (
            (file_slice, FailingStorage(content)) for file_slice in batch.to_pylist()
        )

    monkeypatch.setattr("farehouse.sources.trip_files._opened", open_failing_files)
    with pytest.raises(PythonException, match="made-up fault"):
        reload_raw(warehouse, str(tmp_path))
    assert warehouse.table(relations.RAW_TRIPS).latest() == before


def test_staging_normalizes_types_under_schema_drift(load):
    columns_by_file = {
        "narrow": (pa.array([2], pa.int32()), pa.array([NOON], pa.timestamp("ms"))),
        "wide": (pa.array([1.5]), pa.array([NOON], pa.timestamp("ns"))),
        "zoned": (
            pa.array([2], pa.uint64()),
            pa.array([NOON], pa.timestamp("us", "UTC")),
        ),
        "text": (
            pa.array(["2"]).dictionary_encode(),
            pa.array([NOON.isoformat()], pa.large_string()),
        ),
    }
    names = ["passenger_count", "tpep_pickup_datetime"]
    _, raw_df = load(
        {
            name: to_parquet_bytes(pa.table(list(cols), names))
            for name, cols in columns_by_file.items()
        }
    )
    assert (
        list(
            map(
                tuple,
                parse_raw_records(raw_df)
                .select("passenger_count", "pickup_at")
                .collect(),
            )
        )
        == [(2, NOON)] * 4
    )


def test_raw_record_preserves_unknown_fields_with_exact_names(load):
    json_fields = {
        "Airport_fee": 1.25,
        "airport_fee": 2.5,
        "a.b `c`": True,
        "meter": {"seals": [1, 2]},
        "nothing": None,
    }
    json_fields |= {"_metadata": 1, "it's ${x}": 2, "": 3}
    non_json_fields = {"day": date(2024, 1, 2), "shift": time(6), "fee": Decimal("1.5")}
    _, raw_df = load({"extras": to_parquet_bytes([{**json_fields, **non_json_fields}])})
    payload = json.loads(raw_df.select(F.to_json("src")).first()[0])
    assert payload == {
        **json_fields,
        "day": "2024-01-02",
        "shift": "06:00:00.000000",
        "fee": 1.5,
    }


def test_preserves_nanoseconds_and_time_zones_and_rejects_duplicate_columns(load):
    aware_pickup = datetime(2024, 1, 15, 7, tzinfo=timezone(timedelta(hours=-5)))
    columns = {
        "tpep_pickup_datetime": pa.array([aware_pickup]),
        "ticks": pa.array([[-1]], pa.list_(pa.timestamp("ns"))),
    }
    inspected_df, raw_df = load(
        {
            "times": to_parquet_bytes(pa.table(columns)),
            "twins": to_parquet_bytes(pa.table([[1], [2]], ["a", "a"])),
        }
    )
    payload = json.loads(raw_df.select(F.to_json("src")).first()[0])
    assert payload["ticks"] == ["1969-12-31 23:59:59.999999999"]
    assert (
        payload["tpep_pickup_datetime"]["utc"],
        payload["tpep_pickup_datetime"]["zone"],
    ) == (str(NOON), "-05:00")
    assert parse_raw_records(raw_df).first().pickup_at == aware_pickup.replace(
        tzinfo=None
    )
    assert "same name" in inspected_df.where("file_name = 'twins'").first().error


def test_does_not_coerce_stored_booleans_to_numbers_or_dates_to_timestamps(
    load, warehouse
):
    _, raw_df = load(
        {
            "odd": to_parquet_bytes(
                [
                    record(
                        total_amount=True,
                        PULocationID=True,
                        tpep_pickup_datetime=NOON.date(),
                    )
                ]
            )
        }
    )
    parsed = parse_raw_records(warehouse.store(relations.RAW_TRIPS, raw_df)).first()
    assert (
        parsed.total_amount,
        parsed.pickup_location_id,
        parsed.pickup_at,
        parsed.vendor_id,
    ) == (None, None, None, 1)


def deliver_files(spark, landing_dir, contents, delivered_at=FIRST_LOAD, **options):
    rows = [
        {"file_name": name, "delivered_at": delivered_at, "content": content}
        for name, content in contents.items()
    ]
    stage_deliveries(make_df(spark, "trip_files", rows), str(landing_dir), **options)
    return {
        row.file_name: row.size_bytes
        for row in list_landing(spark, str(landing_dir)).collect()
    }


def test_redelivery_overwrites_staged_file(spark, tmp_path):
    deliver_files(spark, tmp_path, {"a": b"old", "b": b"stays"})
    assert deliver_files(spark, tmp_path, {"a": b""}, SECOND_LOAD) == {"a": 0, "b": 5}


def test_stages_only_selected_months(spark, tmp_path):
    contents = {
        "trips_2024-01.parquet": b"1",
        "trips_2024-02.parquet": b"22",
        "undated.parquet": b"333",
    }
    assert deliver_files(spark, tmp_path, contents, months=["2024-02"]) == {
        "trips_2024-02.parquet": 2
    }


def test_rejects_file_names_that_collide_after_url_decoding(spark, tmp_path):
    for name in ("a b", "a%20b"):
        (tmp_path / name).write_bytes(b"x")
    with pytest.raises(PythonException, match="a b"):
        list_landing(spark, str(tmp_path))


def test_staging_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    names = [
        "../outside",
        "/etc/made-up",
        ".hidden",
        "_SUCCESS",
        "a b+c%20[é]*",
        "..",
        "",
        "é" * 53,
        "漢/" * 200,
    ]
    assert set(
        deliver_files(
            spark,
            tmp_path / "landing",
            dict.fromkeys(names, b"x"),
            datetime(2024, 1, 1),
        )
    ) == set(names)
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
