"""Tests for audit outputs and findings that the audit queries' result rows do not cover."""

from datetime import datetime

import pytest

from farehouse.models import staging
from farehouse.quality import deliveries, duplicates, raw_records, reloads
from farehouse.quality.profile import value_drift
from farehouse.quality.reconciliation import row_coverage
from farehouse.sources.landing import archive_deliveries
from farehouse.sources.trip_files import inspect_files
from tests.builders import (
    FIRST_LOAD,
    SECOND_LOAD,
    make_record_json,
    make_df,
    to_parquet_bytes,
    make_raw_row,
    record,
    make_trip,
)


def make_typed_df(spark, rows):
    return staging.cast_flat_rows(make_df(spark, "trip_records", rows))


@pytest.mark.parametrize("max_listed", [1, 3], ids=["joined", "listed"])
def test_finds_all_reissued_files_regardless_of_file_count(spark, max_listed):
    history, batch = (
        make_typed_df(spark, [make_trip(source_file=name) for name in names])
        for names in ("abc", "bccd")
    )
    actual = reloads.filter_to_reissued_files(history, batch, max_listed).collect()
    assert sorted(row.source_file for row in actual) == ["b", "c"]


def test_loads_only_deliveries_that_pass_validation(spark, tmp_path):
    contents = {
        "at the limit": [record()] * 19 + [record(total_amount=-1.0)],
        "beyond the limit": [record()] * 18 + [record(total_amount=-1.0)],
        "lacks a column": [
            {key: value for key, value in record().items() if key != "extra"}
        ],
    }
    files = [
        {
            "file_name": name,
            "delivered_at": FIRST_LOAD,
            "content": to_parquet_bytes(rows),
        }
        for name, rows in contents.items()
    ]
    inspected = inspect_files(
        archive_deliveries(make_df(spark, "trip_files", files), str(tmp_path))
    )
    loaded = deliveries.read_validated_records(
        inspected, deliveries.check_trip_files(inspected)
    )
    assert dict(loaded.groupBy("source_file").count().collect()) == {"at the limit": 20}


def test_duplicate_json_key_uses_last_value(spark):
    src = '{"extra": 1, "extra": "n/a", "EXTRA": null}'
    raw = make_df(spark, "raw_trips", [make_raw_row(1, src)] * 2)
    drift_by_field = {
        row.field: (row.value_kind, row.status, row.file_share)
        for row in raw_records.detect_key_drift(raw).collect()
    }
    assert drift_by_field == {
        "extra": ("string", "expected", 1),
        "EXTRA": ("null", "case_variant", 1),
    }
    (quarantined,) = raw_records.find_malformed_records(raw).collect()
    assert (quarantined.src, quarantined.errors) == (src, [("extra", "number", "n/a")])


def test_detects_json_value_types_regardless_of_content(spark):
    # Synthetic record with duplicate keys in a nested object and strings that resemble other JSON types.
    src = r"""{"meter": {"a": 1, "a": 2}, "extra": "s \"1\" \u00e9\\", "": "", "mta_tax": "[1]", "tip_amount": [1],
        "sealed": false, "huge": 1e999, "log": "%s"}""" % (
        r"\"line\n" * 20_000
    )
    raw = make_df(spark, "raw_trips", [make_raw_row(1, src), make_raw_row(2, src[:-9])])
    assert dict(
        raw_records.detect_key_drift(raw)
        .filter("row_count = 1")
        .select("field", "value_kind")
        .collect()
    ) == {
        **dict.fromkeys(["extra", "", "mta_tax", "log"], "string"),
        **{
            "meter": "object",
            "tip_amount": "array",
            "sealed": "boolean",
            "huge": "number",
        },
    }
    assert dict(
        raw_records.find_malformed_records(raw)
        .select("source_row_number", "errors")
        .collect()
    ) == {
        1: [
            ("extra", "number", 's "1" é\\'),
            ("mta_tax", "number", "[1]"),
            ("tip_amount", "number", None),
        ],
        2: [("$", "object", None)],
    }


def test_load_with_gaps_or_truncation_is_incomplete(spark):
    first_load = [make_trip(row_number) for row_number in range(1, 131)]
    second_load = [
        make_trip(row_number, loaded_at=SECOND_LOAD)
        for row_number in (-1, 0, 1, 63, 63, 64, 127)
    ]
    actual = (
        row_coverage(make_typed_df(spark, first_load + second_load))
        .orderBy("loaded_at")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        (130, 130, 130, 0, 0, True),
        (7, 4, 127, 123, 3, False),
    ]


def test_reversal_cancels_duplicate_before_original_trip(spark):
    charge_and_reversal_counts = [(1, 1), (2, 1), (3, 1), (2, 3), (0, 1)]
    rows = [
        make_trip(10 * day + i, datetime(2024, 1, day), total_amount=total)
        for day, (charge_count, reversal_count) in enumerate(
            charge_and_reversal_counts, 1
        )
        for i, total in enumerate([10] * charge_count + [-10] * reversal_count)
    ]
    daily_revenue = duplicates.net_revenue(make_typed_df(spark, rows)).orderBy(
        "pickup_date"
    )
    metrics = daily_revenue.select(
        "gross_trips", "reversed_trips", "repeated_trips", "net_trips", "net_cents"
    ).collect()
    assert metrics == [
        (1, 1, 0, 0, 0),
        (2, 1, 0, 1, 1000),
        (3, 1, 1, 1, 1000),
        (2, 2, 0, 0, 0),
    ]


def test_value_drift_flags_only_load_with_amounts_in_cents(spark):
    def make_load(name, factor):
        return [
            make_trip(
                row_number,
                source_file=name,
                total_amount=(12 + row_number % 30) * factor,
            )
            for row_number in range(60)
        ]

    rows = [
        *make_load("a", 1),
        *make_load("b", 1),
        *make_load("c", 1),
        *make_load("cents", 100),
    ]
    drifted = (
        value_drift(make_typed_df(spark, rows))
        .filter("has_drifted")
        .select("source_file", "metric", "row_count")
    )
    assert drifted.collect() == [("cents", "total_amount", 60)]
    assert (
        value_drift(make_typed_df(spark, rows[120:]))
        .filter("stability_index IS NOT NULL OR has_drifted")
        .isEmpty()
    )


def test_trailing_json_content_booleans_and_date_only_values_are_cast_errors(spark):
    records = [
        make_record_json() + ',"x":1',
        make_record_json(total_amount=True),
        make_record_json(tpep_pickup_datetime="2024-01-15"),
    ]
    raw = make_df(
        spark,
        "raw_trips",
        [make_raw_row(row_number, src) for row_number, src in enumerate(records)],
    )
    error_fields = (
        raw_records.find_malformed_records(raw)
        .orderBy("source_row_number")
        .select("errors.field")
    )
    assert error_fields.collect() == [
        (["$"],),
        (["total_amount"],),
        (["tpep_pickup_datetime"],),
    ]


def test_distinct_rows_sharing_row_number_within_load_are_key_collisions(spark):
    raw = make_df(
        spark,
        "raw_trips",
        [make_raw_row(1, make_record_json(total_amount=total)) for total in (1, 2, 2)],
    )
    assert raw_records.find_key_collisions(raw).select(
        "staged_rows", "lost_trips"
    ).collect() == [(3, 1)]


def test_heavily_duplicated_trip_forms_one_group_without_pairwise_comparison(spark):
    copies = 200_000
    trips = (
        make_typed_df(spark, [make_trip()])
        .drop("source_row_number")
        .selectExpr("*", f"explode(sequence(1L, {copies}L)) AS source_row_number")
    )
    assert duplicates.find_near_duplicates(trips).groupBy(
        "group_id", "group_size"
    ).count().first()[1:] == (copies, copies)
    assert (
        duplicates.find_duplicates(trips).groupBy("original_trip_id").count().first()[1]
        == copies - 1
    )
