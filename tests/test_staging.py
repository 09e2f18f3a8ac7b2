"""Test type casting and cleaning of raw records. The malformed values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farehouse.models import relations, staging
from tests.builders import NOON, make_record_json, make_df, make_raw_row, make_trip
from tests.compare import assert_same_rows


@pytest.fixture(params=["text", "variant"])
def raw(request, spark):
    """Return a factory that builds a raw DataFrame from JSON records, parametrized over string and VARIANT input."""

    def make_raw_df(*records):
        df = make_df(
            spark,
            "raw_trips",
            [make_raw_row(row, src) for row, src in enumerate(records)],
        )
        return (
            df if request.param == "text" else df.withColumn("src", F.parse_json("src"))
        )

    return make_raw_df


def collect_typed_column(raw_df, column):
    return [
        row[column]
        for row in staging.parse_raw_records(raw_df)
        .orderBy("source_row_number")
        .collect()
    ]


def test_numeric_fields_accept_only_json_numbers_and_plain_decimal_strings(raw):
    valid_cases = [
        (0, 0),
        (1, 1),
        (12, 12.0),
        (1e-7, 1e-7),
        (2.5e10, 2.5e10),
        ("12.50", 12.5),
        ("-.5", -0.5),
        ("+3", 3.0),
    ]
    invalid_values = [
        None,
        True,
        False,
        "",
        "n/a",
        "12,50",
        "12d",
        " 12",
        "1e2",
        "2.5E10",
        "NaN",
        [1],
        {"a": 1},
    ]
    values, expected = zip(*valid_cases, *((value, None) for value in invalid_values))
    assert collect_typed_column(
        raw(*(make_record_json(fare_amount=value) for value in values)), "fare_amount"
    ) == list(expected)


def test_integer_fields_are_rounded_and_preserve_int64_precision(raw):
    values, expected = zip(
        (1.5, 2),
        (-1.5, -2),
        ("2.5", 3),
        (0.49, 0),
        (2**63 - 1, 2**63 - 1),
        (1e30, None),
    )
    assert collect_typed_column(
        raw(*(make_record_json(passenger_count=value) for value in values)),
        "passenger_count",
    ) == list(expected)


def test_timestamps_require_valid_date_and_time(raw):
    cases = {
        "2024-01-15 12:00:00": NOON,
        "2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        **dict.fromkeys(
            [
                "2024-01-15",
                "2024-02-30 12:00:00",
                "2024-01-15 25:00:00",
                "15/01/2024 12:00",
                20240115,
            ]
        ),
    }
    assert collect_typed_column(
        raw(*(make_record_json(tpep_pickup_datetime=value) for value in cases)),
        "pickup_at",
    ) == list(cases.values())


def test_keys_are_case_sensitive_and_top_level(raw):
    records = (
        '{"Airport_fee": 1}',
        '{"airport_fee": 2}',
        '{"fees": {"Airport_fee": 3}}',
        "[4]",
        "null",
        None,
    )
    assert collect_typed_column(raw(*records), "airport_fee") == [
        1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_duplicate_json_key_does_not_affect_scientific_notation_parsing(spark):
    records = [
        f'{{"extra": 1, "extra": 2, "fare_amount": {value}}}'
        for value in ("2.5e10", '"2.5E10"')
    ]
    raw_df = make_df(
        spark, "raw_trips", [make_raw_row(row, src) for row, src in enumerate(records)]
    )
    assert collect_typed_column(raw_df, "fare_amount") == [2.5e10, None]


def test_malformed_json_yields_null_fields(spark):
    records = [
        make_record_json()[:-1],
        make_record_json() + " x",
        make_record_json() * 2,
        make_record_json().replace('"', "'"),
        make_record_json() + ',"x":1',
    ]
    raw_df = make_df(
        spark, "raw_trips", [make_raw_row(row, src) for row, src in enumerate(records)]
    )
    assert collect_typed_column(raw_df, "total_amount") == [None] * 5


def test_strict_parsing_fails_even_on_row_that_cleaning_would_drop(raw):
    raw_df = raw(
        make_record_json(), make_record_json(tip_amount="n/a", total_amount=-1)
    )
    assert staging.clean_trips(staging.parse_raw_records(raw_df)).count() == 1
    with pytest.raises(
        SparkRuntimeException,
        match="tip_amount is no double in made_up_2024-01.parquet row 1",
    ):
        staging.clean_trips(staging.parse_raw_records(raw_df, strict=True)).count()


@pytest.mark.parametrize(
    ("key", "value"), [("PULocationID", True), ("tpep_pickup_datetime", "2024-01-15")]
)
def test_strict_parsing_fails_on_booleans_and_date_only_values(raw, key, value):
    with pytest.raises(SparkRuntimeException, match=f"{key} is no"):
        staging.parse_raw_records(
            raw(make_record_json(**{key: value})), strict=True
        ).collect()


def test_strict_parsing_accepts_nulls_and_missing_keys(raw):
    raw_df = raw(make_record_json(tip_amount=None), "{}")
    assert_same_rows(
        staging.parse_raw_records(raw_df, strict=True).toArrow(),
        staging.parse_raw_records(raw_df).toArrow(),
    )


def test_staging_sql_view_matches_dataframe_api(raw, warehouse):
    raw_df = raw(
        make_record_json(),
        make_record_json(fare_amount="7.25", RatecodeID=1.5),
        make_record_json(extra="1e2"),
        make_record_json(total_amount=-1),
    )
    stored_df = warehouse.store(relations.RAW_TRIPS, raw_df.coalesce(1))
    view_df = warehouse.spark.sql(
        staging.staging_query(stored_df, warehouse.sql_name(relations.RAW_TRIPS))
    )
    assert_same_rows(
        view_df.toArrow(),
        staging.clean_trips(staging.parse_raw_records(raw_df)).toArrow(),
    )


def test_cleaning_keeps_boundary_values_and_drops_invalid_rows(spark):
    valid_cases = [
        {"trip_distance": 0},
        {"trip_distance": 100},
        {"total_amount": 0},
        {"total_amount": 1000},
    ]
    invalid_cases = [
        *({"trip_distance": miles} for miles in (-0.01, 100.01, None, math.nan)),
        *({"total_amount": total} for total in (-0.01, 1000.01, None, math.nan)),
        *(
            {"seconds": 0},
            {"seconds": -1},
            {"tpep_pickup_datetime": None},
            {"tpep_dropoff_datetime": None},
        ),
    ]
    df = make_df(
        spark,
        "trip_records",
        [
            make_trip(row, **overrides)
            for row, overrides in enumerate(valid_cases + invalid_cases)
        ],
    )
    assert {
        row.source_row_number
        for row in staging.clean_trips(staging.cast_flat_rows(df)).collect()
    } == {0, 1, 2, 3}
