"""Test the trip fact table and marts against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from farehouse.models import marts
from farehouse.models.fact import FACT_COLUMNS, fact_rows
from farehouse.reports import airports, demand, revenue
from tests.builders import (
    SECOND_LOAD,
    THIRD_LOAD,
    make_zone_dimension,
    make_trip,
    make_trips_df,
)


def make_fact_df(spark, *rows):
    return fact_rows(make_trips_df(spark, list(rows)), make_zone_dimension(spark))


def test_fact_derives_surrogate_key_date_parts_zones_and_ratios(spark):
    fact = make_fact_df(
        spark,
        make_trip(
            7,
            datetime(2024, 3, 10, 2, 30, 59),
            seconds=2,
            dolocationid=4,
            passenger_count=2.5,
        ),
    )
    (row,) = fact.collect()
    assert tuple(fact.columns) == FACT_COLUMNS
    assert row.trip_id == hashlib.md5(b"made_up_2024-01.parquet|7").hexdigest()
    assert (row.pickup_hour, row.pickup_date) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 10),
    )
    assert (row.pickup_hour_of_day, row.pickup_day_name, row.trip_duration_minutes) == (
        2,
        "Sun",
        1,
    )
    assert (row.pickup_zone, row.dropoff_zone, row.is_airport_trip) == (
        "Old Quay",
        "Halvern Airport",
        True,
    )
    assert (row.passenger_count, row.tip_pct_of_fare, row.revenue_per_mile) == (
        3,
        0.2,
        5.4,
    )


@pytest.mark.parametrize(
    ("later_version", "total"),
    [
        (make_trip(loaded_at=THIRD_LOAD, total_amount=30), 30),
        (make_trip(loaded_at=THIRD_LOAD, total_amount=-30), 20),
        (make_trip(loaded_at=None, total_amount=40), 40),
    ],
    ids=[
        "the latest wins",
        "an invalid one hides nothing",
        "no load time counts as latest",
    ],
)
def test_deduplicates_to_latest_valid_trip_version(spark, later_version, total):
    second_version = make_trip(loaded_at=SECOND_LOAD, total_amount=20)
    assert [
        row.total_amount
        for row in make_fact_df(
            spark, second_version, later_version, make_trip(), second_version
        ).collect()
    ] == [total]


def test_unknown_zones_and_zero_divisors_yield_nulls_without_dropping_trips(spark):
    (row,) = make_fact_df(
        spark,
        make_trip(pulocationid=99, dolocationid=None, fare_amount=0, trip_distance=0),
    ).collect()
    assert (
        row.pickup_zone,
        row.dropoff_borough,
        row.tip_pct_of_fare,
        row.revenue_per_mile,
    ) == (None,) * 4
    assert row.is_airport_trip is False


def test_is_airport_requires_exact_name_match(spark):
    names = [
        "Halvern Airport",
        "halvern airport",
        "Halvern Airport ",
        "Halvern Airport East",
        None,
    ]
    zones = make_zone_dimension(
        spark,
        [
            {"locationid": location_id, "zone": name}
            for location_id, name in enumerate(names)
        ],
    )
    assert [row.is_airport for row in zones.orderBy("location_id").collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_zones_with_same_name_are_grouped_in_daily_but_not_hourly_mart(spark):
    fact = make_fact_df(
        spark, make_trip(1, pulocationid=2), make_trip(2, pulocationid=3)
    )
    assert [row.trip_count for row in marts.daily_revenue(fact).collect()] == [2]
    assert [row.trip_count for row in marts.hourly_demand(fact).collect()] == [1, 1]


@pytest.mark.parametrize(
    "mart", [marts.DAILY_MART, marts.HOURLY_MART, marts.AIRPORT_MART]
)
def test_mart_reads_only_declared_input_columns(spark, mart):
    fact = make_fact_df(spark, make_trip(pulocationid=4))
    assert (
        mart.aggregate(fact.select(*mart.inputs)).schema == mart.aggregate(fact).schema
    )


def test_daily_trend_weights_zones_equally_and_yield_weights_by_distance(spark):
    rows = [
        make_trip(row_number, total_amount=20, trip_distance=10)
        for row_number in range(3)
    ]
    daily = marts.daily_revenue(
        make_fact_df(
            spark, *rows, make_trip(3, total_amount=33, trip_distance=1, pulocationid=2)
        )
    )
    assert revenue.daily_trend(daily).first().avg_revenue_per_mile == 17.5
    assert revenue.yield_per_mile(daily).first().revenue_per_mile == 3


def test_top_zones_breaks_ties_by_name_with_nulls_last(spark):
    hourly = marts.hourly_demand(
        make_fact_df(
            spark, *(make_trip(zone, pulocationid=zone) for zone in (99, 4, 1, 2))
        )
    )
    assert [row.pickup_borough for row in demand.top_zones(hourly, 3).collect()] == [
        "Aldmere",
        "Brenwick",
        "Corvale",
    ]


def test_airport_percentage_is_derived_from_rounded_share(spark):
    hourly = spark.sql(
        "SELECT 0 AS pickup_hour_of_day, 10000000L AS trip_count, 1234496L AS airport_trip_count"
    )
    assert airports.share_by_hour(hourly).first().airport_trip_share == 0.12345
    assert airports.percent_by_hour(hourly).first().airport_trip_pct == 12.35
