"""Tests for wall-clock timestamp and monetary arithmetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farehouse.functions import clock, numbers


def make_time_range_df(spark, start, end=None):
    return spark.sql(
        f"SELECT TIMESTAMP_NTZ '{start}' AS start, TIMESTAMP_NTZ '{end or start}' AS end"
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-01 00:00:59", "2024-01-01 00:01:01", 1),
        ("2024-01-01 00:00:00", "2024-01-01 00:00:59.999999", 0),
        ("2024-02-28 23:59:30", "2024-03-01 00:00:10", 1441),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80),
        ("1969-12-31 23:59:59", "1970-01-01 00:00:00", 1),
    ],
)
def test_duration_counts_wall_clock_minute_boundaries(spark, start, end, minutes):
    assert (
        make_time_range_df(spark, start, end)
        .select(clock.count_minute_boundaries("start", "end"))
        .first()[0]
        == minutes
    )


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark):
    assert make_time_range_df(spark, "2024-03-10 02:30:00").select(
        clock.truncate_to_hour("start")
    ).first()[0] == datetime(2024, 3, 10, 2)


@pytest.mark.parametrize(
    "time",
    ["2024-03-10 02:30:00.000001", "1950-06-01 12:00:00", "2037-12-31 23:59:59.999999"],
)
def test_microsecond_conversion_round_trips(spark, time):
    origin = date(2024, 1, 1)
    actual = (
        make_time_range_df(spark, time)
        .select(clock.from_micros(clock.to_micros("start", origin), origin))
        .first()[0]
    )
    assert actual == datetime.fromisoformat(time)


@pytest.mark.parametrize(
    ("value", "whole", "cents"),
    [
        (1.5, 2, 150),
        (-2.5, -3, -250),
        (1.005, 1, 101),
        (-0.125, 0, -13),
        (math.nan, None, None),
        (1e30, None, None),
    ],
)
def test_rounds_half_away_from_zero(spark, value, whole, cents):
    rounded = spark.range(1).select(
        numbers.round_to_bigint(F.lit(value)), numbers.to_cents(F.lit(value))
    )
    assert rounded.first() == (whole, cents)


def test_floor_division_matches_python(spark):
    rows = spark.range(-7, 8).select("id", numbers.floor_div("id", 3)).collect()
    assert all(quotient == dividend // 3 for dividend, quotient in rows)


def test_exceeds_percent_is_false_at_exact_threshold(spark):
    above_threshold = spark.range(60).filter(
        numbers.exceeds_percent("id", F.lit(1000), 5.7)
    )
    assert [row.id for row in above_threshold.collect()] == [58, 59]
