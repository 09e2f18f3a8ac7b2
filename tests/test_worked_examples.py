"""Tests that compare reports on a few synthetic trips against hand-calculated results."""

from datetime import date, datetime

from farehouse.models import staging
from farehouse.models.fact import fact_rows
from farehouse.models.marts import daily_revenue
from farehouse.quality.reloads import restatements
from farehouse.quality.trip_checks import summarize_vendor_errors
from farehouse.reports.revenue import decompose_revenue_change
from tests.builders import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    make_zone_dimension,
    make_df,
    make_trip,
    make_trips_df,
)

FEBRUARY = datetime(2024, 2, 15, 12)


def make_fact_df(spark, rows):
    return fact_rows(make_trips_df(spark, rows), make_zone_dimension(spark))


def test_trip_failing_two_checks_counts_under_each_but_once_as_invalid(spark):
    rows = [
        make_trip(1),
        make_trip(2, seconds=30, passenger_count=0),
        make_trip(3, total_amount=14),
        make_trip(4, dolocationid=99),
        make_trip(5, FEBRUARY),
        make_trip(6, vendorid=2, passenger_count=None),
    ]
    assert sorted(summarize_vendor_errors(make_fact_df(spark, rows)).collect()) == [
        (1, date(2024, 1, 1), 4, 1, 1, 1, 1, 0.25),
        (1, date(2024, 2, 1), 1, 0, 0, 0, 0, 1),
        (2, date(2024, 1, 1), 1, 0, 0, 0, 1, 0),
    ]


def test_revenue_change_decomposes_into_price_volume_and_mix(spark):
    zones = [
        {"locationid": 1, "borough": "Aldmere", "zone": "Cheap"},
        {"locationid": 2, "borough": "Aldmere", "zone": "Dear"},
    ]
    january = [
        make_trip(1, total_amount=10),
        make_trip(2, pulocationid=2, total_amount=30),
    ]
    february = [
        make_trip(3, FEBRUARY, total_amount=12),
        *(
            make_trip(row, FEBRUARY, pulocationid=2, total_amount=30)
            for row in (4, 5, 6)
        ),
    ]
    effects_df = decompose_revenue_change(
        daily_revenue(
            fact_rows(
                make_trips_df(spark, january + february),
                make_zone_dimension(spark, zones),
            )
        )
    )
    # Revenue rises from 40 to 102: one trip costs 2 more (price), two trips are added at the prior average
    # of 20 (volume), and one trip shifts from the low-fare zone to the high-fare zone (mix).
    assert effects_df.select(
        "price_effect", "volume_effect", "mix_effect"
    ).collect() == [(2, 40, 20)]


def test_restatements_move_corrected_trip_to_new_date_and_ignore_voided_version(spark):
    rows = [
        *[make_trip(1, total_amount=10)] * 2,
        make_trip(2, total_amount=20),
        make_trip(2, FEBRUARY, loaded_at=SECOND_LOAD, total_amount=25),
        make_trip(1, loaded_at=THIRD_LOAD, total_amount=-10),
    ]
    staged_df = staging.clean_trips(
        staging.cast_flat_rows(make_df(spark, "trip_records", rows))
    )
    assert sorted(restatements(staged_df).collect()) == [
        (date(2024, 1, 15), FIRST_LOAD, 2, 0, 3000, 2, 3000),
        (date(2024, 1, 15), SECOND_LOAD, 0, 1, -2000, 1, 1000),
        (date(2024, 2, 15), SECOND_LOAD, 1, 0, 2500, 1, 2500),
    ]
