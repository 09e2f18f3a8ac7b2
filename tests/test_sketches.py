"""Verify that sketch estimates stay within their documented error bounds."""

import math

import pytest

from farehouse.reports import queries as reports
from farehouse.reports import sketches
from farehouse.reports.routes import ROUTE_KEY
from tests.compare import run_reference_sql


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_reference_sql("trip_fact", data_dir).to_pandas()


def test_quantile_rank_error_is_within_half_percent(spark, data_dir, fact):
    rows = reports.approx_zone_trip_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * fact.pickup_location_id.nunique(dropna=False)
    for row in rows:
        location_ids = fact.pickup_location_id
        values = sorted(
            fact[row.metric][
                location_ids.isna() if row[0] is None else location_ids == row[0]
            ]
        )
        assert row.trip_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_route_counts_are_within_five_percent(spark, data_dir, fact):
    trips = fact.dropna(subset=list(ROUTE_KEY))
    trips_by_period = {("total", None): trips}
    trips_by_period.update(
        {("day", day): rows for day, rows in trips.groupby("pickup_date")}
    )
    months = trips.pickup_date.map(lambda day: day.replace(day=1))
    trips_by_period.update(
        {("month", month): rows for month, rows in trips.groupby(months)}
    )
    actual = {
        row[:2]: row[2:]
        for row in reports.approx_distinct_routes(spark, data_dir).collect()
    }
    assert actual == {
        period: (
            len(rows),
            pytest.approx(len(rows.drop_duplicates(list(ROUTE_KEY))), rel=0.05, abs=2),
        )
        for period, rows in trips_by_period.items()
    }


def assert_frequent_routes(actual, trips):
    counts = trips.groupby(["pickup_hour_of_day", *ROUTE_KEY]).size()
    hourly_totals = counts.groupby("pickup_hour_of_day").transform("sum")
    assert set(counts[counts >= 0.005 * hourly_totals].index) <= {
        row[:3] for row in actual
    }
    for row in actual:
        assert row.hour_trips == hourly_totals[row[:3]]
        assert counts[row[:3]] >= 0.004 * row.hour_trips
        assert abs(row.estimated_trips - counts[row[:3]]) <= 0.001 * row.hour_trips


def test_frequent_routes(spark, data_dir, fact):
    assert_frequent_routes(
        reports.approx_frequent_routes(spark, data_dir).collect(), fact
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(200_000).selectExpr(
        "0 AS pickup_hour_of_day",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 257 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END"
        " AS pickup_location_id",
        "1L AS dropoff_location_id",
    )
    actual = sketches.frequent_routes(trips_df).collect()
    assert {row.pickup_location_id for row in actual} == {-1, -3}
    assert_frequent_routes(actual, trips_df.toPandas())
