"""Verify that each data test detects its injected violation and that nulls fail only ``not_null``."""

import json

from farehouse.quality import data_tests
from farehouse.quality.data_tests import (
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
)

DATA_TESTS = [
    *not_null("rides", "id"),
    unique("rides", "id"),
    accepted_values("rides", "kind", ["card", "rider's tab"]),
    relationships("rides", "zone", "zones", "id"),
]


def make_models(spark, rides):
    return {
        "rides": spark.createDataFrame(rides, "id int, kind string, zone int"),
        "zones": spark.createDataFrame([(1,), (1,), (None,)], "id int"),
    }


def failures(spark, rides):
    return {
        row.test: row.failures
        for row in data_tests.run_tests(make_models(spark, rides), DATA_TESTS).collect()
    }


def test_valid_rows_pass_all_data_tests(spark):
    report = data_tests.run_tests(
        make_models(spark, [(1, "card", 1), (2, "rider's tab", 1)]), DATA_TESTS
    )
    assert [row.passed for row in report.collect()] == [True] * 4
    assert data_tests.failed_tests(report) == []


def test_nulls_fail_only_the_not_null_test(spark):
    expected = {"not_null": 2, "unique": 0, "accepted_values": 0, "relationships": 0}
    assert failures(spark, [(None, None, None)] * 2) == expected


def test_counts_orphans_by_row_and_other_failures_by_distinct_value(spark):
    rides = [(1, "Card", 9), (1, "Card", 9), (1, "cash", 9), (2, "card", 1)]
    assert failures(spark, rides) == {
        "not_null": 0,
        "unique": 1,
        "accepted_values": 2,
        "relationships": 3,
    }


def test_failing_rows_returns_full_record_once_per_test(spark):
    rows = data_tests.failing_rows(
        make_models(spark, [(1, "cash", 9), (2, "card", 1)]), DATA_TESTS
    ).collect()
    assert sorted((row.test, row.value) for row in rows) == [
        ("accepted_values", "cash"),
        ("relationships", "9"),
    ]
    assert all(
        json.loads(row.record) == {"id": 1, "kind": "cash", "zone": 9} for row in rows
    )


def test_accepted_range_is_inclusive_and_allows_nulls(spark):
    models = make_models(
        spark, [(ride_id, "card", 1) for ride_id in (0, 1, 5, 6, 6, None)]
    )
    assert (
        data_tests.run_tests(models, [accepted_range("rides", "id", 1, 5)])
        .first()
        .failures
        == 3
    )
