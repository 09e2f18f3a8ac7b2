"""Verify that physical plans retain the properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from farehouse.models import relations, staging
from farehouse.plans import trials
from farehouse.registry import QUERIES
from farehouse.storage.merge import find_matches
from tests.builders import make_record_json, make_df, make_raw_row
from tests.compare import assert_same_rows, run_reference_sql


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate every table exceeding the broadcast threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_report_prunes_columns_and_pushes_down_cleaning_filters(spark, data_dir, plan):
    plan_text = plan(QUERIES["top_pickup_boroughs"](spark, data_dir))
    assert plan_text.count("trip_records.parquet") == 1
    assert "LessThanOrEqual(total_amount,1000.0)" in plan_text
    assert "tip_amount" not in plan_text and "md5" not in plan_text


def test_trips_are_partially_deduplicated_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"row_number\(\), 1, Partial", plan(QUERIES["kpi_summary"](spark, data_dir))
    )


def test_as_of_join_deduplicates_once_for_both_sides(spark, data_dir, plan):
    df = QUERIES["dropoff_to_next_pickup"](spark, data_dir)
    df.collect()
    executed_plan = plan(df).partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("Scan parquet"),
        executed_plan.count("WindowGroupLimit"),
    ) == (1, 2)


def test_json_is_parsed_once_per_record(spark, data_dir, plan):
    assert plan(QUERIES["staging_trips"](spark, data_dir)).count("from_json(") == 1


def test_staging_prunes_unused_variant_fields(spark, warehouse, plan):
    raw_df = make_df(
        spark, "raw_trips", [make_raw_row(1, make_record_json())]
    ).withColumn("src", F.parse_json("src"))
    plan_text = plan(
        staging.parse_raw_records(warehouse.store(relations.RAW_TRIPS, raw_df)).select(
            "total_amount"
        )
    )
    assert "ReadSchema: struct<src:struct<0:binary,1:timestamp,2:double>>" in plan_text


@pytest.mark.parametrize(
    "name", ["daily_revenue_trend", "route_fare_outliers", "repeated_rides"]
)
def test_query_does_not_force_broadcast(spark, data_dir, plan, no_broadcasts, name):
    df = QUERIES[name](spark, data_dir)
    assert "Broadcast" not in plan(df)
    assert_same_rows(df.toArrow(), run_reference_sql(name, data_dir))


def test_merge_matching_pushes_down_key_filters_without_forcing_broadcast(
    spark, data_dir, plan, no_broadcasts
):
    fact_table = trials.warehouse_with_fact(spark, data_dir).table(relations.FACT)
    version = fact_table.latest()
    matches_df = find_matches(
        fact_table, version, version.only({"m2024-02"}), relations.FACT.key
    )
    plan_text = plan(matches_df)
    assert (
        "Broadcast" not in plan_text
        and "trip_id" not in plan_text
        and "total_amount" not in plan_text
    )
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(source_file", plan_text)
    assert all("=m2024-02_" in path for path in matches_df.inputFiles())
