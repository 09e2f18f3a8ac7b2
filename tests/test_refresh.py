"""Verify that incremental builds produce the same results as a full rebuild."""

from datetime import date, datetime

import pytest

from farehouse.models import relations
from farehouse.models.marts import AIRPORT_MART, DAILY_MART, HOURLY_MART
from farehouse.plans import queries
from farehouse.plans.build import build_models, merge_fact
from farehouse.plans.load import load_zones
from farehouse.plans.refresh import refresh_marts, read_trips_for_dates
from farehouse.storage.merge import compact
from farehouse.storage.table import place_of
from tests.builders import (
    SECOND_LOAD,
    ZONES,
    make_record_json,
    make_zone_dimension,
    make_df,
    make_raw_row,
    make_trip,
    make_trips_df,
)
from tests.compare import assert_same_rows

MARTS = (DAILY_MART, HOURLY_MART, AIRPORT_MART)


@pytest.fixture
def merge_pickups(spark, warehouse):
    """Seed the fact table and marts, and return a helper that upserts airport trips from {row number: pickup time}."""

    def merge(pickups):
        rows = [
            make_trip(row, pickup, pulocationid=4) for row, pickup in pickups.items()
        ]
        merge_fact(warehouse, make_trips_df(spark, rows), make_zone_dimension(spark))

    merge(
        {
            1: datetime(2024, 1, 31, 23, 50),
            2: datetime(2024, 2, 1, 0, 5),
            3: datetime(2024, 6, 15, 9),
        }
    )
    refresh_marts(warehouse, MARTS)
    return merge


def test_refresh_applies_multiple_merges_without_rewriting_unaffected_months(
    warehouse, merge_pickups
):
    june_folders = [
        warehouse.table(mart.relation).latest().only({"2024-06"}).folders
        for mart in MARTS
    ]
    merge_pickups({2: datetime(2024, 3, 5, 8)})
    merge_pickups({4: datetime(2024, 3, 6, 0, 10)})
    refresh_marts(warehouse, MARTS)
    for mart, folders in zip(MARTS, june_folders):
        rebuilt_df = mart.aggregate(warehouse.read(relations.FACT))
        assert_same_rows(warehouse.read(mart.relation).toArrow(), rebuilt_df.toArrow())
        assert (
            warehouse.table(mart.relation).latest().only({"2024-06"}).folders == folders
        )


def test_refresh_is_noop_when_no_trips_changed(warehouse, merge_pickups):
    merge_pickups({4: datetime(2024, 1, 1)})
    refresh_marts(warehouse)
    version_before = warehouse.table(relations.DAILY_REVENUE).latest()
    compact(warehouse.table(relations.FACT))
    merge_pickups({})
    refresh_marts(warehouse)
    assert warehouse.table(relations.DAILY_REVENUE).latest() == version_before


def test_incremental_build_reads_only_new_records_and_matches_full_build(
    spark, warehouse
):
    raw_table = warehouse.table(relations.RAW_TRIPS)
    fact_table = warehouse.table(relations.FACT)
    load_zones(warehouse, make_df(spark, "zone_lookup", ZONES))
    raw_table.append(
        make_df(
            spark,
            "raw_trips",
            [
                make_raw_row(1, make_record_json(extra="n/a")),
                make_raw_row(2, make_record_json(), SECOND_LOAD),
            ],
        )
    )
    build_models(warehouse)
    updated_json = make_record_json(total_amount=20)
    raw_table.append(
        make_df(
            spark,
            "raw_trips",
            [
                make_raw_row(1, updated_json, SECOND_LOAD),
                make_raw_row(2, updated_json),
                make_raw_row(3, updated_json),
            ],
        )
    )
    # Strict parsing would fail if the first record were read again.
    build_models(warehouse, strict=True, incremental=True)
    assert (
        fact_table.latest().notes["inserted"],
        fact_table.latest().notes["updated"],
    ) == (1, 1)
    incremental_dfs = [
        warehouse.read(relation) for relation in relations.FACT_AND_MARTS
    ]
    build_models(warehouse)
    for df, relation in zip(incremental_dfs, relations.FACT_AND_MARTS):
        assert_same_rows(df.toArrow(), warehouse.read(relation).toArrow())


def test_single_date_refresh_reads_one_month_partition(warehouse, merge_pickups):
    merge_pickups({3: datetime(2024, 3, 2)})
    fact_table = warehouse.table(relations.FACT)
    trips_df = read_trips_for_dates(fact_table, fact_table.latest(), {date(2024, 2, 1)})
    assert (
        len(fact_table.read().inputFiles()),
        len(trips_df.inputFiles()),
        trips_df.count(),
    ) == (3, 1, 1)


def test_single_row_merge_rewrites_only_affected_data_file(spark, warehouse):
    rows = [
        make_trip(row, source_file=f"made_up_2024-01_{number}.parquet")
        for number in range(40)
        for row in range(50)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        merge_fact(warehouse, make_trips_df(spark, rows), make_zone_dimension(spark))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    before_df = warehouse.read(relations.FACT)
    (target_file_name,) = (
        before_df.filter(before_df.source_file == rows[0]["source_file"])
        .select("_metadata.file_name")
        .distinct()
        .first()
    )

    version = merge_fact(
        warehouse,
        make_trips_df(spark, [{**rows[0], "total_amount": 99}]),
        make_zone_dimension(spark),
    )
    after_df = warehouse.read(relations.FACT)
    (replaced_path,) = set(before_df.inputFiles()) - set(after_df.inputFiles())
    assert len(before_df.inputFiles()) > 4 and replaced_path.endswith(target_file_name)
    assert (
        version.notes["updated"],
        after_df.count(),
        after_df.filter("total_amount = 99").count(),
    ) == (1, len(rows), 1)


def test_compaction_query_leaves_one_small_file_per_partition(
    spark, data_dir, trial_warehouses
):
    queries.trip_fact_compaction(spark, data_dir)
    fact_table = trial_warehouses[0].table(relations.FACT)
    merged, compacted = (
        list(map(place_of, version.folders))
        for version in (fact_table.version(2), fact_table.latest())
    )
    assert len(merged) > len(set(merged)) == len(compacted)


def test_restated_marts_match_full_rebuild(spark, data_dir, trial_warehouses):
    queries.zone_change_restatement(spark, data_dir)
    (warehouse,) = trial_warehouses
    assert warehouse.table(relations.ZONES).latest().number == 2
    for mart in (DAILY_MART, HOURLY_MART):
        table = warehouse.table(mart.relation)
        assert not table.read(table.version(1)).exceptAll(table.read()).isEmpty()
        assert_same_rows(
            table.read().toArrow(),
            mart.aggregate(warehouse.read(relations.FACT)).toArrow(),
        )
