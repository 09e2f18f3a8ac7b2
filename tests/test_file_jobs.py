"""Test the file-based jobs against a pure Python reference implementation that reads the same files."""

import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.models import relations
from farehouse.plans import build, drills, rehearsals
from farehouse.plans import queries as plans
from farehouse.plans.dictionary import publish_dictionary
from farehouse.quality.queries import preload_file_checks
from farehouse.sources.fields import FILE_KEYS
from farehouse.streaming.queries import stream_file_ingest, stream_files_to_marts
from tests.builders import FIRST_LOAD, ZONE_CSV, to_parquet_bytes, record, write_tables
from tests.compare import run_reference_sql


@dataclass
class Delivery:
    name: str
    at: datetime
    size: int
    columns: set[str] | None
    rows: list[dict]

    @property
    def trips(self) -> dict[tuple[str, int], dict]:
        return {
            (self.name, row_number): row
            for row_number, row in enumerate(self.rows, 1)
            if is_valid(row)
        }


def get_timestamp(row, event="pickup"):
    value = row.get(f"tpep_{event}_datetime")
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def is_valid(row):
    pickup = get_timestamp(row)
    dropoff = get_timestamp(row, "dropoff")
    miles = row.get("trip_distance")
    total = row.get("total_amount")
    return (
        None not in (pickup, dropoff, miles, total)
        and pickup < dropoff
        and 0 <= miles <= 100
        and 0 <= total <= 1000
    )


def compute_expected_revenue(trips):
    return pytest.approx(sum(row["total_amount"] for row in trips)) if trips else None


def latest(deliveries):
    return list({delivery.name: delivery for delivery in deliveries}.values())


def read_deliveries(data_dir, table_name):
    """Return all deliveries in a table, oldest first."""

    def parse_delivery(file_name, delivered_at, content):
        try:
            file_table = pq.ParquetFile(io.BytesIO(content)).read()
        except (pa.ArrowException, OSError):
            return Delivery(file_name, delivered_at, len(content), None, [])
        return Delivery(
            file_name,
            delivered_at,
            len(content),
            set(file_table.column_names),
            file_table.to_pylist(),
        )

    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [parse_delivery(**row) for row in table.sort_by("delivered_at").to_pylist()]


def get_latest_trips(files):
    return {key: row for file in latest(files) for key, row in file.trips.items()}


def group_totals_by_date(trips):
    totals_by_date = defaultdict(dict)
    for key, row in trips.items():
        totals_by_date[get_timestamp(row).date()][key] = row["total_amount"]
    return totals_by_date


@pytest.fixture(scope="module")
def deliveries(data_dir):
    return read_deliveries(data_dir, "trip_files")


@pytest.fixture(scope="module")
def next_deliveries(data_dir):
    return read_deliveries(data_dir, "trip_files_next")


@pytest.fixture(scope="module")
def trips(deliveries):
    return [row for delivery in latest(deliveries) for row in delivery.trips.values()]


def load_zone_names(query_name, data_dir):
    zone_names = {
        zone["location_id"]: (zone["borough"], zone["zone"])
        for zone in run_reference_sql(query_name, data_dir).to_pylist()
    }
    return defaultdict(lambda: (None, None), zone_names)


def count_expected_mart_rows(trips, zone_names):
    daily_keys = {
        (get_timestamp(row).date(), zone_names[row["PULocationID"]]) for row in trips
    }
    hourly_keys = {
        (get_timestamp(row).date(), get_timestamp(row).hour, row["PULocationID"])
        for row in trips
    }
    return len(daily_keys), len(hourly_keys)


def test_raw_full_reload(spark, data_dir, deliveries):
    rows = plans.raw_full_reload(spark, data_dir).collect()
    expected = {
        (file.name, row_number): row
        for file in latest(deliveries)
        for row_number, row in enumerate(file.rows, 1)
    }
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert len({row.loaded_at for row in rows}) == 1 and rows[0].loaded_at is not None
    for row in rows:
        source = expected[row[:2]]
        numeric_values = tuple(
            map(
                source.get,
                ("PULocationID", "passenger_count", "total_amount", "Airport_fee"),
            )
        )
        assert (row.pickup_at, row[4:]) == (
            get_timestamp(source),
            pytest.approx(numeric_values, nan_ok=True, abs=0),
        )


def test_raw_load_report(spark, data_dir, deliveries):
    report = {
        row.file_name: (*row[1:6], bool(row.error))
        for row in plans.raw_load_report(spark, data_dir).collect()
    }
    counts = Counter(delivery.name for delivery in deliveries)
    expected = {}
    for file in latest(deliveries):
        status = (
            "unreadable" if file.columns is None else "loaded" if file.rows else "empty"
        )
        expected[file.name] = (
            counts[file.name],
            file.at,
            file.size,
            status,
            len(file.rows),
            file.columns is None,
        )
    assert report == expected


def test_preload_file_checks(spark, data_dir, deliveries):
    def compute_expected_checks(file):
        if file.columns is None:
            return False, None, None, None, None, False
        missing = FILE_KEYS.keys() - file.columns
        unexpected = file.columns - FILE_KEYS.keys()
        invalid_count = len(file.rows) - len(file.trips)
        passed = (
            bool(file.rows) and not missing and invalid_count * 20 <= len(file.rows)
        )
        return (
            True,
            len(file.rows),
            ",".join(sorted(missing)),
            ",".join(sorted(unexpected)),
            invalid_count,
            passed,
        )

    report = sorted(map(tuple, preload_file_checks(spark, data_dir).collect()))
    assert report == sorted(
        (file.name, file.at, *compute_expected_checks(file)) for file in deliveries
    )


def test_stream_file_ingest(spark, data_dir, deliveries):
    def compute_expected_stats(file):
        row_count = len(file.rows)
        return (
            file.columns is not None,
            row_count,
            row_count or None,
            len(file.trips),
            compute_expected_revenue(file.trips.values()),
        )

    actual = sorted(map(tuple, stream_file_ingest(spark, data_dir).collect()))
    assert actual == sorted(
        (file.name, file.at, *compute_expected_stats(file)) for file in deliveries
    )


def test_stream_files_to_marts(spark, data_dir, deliveries):
    totals = defaultdict(list)
    for row in {
        key: row for file in deliveries for key, row in file.trips.items()
    }.values():
        totals[get_timestamp(row).date()].append(round(100 * row["total_amount"]))
    expected = [
        (day, *[len(cents)] * 3, *[sum(cents)] * 3, True)
        for day, cents in totals.items()
    ]
    assert sorted(
        map(tuple, stream_files_to_marts(spark, data_dir).collect())
    ) == sorted(expected)


def test_warehouse_monthly_runs(spark, data_dir, deliveries):
    fact, expected = {}, []
    for month in sorted({f"{delivery.at:%Y-%m}" for delivery in deliveries}):
        staged = latest(
            delivery for delivery in deliveries if f"{delivery.at:%Y-%m}" <= month
        )
        batch = {key: row for file in staged for key, row in file.trips.items()}
        updated_count = len(batch.keys() & fact.keys())
        fact.update(batch)
        load_stats = (
            len(staged),
            sum(file.columns is None for file in staged),
            sum(len(file.rows) for file in staged),
        )
        expected.append(
            (
                month,
                *load_stats,
                len(batch) - updated_count,
                updated_count,
                len(fact),
                compute_expected_revenue(fact.values()),
            )
        )
    assert (
        sorted(map(tuple, plans.warehouse_monthly_runs(spark, data_dir).collect()))
        == expected
    )


def test_warehouse_run(spark, data_dir, deliveries, trips):
    zone_names = load_zone_names("zone_file_load", data_dir)
    daily_rows, hourly_rows = count_expected_mart_rows(trips, zone_names)
    dates = sorted(get_timestamp(row).date() for row in trips)
    borough_counts = Counter(zone_names[row["PULocationID"]][0] for row in trips)
    ranked_boroughs = sorted(
        borough_counts, key=lambda name: (-borough_counts[name], name)
    )
    assert dict(plans.warehouse_run(spark, data_dir).collect()) == {
        "data_tests": "passed",
        "raw_yellow_taxi_trips": str(
            sum(len(file.rows) for file in latest(deliveries))
        ),
        "fct_taxi_trips": str(len(trips)),
        "mart_daily_revenue": str(daily_rows),
        "agg_hourly_zone_demand": str(hourly_rows),
        "pickup_date_range": f"{dates[0]} to {dates[-1]}",
        "gross_revenue": f"{sum(row['total_amount'] for row in trips):.2f}",
        **{
            f"top_borough_{rank}": name
            for rank, name in enumerate(ranked_boroughs[:5], 1)
        },
    }


def test_warehouse_run_omits_summary_when_data_test_fails(spark, tmp_path):
    delivery = {
        "file_name": "a",
        "delivered_at": FIRST_LOAD,
        "content": to_parquet_bytes([record(payment_type=9)]),
    }
    input_dir = write_tables(
        tmp_path,
        trip_files=[delivery],
        zone_files=[{"fetched_at": FIRST_LOAD, "content": ZONE_CSV}],
    )
    assert dict(plans.warehouse_run(spark, input_dir).collect()) == {
        "data_tests": "failed"
    }


def test_warehouse_run_without_input_files(spark, tmp_path):
    summary = dict(plans.warehouse_run(spark, write_tables(tmp_path)).collect())
    assert summary.pop("data_tests") == "passed"
    assert (summary.pop("pickup_date_range"), summary.pop("gross_revenue")) == (
        None,
        None,
    )
    assert list(summary.values()) == ["0"] * 4


def test_warehouse_run_restart(spark, data_dir, trips):
    zone_names = load_zone_names("zone_dimension", data_dir)
    trips_by_date = defaultdict(list)
    for row in trips:
        trips_by_date[get_timestamp(row).date()].append(row)
    expected = [
        (
            day,
            len(rows),
            compute_expected_revenue(rows),
            *count_expected_mart_rows(rows, zone_names),
            len(rows),
            len(rows),
        )
        for day, rows in trips_by_date.items()
    ]
    assert sorted(
        map(tuple, drills.warehouse_run_restart(spark, data_dir).collect())
    ) == sorted(expected)


def test_warehouse_month_backfill(spark, data_dir, deliveries):
    def compute_expected_stats(month):
        files = [file for file in latest(deliveries) if re.search(month, file.name)]
        trips = list(get_latest_trips(files).values())
        return (
            len(files),
            sum(len(file.rows) for file in files),
            len(trips),
            compute_expected_revenue(trips) if trips else 0,
        )

    runs = [(1, "2024-03", "passed", True), (2, "2024-03", "missing_month", False)]
    runs += [
        (3, month, "passed", month != "2024-03")
        for month in ("2024-01", "2024-02", "2024-03")
    ]
    actual = sorted(
        map(tuple, rehearsals.warehouse_month_backfill(spark, data_dir).collect())
    )
    assert actual == [(*run, *compute_expected_stats(run[1])) for run in runs]


def test_warehouse_release_gate(spark, data_dir, deliveries, next_deliveries):
    def get_duration_minutes(row):
        start, end = (
            get_timestamp(row, event).replace(second=0, microsecond=0)
            for event in ("pickup", "dropoff")
        )
        return (end - start).total_seconds() / 60

    file_names = {file.name for file in deliveries}
    built = get_latest_trips(deliveries)
    reissued = built | get_latest_trips(
        file for file in next_deliveries if file.name in file_names
    )
    extended = reissued | get_latest_trips(next_deliveries)
    expected, state = [], "none"
    for phase, fact, mart_trips in (
        ("built", built, built),
        ("reissued", reissued, built),
        ("extended", extended, extended),
    ):
        ranges = {
            "amount_range": ([row["fare_amount"] for row in fact.values()], 0.01, 1000),
            "distance_range": (
                [row["trip_distance"] for row in fact.values()],
                0.01,
                100,
            ),
            "duration_range": (list(map(get_duration_minutes, fact.values())), 1, 180),
        }
        out_of_range_counts = {
            name: sum(v is not None and (v < low or v > high) for v in values)
            for name, (values, low, high) in ranges.items()
        }
        fact_totals, mart_totals = group_totals_by_date(fact), group_totals_by_date(
            mart_trips
        )
        stale_days = sum(
            len(fact_totals[day]) != len(mart_totals[day])
            or abs(sum(fact_totals[day].values()) - sum(mart_totals[day].values()))
            > 0.005
            for day in {*fact_totals, *mart_totals}
        )
        checks = [
            (name, count, 100 * count <= 3 * len(fact))
            for name, count in out_of_range_counts.items()
        ]
        checks += [
            ("data_tests", 0, True),
            ("daily_mart", stale_days, not stale_days),
            ("hourly_mart", stale_days, not stale_days),
        ]
        state = (
            "current"
            if all(check[2] for check in checks)
            else "none" if state == "none" else "outdated"
        )
        expected += [(phase, *check, state) for check in checks]
    assert sorted(
        map(tuple, rehearsals.warehouse_release_gate(spark, data_dir).collect())
    ) == sorted(expected)


def test_trip_fact_full_refresh(spark, data_dir, deliveries, next_deliveries):
    refreshed = get_latest_trips(deliveries + next_deliveries)
    file_row_counts = {f.name: len(f.rows) for f in deliveries + next_deliveries}
    refreshed_totals = group_totals_by_date(refreshed)
    expected = []
    for day, totals in group_totals_by_date(
        get_latest_trips(deliveries) | refreshed
    ).items():
        retained_totals = refreshed_totals[day]
        deleted_count = sum(
            row_number > file_row_counts[name] for name, row_number in totals
        )
        stats_before = (
            len(totals),
            pytest.approx(sum(totals.values())),
            deleted_count,
            len(totals) - deleted_count - len(retained_totals),
        )
        expected.append(
            (
                day,
                *stats_before,
                len(retained_totals),
                pytest.approx(sum(retained_totals.values())),
                len(retained_totals),
                len(retained_totals),
            )
        )
    assert all(sum(row[column] for row in expected) for column in (3, 4))
    assert sorted(
        map(tuple, rehearsals.trip_fact_full_refresh(spark, data_dir).collect())
    ) == sorted(expected)


def test_dev_build_and_test_skips_models_downstream_of_failure(
    spark, tmp_path, trial_warehouses
):
    zone_csv_versions = [
        ZONE_CSV,
        ZONE_CSV + '\n,"Aldmere",,"Core"',
        ZONE_CSV.replace("\n2,", "\n22,"),
    ]
    input_dir = write_tables(
        tmp_path,
        trip_files=[
            {
                "file_name": "a",
                "delivered_at": FIRST_LOAD,
                "content": to_parquet_bytes([record()] * 3),
            }
        ],
        zone_files=[
            {"fetched_at": datetime(2024, 1, day), "content": text}
            for day, text in enumerate(zone_csv_versions, 1)
        ],
    )
    actual = {
        (row.fetched_at.day, row.model): row[2:]
        for row in rehearsals.dev_build_and_test(spark, input_dir).collect()
    }
    trips_passed, zones_passed, mart_passed, skipped = *(
        ("passed", row_count, 0, 0) for row_count in (3, 5, 1)
    ), ("skipped", None, None, None)
    assert [
        [actual[day, model.name] for model in relations.MODELS] for day in (1, 2, 3)
    ] == [
        [
            trips_passed,
            zones_passed,
            zones_passed,
            trips_passed,
            mart_passed,
            mart_passed,
        ],
        [trips_passed, ("failed", 6, 2, 2), skipped, skipped, skipped, skipped],
        [
            trips_passed,
            zones_passed,
            zones_passed,
            ("failed", 3, 1, 3),
            skipped,
            skipped,
        ],
    ]
    assert (
        sum(
            warehouse.table(relations.DAILY_REVENUE).exists()
            for warehouse in trial_warehouses
        )
        == 1
    )


def test_warehouse_catalog_describes_every_column_and_is_unchanged_after_rebuild(
    spark, data_dir, trial_warehouses
):
    entries = {
        row[:2]: row for row in rehearsals.warehouse_catalog(spark, data_dir).collect()
    }
    assert len(entries) == 97
    assert len({row.relation_description for row in entries.values()} - {None, ""}) == 7
    raw_entries = sorted(
        (row for row in entries.values() if row.layer == "RAW"),
        key=lambda row: row.column_position,
    )
    assert [row.column_name for row in raw_entries if row.column_description] == [
        "src",
        "source_file",
        "source_row_number",
        "loaded_at",
    ]
    fact_row_count = run_reference_sql("trip_fact_from_raw", data_dir).num_rows
    expected_metadata = (
        "MARTS",
        14,
        fact_row_count,
        "dim_zones,stg_yellow_taxi_trips",
        "not_null,relationships",
    )
    assert entries["fct_taxi_trips", "pickup_location_id"][2:7] == expected_metadata

    (warehouse,) = trial_warehouses
    warehouse.register(relations.DOCUMENTED_RELATIONS)
    build.build_models(warehouse)
    assert set(publish_dictionary(warehouse).collect()) == set(entries.values())
