"""Data test and audit queries. Any tables they write go to a temporary warehouse in scratch space.

Queries that take ``folder`` accept either a warehouse or a data directory. Queries that take
``data_dir`` require its input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models import relations, staging
from farehouse.models.access import Models, load_models
from farehouse.models.fact import FACT_COLUMNS, latest_trips, with_measures
from farehouse.quality import (
    data_tests,
    deliveries,
    duplicates,
    raw_records,
    reloads,
    trip_checks,
)
from farehouse.quality.profile import column_profile, value_drift
from farehouse.quality.reconciliation import reconcile_layers, row_coverage
from farehouse.quality.suite import DATA_TESTS
from farehouse.sources.fields import LINEAGE_COLUMNS
from farehouse.sources.landing import archive_deliveries
from farehouse.sources.tables import read_table
from farehouse.sources.trip_files import inspect_files
from farehouse.storage import files
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.warehouse import Warehouse


def _reissued_trips(history: Models, batch: Models) -> DataFrame:
    return with_measures(
        latest_trips(reloads.filter_to_reissued_files(history.staged_trips, batch.raw))
    )


def data_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all declared data tests on the six models and count the failures per test."""
    models = load_models(spark, folder).sharing_fact(
        *(test.column for test in DATA_TESTS)
    )
    return Warehouse.in_scratch(spark).store(
        relations.TEST_REPORT, data_tests.run_tests(models.by_name(), DATA_TESTS)
    )


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows that fail data tests and list the failing values with an example source file."""
    failures = data_tests.failing_rows(
        load_models(spark, folder).sharing_fact(*FACT_COLUMNS).by_name(), DATA_TESTS
    )
    return data_tests.summarize_failures(
        Warehouse.in_scratch(spark).store(relations.TEST_FAILURES, failures)
    )


def zone_file_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded zone snapshot before an invalid one can overwrite the dimension table."""
    return deliveries.check_zone_snapshots(read_table(spark, data_dir, "zone_files"))


def preload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema and rows of each delivered file, load those that pass, and return the stored report."""
    warehouse = Warehouse.in_scratch(spark)
    inspected = inspect_files(
        archive_deliveries(
            read_table(spark, data_dir, "trip_files"), create_scratch_folder(spark)
        )
    )
    report = warehouse.store(
        relations.FILE_CHECKS, deliveries.check_trip_files(inspected)
    )
    warehouse.store(
        relations.RAW_TRIPS, deliveries.read_validated_records(inspected, report)
    )
    return report


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with their original values and list the cleaning rules each one violates."""
    rejected = trip_checks.rejected_rows(
        staging.rename_to_staging_columns(read_table(spark, data_dir, "trip_records"))
    )
    quarantine = Warehouse.in_scratch(spark).store(relations.REJECTED_TRIPS, rejected)
    return quarantine.select(*LINEAGE_COLUMNS, "copies", "reasons", "has_valid_version")


def abnormal_trip_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips that pass cleaning but have an implausible amount, distance, duration or speed."""
    return trip_checks.abnormal_trips(load_models(spark, folder).trips)


def fare_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mismatches between trip totals and the sum of their charges, per vendor and payment type."""
    return trip_checks.total_mismatches(load_models(spark, folder).trips)


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips with errors by vendor, month and error type to identify vendors with poor data quality."""
    return trip_checks.summarize_vendor_errors(load_models(spark, folder).fact)


def out_of_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late-arriving and misdated trips outside their file's month, per file and pickup month."""
    return trip_checks.summarize_out_of_month_trips(load_models(spark, folder).trips)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's raw row count with its rejected, superseded and fact row counts."""
    return reconcile_layers(load_models(spark, folder).typed_rows)


def load_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each load for row number gaps and for truncation relative to earlier loads of the same file."""
    return row_coverage(load_models(spark, folder).raw)


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uncleaned numeric fields per file and load, to detect drift and set thresholds."""
    return column_profile(read_table(spark, data_dir, "trip_records"))


def load_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each load's amount, distance and duration drift from the baseline, e.g. after a unit change."""
    typed_rows = load_models(spark, folder).typed_rows
    if files.exists(spark, f"{folder}/trip_loads.parquet"):
        typed_rows = typed_rows.unionByName(
            Models(spark, folder, "trip_loads").typed_rows
        )
    return value_drift(typed_rows)


def raw_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that are malformed or would fail strict casting, and list their errors."""
    malformed = raw_records.find_malformed_records(
        read_table(spark, data_dir, "raw_trips")
    )
    quarantine = Warehouse.in_scratch(spark).store(
        relations.UNTYPABLE_RECORDS, malformed
    )
    return quarantine.select(*LINEAGE_COLUMNS, F.inline("errors"))


def raw_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types in each file's raw records, flagging keys that staging would miss."""
    return raw_records.detect_key_drift(read_table(spark, data_dir, "raw_trips"))


def trip_key_collapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips the fact table would lose to key collisions among legacy rows without row numbers."""
    numbered = read_table(spark, data_dir, "raw_trips")
    legacy = read_table(spark, data_dir, "raw_trips_legacy")
    return raw_records.find_key_collisions(
        numbered.unionByName(legacy, allowMissingColumns=True)
    )


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """List every version of trips loaded more than once, flagging the version kept in the fact table."""
    return reloads.version_history(load_models(spark, folder).typed_rows)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each load changed trip counts and revenue per pickup date, to explain restated metrics."""
    return reloads.restatements(load_models(spark, folder).staged_trips)


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next merge's inserts and updates with their changed fields, excluding no-op updates."""
    batch = Models(spark, data_dir, "trip_reloads")
    return reloads.preview_merge(
        _reissued_trips(Models(spark, data_dir), batch), batch.trips
    )


def stale_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact trips that the next merge would retain although they are missing or invalid in the reissued file."""
    batch = Models(spark, data_dir, "trip_reloads")
    return reloads.stale_trips(
        _reissued_trips(Models(spark, data_dir), batch), batch.typed_rows
    )


def repeated_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides duplicated in the fact table because they were resent under another file or row number."""
    return duplicates.find_duplicates(load_models(spark, folder).trips)


def near_duplicate_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster trips that appear to be the same ride resent with slightly different timestamps."""
    return duplicates.find_near_duplicates(load_models(spark, folder).trips)


def reversed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find reversed trips that still count as revenue, each with its matching reversal row."""
    return duplicates.match_reversals(load_models(spark, folder).typed_rows)


def net_revenue_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net revenue per pickup date: gross revenue minus reversals and duplicates."""
    return duplicates.net_revenue(load_models(spark, folder).typed_rows)
