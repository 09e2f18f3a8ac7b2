"""Warehouse jobs that read input tables from a data directory and write to an empty scratch warehouse."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.records import VariantRecords
from farehouse.models import relations
from farehouse.models.fact import FACT_COLUMNS
from farehouse.models.marts import measures
from farehouse.models.zones import flag_airports, stage_zones
from farehouse.operators.frames import union_all
from farehouse.operators.versions import latest_version
from farehouse.plans import build, load, refresh, trials
from farehouse.plans.monthly import run_monthly_job
from farehouse.plans.release import check_models, release_summary
from farehouse.quality.data_tests import DataTestsFailed
from farehouse.quality.reconciliation import reconcile_marts
from farehouse.sources.fields import LINEAGE_COLUMNS
from farehouse.sources.landing import stage_deliveries
from farehouse.sources.tables import read_table
from farehouse.sources.zone_files import parse_snapshots, latest_snapshot
from farehouse.storage.merge import compact
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import create_empty_df
from farehouse.storage.warehouse import Warehouse

_RUN_METRICS_SCHEMA = """
    run_month string, staged_files bigint, unreadable_files bigint, raw_rows bigint,
    inserted_trips bigint, updated_trips bigint, fact_rows bigint, gross_revenue double
"""


def warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job end to end, from delivered files to tested models.

    Returns the ``data_tests`` metric, plus the run summary if the tests passed.
    """
    landing = trials.prepare_landing_folder(spark, data_dir)
    zone_file = trials.prepare_latest_zone_file(spark, data_dir)
    try:
        summary = run_monthly_job(
            Warehouse.in_scratch(spark, in_catalog=True), landing, zone_file
        )
    except DataTestsFailed:
        return spark.sql("SELECT 'data_tests' AS metric, 'failed' AS value")
    return spark.sql("SELECT 'data_tests' AS metric, 'passed' AS value").unionByName(
        summary
    )


def _run_month(warehouse: Warehouse, landing: str, month: str) -> DataFrame:
    load_report = load.reload_raw(warehouse, landing)
    merge_metrics = build.build_fact(warehouse).notes
    refresh.refresh_marts(warehouse)
    files = load_report.selectExpr("1 AS file", "status", "rows_loaded")
    trips = warehouse.read(relations.FACT).selectExpr("1 AS trip", "total_amount")
    # The initial merge creates the fact table and records no metrics, so every trip counts as an insert.
    inserted_count = (
        F.lit(merge_metrics["inserted"]) if merge_metrics else F.count("trip")
    )
    return union_all([files, trips]).agg(
        F.lit(month).alias("run_month"),
        F.expr("count(file) AS staged_files"),
        F.expr("count_if(status = 'unreadable') AS unreadable_files"),
        F.expr("sum(rows_loaded) AS raw_rows"),
        inserted_count.cast("bigint").alias("inserted_trips"),
        F.lit(merge_metrics.get("updated", 0)).cast("bigint").alias("updated_trips"),
        F.expr("count(trip) AS fact_rows"),
        *measures("gross_revenue"),
    )


def warehouse_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly runs with one full reload and merge per delivery month, oldest first.

    Returns one row per run. Fact rows are never deleted, even if a redelivered file has fewer rows or is unreadable.
    """
    landing = create_scratch_folder(spark)
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    load.set_up(warehouse)
    load.load_zones(warehouse, read_table(spark, data_dir, "zone_lookup"))
    build.define_views(warehouse)
    build.build_zones(warehouse)

    deliveries = read_table(spark, data_dir, "trip_files")
    delivery_month = F.expr(relations.year_month_sql("delivered_at"))
    run_metrics = [create_empty_df(spark, _RUN_METRICS_SCHEMA)]
    for (month,) in sorted(deliveries.select(delivery_month).distinct().collect()):
        stage_deliveries(deliveries.filter(delivery_month == month), landing)
        run_metrics.append(_run_month(warehouse, landing, month))
    return union_all(run_metrics)


def warehouse_setup_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy raw table that has no source row numbers, then append rows that have them.

    Setup runs twice because every scheduled run repeats it. All rows are preserved. Returns row statistics per file.
    """
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    warehouse.store(
        relations.RAW_TRIPS, read_table(spark, data_dir, "raw_trips_legacy")
    )
    load.set_up(warehouse)
    load.set_up(warehouse)
    warehouse.table(relations.RAW_TRIPS).append(
        read_table(spark, data_dir, "raw_trips")
    )
    return (
        warehouse.read(relations.RAW_TRIPS)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("source_row_number")).alias("rows_without_number"),
            F.max("source_row_number").alias("max_row_number"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def raw_full_reload(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Load the trip files for ``months`` (default: all) into the raw table, tolerating schema drift.

    Returns each record's lineage columns and five uncleaned fields.
    """
    warehouse = Warehouse.in_scratch(spark)
    record = VariantRecords()
    load.reload_raw(warehouse, trials.prepare_landing_folder(spark, data_dir, months))
    return warehouse.read(relations.RAW_TRIPS).selectExpr(
        *LINEAGE_COLUMNS,
        f"{record.value('tpep_pickup_datetime', 'timestamp_ntz')} AS pickup_at",
        f"{record.value('PULocationID', 'bigint')} AS pickup_location_id",
        f"{record.value('passenger_count', 'double')} AS passenger_count",
        f"{record.value('total_amount', 'double')} AS total_amount",
        f"{record.value('Airport_fee', 'double')} AS airport_fee",
    )


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trip files and report each as loaded, empty or unreadable, so that none is silently skipped."""
    load_report = load.reload_raw(
        Warehouse.in_scratch(spark), trials.prepare_landing_folder(spark, data_dir)
    )
    return (
        read_table(spark, data_dir, "trip_files")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.max("delivered_at").alias("delivered_at"),
        )
        .join(load_report, "file_name")
    )


def zone_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest zone lookup snapshot from CSV, with one row per data line."""
    return stage_zones(
        load.load_zones(
            Warehouse.in_scratch(spark),
            trials.prepare_latest_zone_file(spark, data_dir),
        )
    )


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six models from the raw records, rebuild them, and return their catalog metadata."""
    warehouse = trials.warehouse_with_models(spark, data_dir)
    build.build_models(warehouse)
    return build.describe_models(warehouse)


def data_test_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models, and publish the run summary only if every test passes.

    Returns each model's test results and row count. A failed quality gate does not delete any data.
    """
    warehouse = trials.warehouse_with_models(spark, data_dir)
    test_report = check_models(warehouse)
    with suppress(DataTestsFailed):
        release_summary(warehouse)
    results = test_report.groupBy("model").agg(
        F.count("*").alias("tests_run"),
        F.count_if(~F.col("passed")).alias("tests_failed"),
        F.sum("failures").alias("failures"),
    )
    row_counts = build.describe_models(warehouse).select("model", "row_count")
    is_released = warehouse.table(relations.RUN_SUMMARY).exists()
    return results.join(row_counts, "model").withColumn(
        "summary_released", F.lit(is_released)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard datasets from a consistent snapshot of the fact table and marts.

    Returns the union of their main columns, with the dataset name in ``panel``.
    """
    datasets = refresh.refresh_dashboard(trials.warehouse_with_fact(spark, data_dir))
    return union_all(
        df.withColumn("panel", F.lit(name)) for name, df in datasets.items()
    ).select(
        "panel",
        "pickup_date",
        "pickup_day_name",
        "pickup_hour_of_day",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "gross_revenue",
        "airport_trip_pct",
    )


def trip_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next batch into the fact table and return the table. No rows are deleted."""
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    trials.merge_next_batch(warehouse, data_dir)
    return warehouse.read(relations.FACT)


def trip_fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after compacting the small files left by a merge. Compaction does not change the data."""
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    trials.merge_next_batch(warehouse, data_dir)
    compact(warehouse.table(relations.FACT))
    return warehouse.read(relations.FACT)


def trip_fact_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a merge with schema evolution that drops ``mta_tax`` and adds ``access_fee``.

    The new column is null for trips that are not in the batch.
    """
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    columns = [*(name for name in FACT_COLUMNS if name != "mta_tax"), "access_fee"]
    trials.merge_next_batch(warehouse, data_dir, columns=columns)
    return warehouse.read(relations.FACT)


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch and incrementally refresh both marts for the changed dates.

    Returns the full daily mart, with ``refreshed`` set to true for those dates.
    """
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    refresh.refresh_marts(warehouse)
    merge_version = trials.merge_next_batch(warehouse, data_dir).number
    refresh.refresh_marts(warehouse)
    changed_dates = refresh.get_changed_dates(
        warehouse.table(relations.FACT), after=merge_version - 1, through=merge_version
    )
    return warehouse.read(relations.DAILY_REVENUE).withColumn(
        "refreshed", refresh.build_date_filter("pickup_date", changed_dates)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch without refreshing the marts, then reconcile them with the fact table to find stale dates."""
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    refresh.refresh_marts(warehouse)
    trials.merge_next_batch(warehouse, data_dir)
    return reconcile_marts(*map(warehouse.read, relations.FACT_AND_MARTS))


def zone_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the fact table and marts using the latest zone lookup snapshot, and return the changed trips.

    Location ids in the snapshot are deduplicated by keeping the last line for each.
    """
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    warehouse.store(
        relations.ZONES,
        flag_airports(stage_zones(read_table(spark, data_dir, "zone_lookup"))),
    )
    refresh.refresh_marts(warehouse)
    zone_rows = parse_snapshots(
        latest_snapshot(read_table(spark, data_dir, "zone_files"))
    ).filter("locationid IS NOT NULL")
    warehouse.store(
        relations.ZONES,
        flag_airports(
            stage_zones(latest_version(zone_rows, ["locationid"], ["line_number"]))
        ),
    )
    return build.restate_zones(warehouse)
