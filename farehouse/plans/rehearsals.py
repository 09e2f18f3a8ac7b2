"""Simulations of warehouse operations across runs: backfills, release gates, full refreshes and development builds."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models import relations
from farehouse.models.staging import IS_REJECTED, parse_raw_records
from farehouse.operators.frames import union_all
from farehouse.operators.row_sets import flag_matching_rows
from farehouse.plans import build, load, release, trials
from farehouse.plans.development import BUILD_REPORT, BuildFailed, build_and_test
from farehouse.plans.dictionary import publish_dictionary
from farehouse.plans.monthly import run_monthly_job
from farehouse.quality.data_tests import DataTestsFailed
from farehouse.session import run_concurrently
from farehouse.sources.landing import MissingMonthsError, file_month, stage_deliveries
from farehouse.sources.tables import read_table
from farehouse.sources.zone_files import save_latest_snapshot
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import create_empty_df
from farehouse.storage.warehouse import Warehouse

BACKFILL_RUNS = (("2024-03",), ("2024-01", "2023-12"), ("2024-01", "2024-02"))

_BACKFILL_METRICS_SCHEMA = """
    run_number int, file_month string, status string, requested boolean,
    staged_files bigint, raw_rows bigint, fact_trips bigint, gross_revenue double
"""


def _sum_by_key(key: str, dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames and sum every non-key column by ``key``, replacing null sums with 0."""
    df = union_all(dfs)
    return df.groupBy(key).agg(
        *(
            F.expr(f"ifnull(sum({name}), 0) AS {name}")
            for name in df.columns
            if name != key
        )
    )


def _summarize_by_file_month(warehouse: Warehouse) -> DataFrame:
    metrics = [
        warehouse.read(relations.LOAD_REPORT).selectExpr(
            "file_name AS source_file", "1 AS staged_files"
        ),
        warehouse.read(relations.RAW_TRIPS).selectExpr("source_file", "1 AS raw_rows"),
        warehouse.read(relations.FACT).selectExpr(
            "source_file", "1 AS fact_trips", "total_amount AS gross_revenue"
        ),
    ]
    file_totals = _sum_by_key("source_file", metrics).withColumn(
        "file_month", file_month("source_file")
    )
    return _sum_by_key("file_month", [file_totals.drop("source_file")])


def warehouse_month_backfill(
    spark: SparkSession, data_dir: str, runs=BACKFILL_RUNS
) -> DataFrame:
    """Run the monthly job for each list of months in ``runs``, in order, keeping previously loaded months.

    Returns metrics per file month after each run. A run that requests a month with no files makes no changes.
    """
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    deliveries = read_table(spark, data_dir, "trip_files")
    run_job = partial(
        run_monthly_job,
        warehouse,
        create_scratch_folder(spark),
        trials.prepare_latest_zone_file(spark, data_dir),
    )
    run_metrics = [create_empty_df(spark, _BACKFILL_METRICS_SCHEMA)]
    for run_number, months in enumerate(runs, 1):
        try:
            run_job(deliveries=deliveries, months=months)
            status = "passed"
        except MissingMonthsError:
            status = "missing_month"
        except DataTestsFailed:
            status = "failed"
        if warehouse.exists():
            run_columns = {
                "run_number": F.lit(run_number),
                "status": F.lit(status),
                "requested": F.col("file_month").isin(*months),
            }
            run_metrics.append(
                _summarize_by_file_month(warehouse).withColumns(run_columns)
            )
    return union_all(run_metrics)


def warehouse_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release gate after the initial build, after redeliveries leave the marts stale, and after the next full run.

    Returns the check results for each ``phase``, and whether the stored summary was current, outdated or absent.
    """
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    checks = release.SanityChecks()
    landing = trials.prepare_landing_folder(spark, data_dir)
    zone_file = trials.prepare_latest_zone_file(spark, data_dir)
    run_job = partial(run_monthly_job, warehouse, landing, zone_file, checks=checks)
    next_deliveries = read_table(spark, data_dir, "trip_files_next")

    def process_redeliveries() -> None:
        stage_deliveries(
            next_deliveries.join(
                warehouse.read(relations.LOAD_REPORT), "file_name", "left_semi"
            ),
            landing,
        )
        load.reload_raw(warehouse, landing)
        build.build_fact(warehouse)
        release.check_models(warehouse)
        release.release_summary(warehouse, checks)

    reports = []
    for phase, run in {
        "built": run_job,
        "reissued": process_redeliveries,
        "extended": partial(run_job, deliveries=next_deliveries),
    }.items():
        with suppress(DataTestsFailed):
            run()
        state_sql = f"'{release.summary_state(warehouse)}' AS summary_state"
        reports.append(
            warehouse.read(relations.RELEASE_CHECKS).selectExpr(
                f"'{phase}' AS phase", "*", state_sql
            )
        )
    return union_all(reports)


def trip_fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next deliveries, then fully refresh the fact table and marts to drop stale trips left by the merge.

    Returns per-date metrics before and after the refresh, with counts of trips now invalid or missing from the raw table.
    """
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    landing = create_scratch_folder(spark)
    load.load_zones(warehouse, read_table(spark, data_dir, "zone_lookup"))
    for table_name in ("trip_files", "trip_files_next"):
        stage_deliveries(read_table(spark, data_dir, table_name), landing)
        load.reload_raw(warehouse, landing)
        build.build_models(warehouse)
    raw_rows = parse_raw_records(warehouse.read(relations.RAW_TRIPS))
    fact_before = flag_matching_rows(
        warehouse.read(relations.FACT),
        raw_rows,
        {"in_raw": "true", "is_invalid": IS_REJECTED},
    )

    build.build_models(warehouse, full_refresh=True)
    fact, daily, hourly = map(warehouse.read, relations.FACT_AND_MARTS)
    dropped_flags = (
        "int(NOT in_raw) AS vanished_trips",
        "int(is_invalid) AS invalid_trips",
    )
    metrics = [
        fact_before.selectExpr(
            "pickup_date",
            "1 AS trips_before",
            "total_amount AS revenue_before",
            *dropped_flags,
        ),
        fact.selectExpr(
            "pickup_date", "1 AS trips_after", "total_amount AS revenue_after"
        ),
        daily.selectExpr("pickup_date", "trip_count AS daily_trips"),
        hourly.selectExpr("pickup_date", "trip_count AS hourly_trips"),
    ]
    return _sum_by_key("pickup_date", metrics)


def dev_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test a separate development warehouse for each zone lookup snapshot, using one shared raw table.

    Returns each model's status per snapshot: passed, failed, or skipped because an upstream model did not pass.
    """
    shared_warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    snapshots = read_table(spark, data_dir, "zone_files")
    load.reload_raw(shared_warehouse, trials.prepare_landing_folder(spark, data_dir))

    def build_with_snapshot(fetched_at: str) -> DataFrame:
        snapshot_ts = F.lit(fetched_at).cast("timestamp_ntz")
        dev_warehouse = Warehouse.in_scratch(spark, in_catalog=True)
        zone_file = save_latest_snapshot(
            snapshots.filter(F.col("fetched_at") == snapshot_ts),
            f"{create_scratch_folder(spark)}/zones.csv",
        )
        with suppress(BuildFailed):
            build_and_test(
                dev_warehouse, shared_warehouse.sql_name(relations.RAW_TRIPS), zone_file
            )
        return dev_warehouse.read(relations.BUILD_REPORT).withColumn(
            "fetched_at", snapshot_ts
        )

    build_tasks = [
        partial(build_with_snapshot, ts)
        for (ts,) in snapshots.selectExpr("string(fetched_at)").collect()
    ]
    return union_all(
        [
            create_empty_df(spark, f"fetched_at timestamp_ntz, {BUILD_REPORT}"),
            *run_concurrently(spark, build_tasks),
        ]
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and publish a data dictionary with the descriptions, tests and lineage of every column."""
    return publish_dictionary(trials.warehouse_with_models(spark, data_dir))
