"""Recovery drills: inject a job failure in a scratch warehouse, restart the job and report the stored state."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models import relations
from farehouse.models.marts import measures
from farehouse.operators.frames import union_all
from farehouse.operators.row_sets import ROW_WORD, row_bitmap_agg
from farehouse.plans import trials
from farehouse.plans.monthly import run_monthly_job
from farehouse.quality.data_tests import DataTestsFailed
from farehouse.quality.reconciliation import metrics_by_date
from farehouse.sources.tables import read_table
from farehouse.storage.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to abort a job at a chosen point in a recovery drill."""


def stop_after(last_stage: str) -> Callable[[str], None]:
    """Return an ``after_stage`` hook that aborts the monthly job once ``last_stage`` completes."""

    def inject_failure(stage: str) -> None:
        if stage == last_stage:
            raise SimulatedFailure(stage)

    return inject_failure


def stop_before_commit(_merged: DataFrame) -> None:
    """Abort a merge after it has written its data. Used as a ``before_commit`` hook."""
    raise SimulatedFailure("merge")


def warehouse_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort the monthly job after the raw load, after the merge and between the marts, resuming it each time.

    Returns trip counts per date from the fact table and both marts. The counts match if no data was
    lost or processed twice.
    """
    landing = trials.prepare_landing_folder(spark, data_dir)
    zones = read_table(spark, data_dir, "zone_lookup")
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    for hook in (
        stop_after("load_raw"),
        stop_after("merge_fact"),
        stop_after("daily_mart"),
        None,
    ):
        with suppress(SimulatedFailure, DataTestsFailed):
            run_monthly_job(
                Warehouse(spark, warehouse.root, warehouse.prefix),
                landing,
                zones,
                "drill",
                after_stage=hook,
            )
    return metrics_by_date(*map(warehouse.read, relations.FACT_AND_MARTS)).selectExpr(
        "pickup_date",
        "fact_trips",
        "double(fact_revenue) AS gross_revenue",
        "daily_rows",
        "hourly_rows",
        "daily_trips",
        "hourly_trips",
    )


def summarize_trips_by_file(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, distinct trip count, revenue and last load time per ``keys`` and source file.

    A ``trip_id`` is derived from the file and row number, so distinct trips are counted from row-number bitmaps
    to avoid shuffling IDs. All rows in a group with a null row number count as one trip.
    """
    group_keys = (*keys, "source_file")
    last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
    totals = fact_df.groupBy(*group_keys).agg(
        *measures("trip_count", "gross_revenue"), last_loaded_at
    )
    bitmaps = fact_df.groupBy(*group_keys, F.expr(ROW_WORD)).agg(
        row_bitmap_agg("true").alias("bits")
    )
    distinct_counts = bitmaps.groupBy(*group_keys).agg(
        F.expr("sum(if(row_word IS NULL, 1, bit_count(bits))) AS distinct_trips")
    )
    metric_cols = ("trip_count", "distinct_trips", "gross_revenue", "last_loaded_at")
    return (
        union_all([totals, distinct_counts])
        .groupBy(*group_keys)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )


def trip_fact_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a merge after it has written its data, retry it, then replay it to check idempotency.

    Returns a per-file summary of the fact table as readers see it after each ``phase``: unchanged
    when 'stopped', and merged exactly once when 'restarted' and 'replayed'.
    """
    warehouse = trials.warehouse_with_fact(spark, data_dir)
    snapshots = []
    for phase, hook in (
        ("stopped", stop_before_commit),
        ("restarted", None),
        ("replayed", None),
    ):
        with suppress(SimulatedFailure):
            trials.merge_next_batch(warehouse, data_dir, before_commit=hook)
        snapshots.append(
            warehouse.read(relations.FACT).withColumn("phase", F.lit(phase))
        )
    return summarize_trips_by_file(union_all(snapshots), "phase")
