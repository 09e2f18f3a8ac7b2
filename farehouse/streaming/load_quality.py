"""Monitor the data quality of streaming loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.numbers import exceeds_percent
from farehouse.models import relations
from farehouse.models.marts import totals
from farehouse.models.staging import REJECTION_RULES, IS_REJECTED, IS_VALID
from farehouse.quality.trip_checks import rejection_reasons
from farehouse.session import run_concurrently
from farehouse.sources.fields import LOAD_KEY
from farehouse.storage.table import Table
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming.batches import MicroBatch, build_foreach_batch_writer

_COUNT_CONDITIONS = {
    "row_count": "true",
    "missing_time_rows": f"{REJECTION_RULES['missing_pickup']} OR {REJECTION_RULES['missing_dropoff']}",
    "time_order_rows": REJECTION_RULES["time_order"],
    "bad_distance_rows": REJECTION_RULES["distance_range"],
    "bad_total_rows": REJECTION_RULES["total_range"],
    "rejected_rows": IS_REJECTED,
}


def _add_counts(quality: Table, batch: MicroBatch, alert_percent: float) -> None:
    """Add a batch's counts to the stored totals, rewriting only the affected load-month partitions."""
    if batch.is_in(quality):
        return
    counts_df = batch.rows.groupBy(*LOAD_KEY).agg(
        *(
            F.expr(f"count_if({rule}) AS {name}")
            for name, rule in _COUNT_CONDITIONS.items()
        )
    )
    months = set()
    if quality.exists():
        load_times_df = batch.rows.select("loaded_at").distinct()
        months = {
            month
            for (month,) in load_times_df.selectExpr(quality.partition_by)
            .distinct()
            .collect()
        }
        existing_df = quality.read(quality.latest().only(months)).drop("alert")
        counts_df = (
            counts_df.unionByName(existing_df)
            .groupBy(*LOAD_KEY)
            .agg(*totals(*_COUNT_CONDITIONS))
        )
    alert = exceeds_percent("rejected_rows", "row_count", alert_percent)
    batch.append_once(quality, counts_df.withColumn("alert", alert), replacing=months)


def watch_loads(
    warehouse: Warehouse, rows: DataFrame, checkpoint: str, alert_percent: float = 2.5
) -> DataStreamWriter:
    """Route each row to the clean or quarantine table exactly once, and count rule violations per file and load.

    A load's ``alert`` is true while more than ``alert_percent`` of its rows are rejected.
    """
    clean_table = warehouse.table(relations.CLEAN_ROWS)
    quarantine_table = warehouse.table(relations.QUARANTINED_ROWS)
    quality = warehouse.table(relations.LOAD_QUALITY)

    def process_batch(batch: MicroBatch) -> None:
        rejected_df = batch.rows.filter(IS_REJECTED).withColumn(
            "reasons", rejection_reasons()
        )
        writes = [
            partial(batch.append_once, clean_table, batch.rows.filter(IS_VALID)),
            partial(batch.append_once, quarantine_table, rejected_df),
            partial(_add_counts, quality, batch, alert_percent),
        ]
        run_concurrently(warehouse.spark, writes)

    return build_foreach_batch_writer(rows, checkpoint, process_batch, [quality])
