"""Ingest trip files incrementally as they arrive, avoiding a full reload."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.models import relations
from farehouse.models.staging import IS_VALID, parse_raw_records
from farehouse.plans.build import extend_fact
from farehouse.plans.refresh import refresh_marts
from farehouse.sources.fields import LOAD_KEY
from farehouse.sources.trip_files import inspect_files, read_records
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming.batches import MicroBatch, build_foreach_batch_writer


def _append_files(warehouse: Warehouse, batch: MicroBatch) -> None:
    raw_table = warehouse.table(relations.RAW_TRIPS)
    log_table = warehouse.table(relations.DELIVERY_LOG)
    if batch.is_in(log_table):
        return
    files_df = inspect_files(batch.rows).withColumn("loaded_at", F.col("delivered_at"))
    batch.append_once(raw_table, read_records(files_df))
    log_df = files_df.selectExpr(
        "file_name AS source_file", "loaded_at", "size_bytes", "row_count", "error"
    )
    batch.append_once(log_table, log_df)


def ingest_files(
    warehouse: Warehouse, arrivals: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Append each new file to the raw table exactly once, and log every delivery, including unreadable files.

    ``arrivals`` is a stream with one row per file, in the schema produced by ``sources.landing``.
    The delivery time becomes ``loaded_at``, so a redelivered file name adds a newer version of its trips.
    """
    return build_foreach_batch_writer(
        arrivals, checkpoint, partial(_append_files, warehouse)
    )


def ingest_into_marts(
    warehouse: Warehouse, arrivals: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Ingest as in :func:`ingest_files`, updating the fact table and both marts. Requires the zone dimension."""

    def process_batch(batch: MicroBatch) -> None:
        _append_files(warehouse, batch)
        extend_fact(warehouse)
        refresh_marts(warehouse)

    return build_foreach_batch_writer(
        arrivals,
        checkpoint,
        process_batch,
        list(map(warehouse.table, relations.FACT_AND_MARTS)),
    )


def summarize_ingested_deliveries(warehouse: Warehouse) -> DataFrame:
    """Summarize the raw table's row counts and revenue for each logged delivery."""
    load_stats_df = (
        parse_raw_records(warehouse.read(relations.RAW_TRIPS))
        .withColumn("is_valid", F.expr(IS_VALID))
        .groupBy(*LOAD_KEY)
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr("max(source_row_number) AS last_row_number"),
            F.expr("count_if(is_valid) AS valid_rows"),
            F.expr("sum(total_amount) FILTER (WHERE is_valid) AS gross_revenue"),
        )
    )
    log_df = warehouse.read(relations.DELIVERY_LOG).selectExpr(
        *LOAD_KEY, "error IS NULL AS readable"
    )
    return log_df.join(load_stats_df, list(LOAD_KEY), "left").fillna(
        {"raw_rows": 0, "valid_rows": 0}
    )
