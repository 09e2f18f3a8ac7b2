"""Run the streaming jobs on the tables in a data folder, writing to a temporary warehouse.

The input is replayed out of order in three batches. Each job stops after a batch and resumes from
its checkpoint for the next. Each query returns the final stored result.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models import relations, staging
from farehouse.models.access import Models
from farehouse.models.marts import AIRPORT_MART, DAILY_MART, HOURLY_MART, Mart
from farehouse.operators.frames import union_all
from farehouse.quality.reconciliation import reconcile_marts
from farehouse.sources.fields import LINEAGE_COLUMNS, LOAD_KEY
from farehouse.sources.landing import archive_deliveries
from farehouse.sources.tables import read_table
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming.ingest import (
    ingest_files,
    ingest_into_marts,
    summarize_ingested_deliveries,
)
from farehouse.streaming.load_quality import watch_loads
from farehouse.streaming.replay import replay
from farehouse.streaming.trips import MART_FIELDS, maintain_mart, upsert_trips


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_deliveries(
        read_table(spark, data_dir, "trip_files"), create_scratch_folder(spark)
    )


def _build_streaming_mart(
    mart: Mart, df: DataFrame, zones: DataFrame, version: Sequence[str] = ("loaded_at",)
) -> DataFrame:
    warehouse = Warehouse.in_scratch(df.sparkSession)
    build_writer = partial(
        maintain_mart, warehouse, zones=zones, mart=mart, version=version
    )
    replay(df.select(*MART_FIELDS, *version), build_writer, together=LOAD_KEY)
    return warehouse.read(mart.relation)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery into the raw table exactly once and return a summary per delivery."""
    warehouse = Warehouse.in_scratch(spark)
    replay(
        _load_deliveries(spark, data_dir),
        partial(ingest_files, warehouse),
        together=["path"],
    )
    return summarize_ingested_deliveries(warehouse)


def stream_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files through the raw and fact tables into both marts, reading each file only once.

    Returns the final trip counts and revenue per date from the fact table and both marts.
    """
    warehouse = Warehouse.in_scratch(spark)
    warehouse.store(relations.ZONES, Models(spark, data_dir).zones)
    replay(
        _load_deliveries(spark, data_dir),
        partial(ingest_into_marts, warehouse),
        together=["path"],
    )
    return reconcile_marts(*map(warehouse.read, relations.FACT_AND_MARTS))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of loaded rows into the trip fact table, ignoring duplicates and older versions."""
    warehouse = Warehouse.in_scratch(spark)
    models = Models(spark, data_dir)
    replay(
        models.typed_rows,
        partial(upsert_trips, warehouse, zones=models.zones),
        together=LOAD_KEY,
    )
    return warehouse.read(relations.FACT)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart incrementally. A correction, however late, retracts the trip from its old hour and zone."""
    models = Models(spark, data_dir)
    return _build_streaming_mart(HOURLY_MART, models.typed_rows, models.zones)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from one stream of historical and reissued trips. Reissues win ties on load time."""
    history = Models(spark, data_dir)
    reissues = Models(spark, data_dir, "trip_reloads")
    df = union_all(
        source.typed_rows.withColumn("is_reissue", F.lit(source is reissues))
        for source in (history, reissues)
    )
    return _build_streaming_mart(
        DAILY_MART, df, history.zones, version=("loaded_at", "is_reissue")
    )


def stream_airport_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per airport over a one-hour sliding window to support cab dispatch."""
    models = Models(spark, data_dir)
    return _build_streaming_mart(AIRPORT_MART, models.typed_rows, models.zones)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per file and load, and flag high rejection rates. A load's rows span all batches."""
    warehouse = Warehouse.in_scratch(spark)
    df = staging.rename_to_staging_columns(read_table(spark, data_dir, "trip_records"))
    replay(df, partial(watch_loads, warehouse), together=LINEAGE_COLUMNS)
    return warehouse.read(relations.LOAD_QUALITY)
