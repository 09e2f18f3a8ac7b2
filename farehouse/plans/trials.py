"""Setup helpers for running jobs in scratch space, seeded from the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.models import relations
from farehouse.models.access import Models
from farehouse.plans import build, load
from farehouse.sources.fields import LINEAGE_COLUMNS
from farehouse.sources.landing import stage_deliveries
from farehouse.sources.tables import read_table
from farehouse.sources.zone_files import save_latest_snapshot
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import Version
from farehouse.storage.warehouse import Warehouse


def prepare_landing_folder(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> str:
    """Create a landing folder with the latest delivery of each trip file for ``months`` (default: all)."""
    landing = create_scratch_folder(spark)
    stage_deliveries(read_table(spark, data_dir, "trip_files"), landing, months)
    return landing


def prepare_latest_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Write the latest zone lookup snapshot to a CSV file and return its path."""
    return save_latest_snapshot(
        read_table(spark, data_dir, "zone_files"),
        f"{create_scratch_folder(spark)}/zones.csv",
    )


def warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only the fact table, built from all previously loaded rows."""
    warehouse = Warehouse.in_scratch(spark)
    history = Models(spark, data_dir)
    build.merge_fact(warehouse, history.latest_trips, history.zones)
    return warehouse


def warehouse_with_models(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing the raw records, the zone lookup and the six models built from them."""
    warehouse = Warehouse.in_scratch(spark, in_catalog=True)
    warehouse.store(
        relations.RAW_TRIPS,
        read_table(spark, data_dir, "raw_trips").select("src", *LINEAGE_COLUMNS),
    )
    load.load_zones(warehouse, read_table(spark, data_dir, "zone_lookup"))
    build.build_models(warehouse)
    return warehouse


def merge_next_batch(warehouse: Warehouse, data_dir: str, **options) -> Version:
    """Upsert the pending batch of new and redelivered files into the fact table. See :func:`build.merge_fact`."""
    batch = Models(warehouse.spark, data_dir, "trip_reloads")
    return build.merge_fact(warehouse, batch.latest_trips, batch.zones, **options)
