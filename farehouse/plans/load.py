"""Initialize a warehouse and load trip files and the zone list into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.models import relations
from farehouse.quality.deliveries import check_trip_files
from farehouse.sources.landing import list_landing
from farehouse.sources.trip_files import RAW_SCHEMA, inspect_files, read_records
from farehouse.sources.zone_files import read_zone_file
from farehouse.storage.warehouse import LAYERS, Warehouse

# Metadata key marking a raw table version that was written by one full reload and so has no duplicate trips.
SINGLE_LOAD = "single_load"


def set_up(warehouse: Warehouse) -> None:
    """Create the layers and raw table if they do not exist, and add any missing columns to the raw table schema.

    Existing rows are not rewritten; added columns read as null for them. This function is idempotent.
    """
    for layer in LAYERS:
        warehouse.create_layer(layer)
    raw_table = warehouse.table(relations.RAW_TRIPS)
    latest_version = raw_table.latest()
    expected_cols = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(RAW_SCHEMA)
    }
    if missing_cols := {
        name: data_type
        for name, data_type in expected_cols.items()
        if name not in latest_version.columns
    }:
        raw_table.commit(
            latest_version.next(columns={**latest_version.columns, **missing_cols})
        )


def _run_preload_checks(
    warehouse: Warehouse, files: DataFrame, max_invalid_percent: float | None
) -> DataFrame:
    """Flag whether each file ``passed`` the pre-load checks. With no threshold, checks are skipped and all files pass."""
    if max_invalid_percent is None:
        return files.withColumn("passed", F.lit(True))
    check_results = warehouse.store(
        relations.FILE_CHECKS, check_trip_files(files, max_invalid_percent)
    )
    return files.join(check_results.select("file_name", "passed"), "file_name")


def reload_raw(
    warehouse: Warehouse, landing: str, max_invalid_percent: float | None = None
) -> DataFrame:
    """Overwrite the raw table with the rows of all files in the landing folder, skipping bad files.

    Returns the persisted load report, which marks each file as 'loaded', 'empty' or 'unreadable'. If
    ``max_invalid_percent`` is set, files that exceed it or are missing a column are marked 'held_back'.
    """
    status = (
        F.when(F.isnotnull("error"), "unreadable")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("passed"), "loaded")
        .otherwise("held_back")
    )
    inspected_files = inspect_files(list_landing(warehouse.spark, landing))
    files = _run_preload_checks(
        warehouse, inspected_files, max_invalid_percent
    ).withColumn("status", status)
    records = read_records(
        files.filter("passed").withColumn("loaded_at", F.localtimestamp())
    )
    warehouse.table(relations.RAW_TRIPS).replace(records, notes={SINGLE_LOAD: True})
    rows_loaded_sql = "if(status = 'loaded', row_count, 0) AS rows_loaded"
    report = files.selectExpr(
        "file_name", "size_bytes", "status", rows_loaded_sql, "error"
    )
    return warehouse.store(relations.LOAD_REPORT, report)


def load_zones(warehouse: Warehouse, zones: str | DataFrame) -> DataFrame:
    """Overwrite the zone list from a CSV file path or a DataFrame with the same four columns."""
    zones_df = (
        zones
        if isinstance(zones, DataFrame)
        else read_zone_file(warehouse.spark, zones)
    )
    return warehouse.store(relations.ZONE_LIST, zones_df)
