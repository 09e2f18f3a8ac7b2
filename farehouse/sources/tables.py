"""Read input tables from a data folder, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LINEAGE_SCHEMA = (
    "source_file string, source_row_number bigint, loaded_at timestamp_ntz"
)
_TRIP_SCHEMA = f"""
    {_LINEAGE_SCHEMA}, vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double
"""
_DELIVERY_SCHEMA = "file_name string, delivered_at timestamp_ntz, content binary"

SCHEMAS = {
    # Flat, uncleaned rows from all previous loads and from the next batch.
    "trip_records": _TRIP_SCHEMA,
    "trip_reloads": f"{_TRIP_SCHEMA}, access_fee double",
    # Later loads that have not been processed into a fact table.
    "trip_loads": _TRIP_SCHEMA,
    # Source rows as JSON strings. The legacy table predates row number tracking.
    "raw_trips": f"{_LINEAGE_SCHEMA}, src string",
    "raw_trips_legacy": "source_file string, loaded_at timestamp_ntz, src string",
    # Binary contents of all delivered trip files and of the next batch of deliveries.
    "trip_files": _DELIVERY_SCHEMA,
    "trip_files_next": _DELIVERY_SCHEMA,
    # The current zone lookup and its downloaded CSV snapshots.
    "zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "zone_files": "fetched_at timestamp_ntz, content string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
