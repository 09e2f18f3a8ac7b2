"""Test data builders. All trips, zones and files here are synthetic."""

import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.models import staging
from farehouse.models.fact import latest_trips
from farehouse.models.zones import flag_airports, stage_zones
from farehouse.sources.fields import FILE_KEYS
from farehouse.sources.tables import SCHEMAS

FIRST_LOAD, SECOND_LOAD, THIRD_LOAD = (
    datetime(2024, month, 1, 6) for month in (2, 3, 4)
)
NOON = datetime(2024, 1, 15, 12)

ZONES = [
    {"locationid": 1, "borough": "Aldmere", "zone": "Old Quay", "service_zone": "Core"},
    {
        "locationid": 2,
        "borough": "Brenwick",
        "zone": "Mill Row",
        "service_zone": "Outer",
    },
    {
        "locationid": 3,
        "borough": "Brenwick",
        "zone": "Mill Row",
        "service_zone": "Outer",
    },
    {
        "locationid": 4,
        "borough": "Corvale",
        "zone": "Halvern Airport",
        "service_zone": "Airports",
    },
    {
        "locationid": 5,
        "borough": "N/A",
        "zone": "halvern airport",
        "service_zone": "N/A",
    },
]
ZONE_HEADER = "LocationID,Borough,Zone,service_zone"
ZONE_CSV = "\r\n".join(
    [ZONE_HEADER, *('{},"{}","{}","{}"'.format(*zone.values()) for zone in ZONES)]
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    row_number: int = 1, pickup: datetime = NOON, seconds: float = 600, **overrides
) -> dict:
    """Build a ``trip_records`` row from valid defaults and ``overrides``."""
    return {
        "source_file": "made_up_2024-01.parquet",
        "source_row_number": row_number,
        "loaded_at": FIRST_LOAD,
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        **overrides,
    }


def record(**overrides) -> dict:
    """Build a trip file record, keyed by source column name, from valid defaults and ``overrides``."""
    return {**{key: make_trip()[key.lower()] for key in FILE_KEYS}, **overrides}


def make_record_json(**overrides) -> str:
    return json.dumps(record(**overrides), default=str)


def make_raw_row(
    row_number: int, src: str | None, loaded_at: datetime | None = FIRST_LOAD
) -> dict:
    return {
        "source_file": "made_up_2024-01.parquet",
        "source_row_number": row_number,
        "loaded_at": loaded_at,
        "src": src,
    }


def to_parquet_bytes(rows: list[dict] | pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows),
        buffer,
        **options,
    )
    return buffer.getvalue()


def make_corrupt_parquet(rows: list[dict]) -> bytes:
    """Build a Parquet file with a valid footer and first row group but a corrupt last row group."""
    content = to_parquet_bytes(rows, row_group_size=len(rows) // 2)
    metadata = pq.read_metadata(io.BytesIO(content))
    offset = metadata.row_group(metadata.num_row_groups - 1).column(0).data_page_offset
    return content[:offset] + b"\xff" * 24 + content[offset + 24 :]


def table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns}),
    )


def write_tables(
    folder: Path, beside: Path | None = None, **rows_by_table: list[dict]
) -> str:
    """Write each table's rows to ``folder`` as Parquet, including the rows from the ``beside`` folder if given."""
    for name in SCHEMAS:
        parts = [table(name, rows_by_table.get(name, []))]
        if beside:
            parts.append(
                pq.read_table(beside / f"{name}.parquet").cast(parts[0].schema)
            )
        pq.write_table(pa.concat_tables(parts), folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def make_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return latest_trips(
        staging.clean_trips(
            staging.cast_flat_rows(make_df(spark, "trip_records", rows))
        )
    )


def make_zone_dimension(spark: SparkSession, zones: list[dict] = ZONES) -> DataFrame:
    return flag_airports(stage_zones(make_df(spark, "zone_lookup", zones)))
