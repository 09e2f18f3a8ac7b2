"""Read the zone lookup CSV from a file or from a table of downloaded snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_SCHEMA = "locationid string, borough string, zone string, service_zone string"

# Quotes are escaped by doubling. Only empty fields are parsed as null, so 'N/A' is preserved.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"}


def _typed_columns() -> list[Column | str]:
    raw_id = F.col("locationid")
    location_id = F.when(raw_id.rlike(r"\A[+-]?\d+\z"), raw_id.try_cast("bigint"))
    return [location_id.alias("locationid"), "borough", "zone", "service_zone"]


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV file into the ``zone_lookup`` schema, with one row per data line."""
    return (
        spark.read.options(header=True, **_CSV_OPTIONS)
        .schema(_CSV_SCHEMA)
        .csv(path)
        .select(_typed_columns())
    )


def latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot."""
    return snapshots_df.orderBy(F.desc("fetched_at")).limit(1)


def save_latest_snapshot(snapshots_df: DataFrame, path: str) -> str:
    """Write the latest snapshot to a new ``path`` that :func:`read_zone_file` can read, and return the path."""
    latest_snapshot(snapshots_df).select("content").write.text(path)
    return path


def parse_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Parse the data lines of every snapshot into zone rows, with ``fetched_at`` and ``line_number``."""
    lines = F.filter(F.split("content", r"[\r\n]+"), lambda line: F.trim(line) != "")
    return (
        snapshots_df.select(
            "fetched_at", F.posexplode(lines).alias("line_number", "line")
        )
        .filter("line_number > 0")
        .select(
            "fetched_at",
            "line_number",
            F.inline(F.array(F.from_csv("line", _CSV_SCHEMA, _CSV_OPTIONS))),
        )
        .select("fetched_at", "line_number", *_typed_columns())
    )
