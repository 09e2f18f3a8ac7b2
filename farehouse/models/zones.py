"""The zone dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import AIRPORTS
from farehouse.operators.versions import latest_version

_STAGED_COLUMNS = (
    "bigint(locationid) AS location_id",
    "borough",
    "zone",
    "service_zone",
)


def stage_zones(zone_lookup: DataFrame) -> DataFrame:
    """Rename and cast the zone lookup's columns to the staging schema, keeping every row."""
    return zone_lookup.selectExpr(*_STAGED_COLUMNS)


def staged_zones_query(table_name: str) -> str:
    """Return view SQL over ``table_name`` equivalent to :func:`stage_zones`."""
    return f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {table_name}"


def flag_airports(
    staged_zones: DataFrame, airports: Sequence[str] = AIRPORTS
) -> DataFrame:
    """Add a non-null ``is_airport`` flag, true if the zone name exactly matches one of ``airports``."""
    return staged_zones.withColumn(
        "is_airport", F.coalesce(F.col("zone").isin(list(airports)), F.lit(False))
    )


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Keep one row per ``location_id``. A duplicate id fails its data test, but must not fan out trips in joins."""
    return latest_version(zones, ["location_id"], ["borough", "zone", "service_zone"])
