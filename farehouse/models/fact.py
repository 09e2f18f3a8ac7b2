"""The trip fact table: one row per trip, with calendar columns, ratios, and pickup and dropoff zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.models.staging import TRIP_ID
from farehouse.operators.versions import latest_version
from farehouse.sources.fields import TRIP_KEY

# The fact table's columns, in storage order.
FACT_COLUMNS = tuple("""
    trip_id vendor_id pickup_at dropoff_at pickup_hour pickup_date pickup_hour_of_day pickup_day_name
    trip_duration_minutes passenger_count trip_distance rate_code_id payment_type
    pickup_location_id pickup_borough pickup_zone pickup_service_zone
    dropoff_location_id dropoff_borough dropoff_zone dropoff_service_zone
    fare_amount extra_amount mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge
    airport_fee total_amount tip_pct_of_fare revenue_per_mile is_airport_trip
    source_file source_row_number loaded_at
    """.split())

_TRIP_ENDS = ("pickup", "dropoff")
ZONE_COLUMNS = (
    *(
        f"{end}_{name}"
        for end in _TRIP_ENDS
        for name in ("borough", "zone", "service_zone")
    ),
    "is_airport_trip",
)


def calendar_columns(time_column: str) -> dict[str, Column]:
    """Derive the pickup date, hour of day and weekday from the wall-clock ``time_column``."""
    date = F.col(time_column).cast("date")
    return {
        "pickup_date": date,
        "pickup_hour_of_day": F.hour(time_column),
        "pickup_day_name": F.dayname(date),
    }


def latest_trips(
    staged_trips: DataFrame, version: Sequence[str] = ("loaded_at",)
) -> DataFrame:
    """Deduplicate staged trips, keeping the latest version of each. A null load time counts as the latest.

    The key is the source file and row number rather than their hash, ``trip_id``: this shuffles
    fewer bytes, and loaded rows already arrive in long runs sorted by it.
    """
    return latest_version(staged_trips.drop("trip_id"), TRIP_KEY, version)


def with_measures(trips: DataFrame) -> DataFrame:
    """Add the derived fact columns that need no zone join. A ratio is null where its divisor is 0."""
    return trips.withColumns(
        {
            "trip_id": F.expr(TRIP_ID),
            "pickup_hour": clock.truncate_to_hour("pickup_at"),
            **calendar_columns("pickup_at"),
            "trip_duration_minutes": clock.count_minute_boundaries(
                "pickup_at", "dropoff_at"
            ),
            "tip_pct_of_fare": F.try_divide("tip_amount", "fare_amount"),
            "revenue_per_mile": F.try_divide("total_amount", "trip_distance"),
        }
    )


def prefix_zone_columns(zones: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column of the zone dimension with its role, pickup or dropoff."""
    return zones.toDF(*(f"{prefix}_{name}" for name in zones.columns))


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join the pickup and dropoff zones and add ``is_airport_trip``. Unmatched zones get null names.

    There is no join hint: Spark broadcasts the dimension if it is under the session's broadcast
    threshold, and otherwise shuffles and splits skewed partitions.
    """
    for end in _TRIP_ENDS:
        trips = trips.join(
            prefix_zone_columns(zones, end), f"{end}_location_id", "left"
        )
    return trips.withColumn(
        "is_airport_trip", F.expr("(pickup_is_airport OR dropoff_is_airport) IS TRUE")
    )


def fact_rows(
    trips: DataFrame, zones: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Build fact rows from the output of :func:`latest_trips`. ``columns`` may also include any staging column."""
    return with_zones(with_measures(trips), zones).selectExpr(*columns)
