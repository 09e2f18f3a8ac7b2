"""Airport reports. An airport trip starts or ends at an airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_ratio, round_to_double
from farehouse.models.fact import with_zones
from farehouse.models.marts import PICKUP_NAME_COLUMNS, means, measures, totals
from farehouse.operators.graphs import shortest_paths
from farehouse.operators.running import exact_percentiles
from farehouse.reports.ranking import share
from farehouse.reports.routes import filter_known_routes
from farehouse.storage.scratch import materialize


def _aggregate_by_hour(hourly: DataFrame) -> DataFrame:
    return (
        hourly.groupBy("pickup_hour_of_day")
        .agg(*totals("trip_count", "airport_trip_count"))
        .withColumn(
            "share", F.round(exact_ratio("airport_trip_count", "trip_count"), 6)
        )
        .orderBy("pickup_hour_of_day")
    )


def share_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute the share of airport trips per hour of day, rounded to six decimals."""
    return (
        _aggregate_by_hour(hourly)
        .withColumn("airport_trip_share", F.col("share").cast("double"))
        .drop("share")
    )


def percent_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute the percentage of airport trips per hour of day, rounded to two decimals."""
    return (
        _aggregate_by_hour(hourly)
        .withColumn("airport_trip_pct", round_to_double(F.col("share") * 100))
        .drop("share")
    )


def corridors(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate demand, revenue and travel time for airport trips by pickup and dropoff zone name."""
    group_cols = (*PICKUP_NAME_COLUMNS, "dropoff_borough", "dropoff_zone")
    from_airport = F.bool_or("pickup_is_airport")
    to_airport = F.bool_or("dropoff_is_airport")
    direction = (
        F.when(from_airport & to_airport, "between_airports")
        .when(from_airport, "from_airport")
        .otherwise("to_airport")
    )
    return (
        with_zones(trips, zones)
        .filter("is_airport_trip")
        .groupBy(*group_cols)
        .agg(
            direction.alias("direction"),
            *measures("trip_count", "gross_revenue"),
            *means("total_amount", "trip_distance", "trip_duration_minutes"),
        )
        .withColumn("corridor_share", share("trip_count"))
    )


def travel_times(trips: DataFrame, zones: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time from each airport to every reachable zone, and its number of ``legs``.

    Each leg is a graph edge: a route with at least ``min_trips`` trips, weighted by their median duration.
    """
    histogram = (
        filter_known_routes(trips, zones)
        .filter("source != target")
        .groupBy("source", "target", "trip_duration_minutes")
        .count()
    )
    routes = exact_percentiles(
        histogram, ["source", "target"], "trip_duration_minutes", {"weight": 50}
    )
    edges = materialize(routes.filter(F.col("count") >= min_trips).drop("count"))
    paths = shortest_paths(
        zones.filter("is_airport").selectExpr("location_id AS node"), edges
    )
    return paths.toDF("airport_location_id", "location_id", "minutes", "legs")
