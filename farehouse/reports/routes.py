"""Route and trip length reports. A route is an ordered pair of pickup and dropoff zone ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.numbers import to_cents
from farehouse.models.fact import prefix_zone_columns
from farehouse.models.marts import PICKUP_NAME_COLUMNS, measures, totals
from farehouse.models.staging import TRIP_ID
from farehouse.operators.frames import join_null_safe
from farehouse.operators.graphs import stationary_scores
from farehouse.operators.running import exact_percentiles
from farehouse.reports.ranking import share
from farehouse.sources.fields import TRIP_KEY
from farehouse.storage.scratch import materialize

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")


def filter_known_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter to trips with both endpoints in the zone lookup, renaming the zone ids to ``source`` and ``target``."""
    for column, endpoint in zip(ROUTE_KEY, ("source", "target")):
        trips = trips.withColumnRenamed(column, endpoint).join(
            zones.selectExpr(f"location_id AS {endpoint}"), endpoint, "left_semi"
        )
    return trips


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, exact duration percentiles and speed per route."""
    histogram = trips.groupBy(*ROUTE_KEY, "trip_duration_minutes").agg(
        F.count("*").alias("count"),
        *measures("gross_revenue"),
        F.sum("trip_distance").alias("miles"),
        F.sum(
            clock.elapsed_micros("pickup_at", "dropoff_at") / clock.MICROS_PER_HOUR
        ).alias("hours"),
    )
    percentiles = {"median_duration_minutes": 50, "p90_duration_minutes": 90}
    extra_aggs = [
        *totals("gross_revenue"),
        F.expr("sum(miles) / sum(hours) AS speed_mph"),
    ]
    return exact_percentiles(
        histogram, ROUTE_KEY, "trip_duration_minutes", percentiles, also=extra_aggs
    ).select(
        *ROUTE_KEY,
        F.col("count").alias("trip_count"),
        "gross_revenue",
        *percentiles,
        "speed_mph",
        share("count", ["pickup_location_id"]).alias("origin_share"),
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    fares = materialize(
        trips.select(
            *TRIP_KEY, *ROUTE_KEY, to_cents("fare_amount").alias("fare_cents")
        ).dropna(subset=[*ROUTE_KEY, "fare_cents"])
    )
    histogram = fares.groupBy(*ROUTE_KEY, "fare_cents").count()
    quartiles = exact_percentiles(
        histogram, ROUTE_KEY, "fare_cents", {"q1_cents": 25, "q3_cents": 75}
    )
    fare, q1, q3 = map(F.col, ("fare_cents", "q1_cents", "q3_cents"))
    outlier_side = F.when(fare < q1 - (q3 - q1) * iqr_multiplier, "low").when(
        fare > q3 + (q3 - q1) * iqr_multiplier, "high"
    )
    eligible_routes = materialize(
        quartiles.filter(F.col("count") >= min_trips).withColumnRenamed(
            "count", "route_trips"
        )
    )
    return (
        fares.join(eligible_routes, list(ROUTE_KEY))
        .withColumn("side", outlier_side)
        .filter("side IS NOT NULL")
        .selectExpr(
            f"{TRIP_ID} AS trip_id",
            *ROUTE_KEY,
            "fare_cents",
            "route_trips",
            "q1_cents",
            "q3_cents",
            "side",
        )
    )


def trip_lengths(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact distance and duration percentiles and the share of long trips per pickup zone id.

    A trip is long if its distance is strictly greater than the citywide 90th percentile.
    """
    zone_key = ["pickup_location_id"]
    lengths = trips.selectExpr(
        *zone_key, "stack(2, true, trip_distance, false, double(trip_duration_minutes))"
    )
    histograms = materialize(
        lengths.toDF(*zone_key, "in_miles", "value")
        .groupBy(*zone_key, "in_miles", "value")
        .count()
    )
    distance_histogram = histograms.filter("in_miles")
    duration_histogram = histograms.filter("NOT in_miles")

    distance_bucket = F.floor(F.col("value") * 10)
    city_histogram = distance_histogram.groupBy("in_miles", "value").agg(
        *totals("count")
    )
    long_trip_threshold = (
        exact_percentiles(
            city_histogram, ["in_miles"], "value", {"p90": 90}, distance_bucket
        )
        .select("p90")
        .scalar()
    )
    distance_stats = exact_percentiles(
        distance_histogram.withColumn("is_long", F.col("value") > long_trip_threshold),
        zone_key,
        "value",
        {"median_distance": 50, "p90_distance": 90},
        distance_bucket,
        also=[
            F.expr("sum(value * count) / sum(count) AS avg_distance"),
            F.expr("sum(if(is_long, count, 0)) / sum(count) AS long_trip_share"),
        ],
    )
    duration_percentiles = {"median_duration_minutes": 50, "p90_duration_minutes": 90}
    duration_stats = exact_percentiles(
        duration_histogram, zone_key, "value", duration_percentiles
    ).drop("count")
    return (
        join_null_safe(distance_stats, duration_stats, zone_key)
        .join(prefix_zone_columns(zones, "pickup"), zone_key, "left")
        .selectExpr(
            *zone_key,
            *PICKUP_NAME_COLUMNS,
            "count AS trip_count",
            "avg_distance",
            "median_distance",
            "p90_distance",
            *duration_percentiles,
            "long_trip_share",
        )
    )


def flow_rank(
    trips: DataFrame, zones: DataFrame, damping_factor: float = 0.85
) -> DataFrame:
    """Score zones by PageRank, with edges weighted by trip count.

    ``damping_factor`` is the probability that a cab takes a trip from its current zone.
    """
    edges = materialize(
        filter_known_routes(trips, zones)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing_trips, incoming_trips)"
        )
        .groupBy("node")
        .agg(*totals("outgoing_trips", "incoming_trips"))
    )
    nodes = zones.selectExpr("location_id AS node", "zone")
    return (
        nodes.join(weighted_degrees, "node", "left")
        .fillna(0)
        .join(stationary_scores(nodes.select("node"), edges, damping_factor), "node")
        .withColumnRenamed("node", "location_id")
    )
