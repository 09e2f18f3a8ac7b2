"""Demand reports built from the hourly mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.city import LOADED_MONTHS, Period
from farehouse.functions import clock
from farehouse.functions.numbers import exact_sum, round_to_double
from farehouse.models.marts import PICKUP_NAME_COLUMNS, totals
from farehouse.reports.ranking import share, top_n

_WEEKDAY_HOUR_KEY = ("pickup_day_name", "pickup_hour_of_day")


def top_zones(hourly_mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top pickup zones by trip count, with their revenue."""
    revenue = round_to_double(exact_sum("gross_revenue")).alias("gross_revenue")
    return top_n(
        hourly_mart.groupBy(*PICKUP_NAME_COLUMNS).agg(*totals("trip_count"), revenue),
        "trip_count",
        PICKUP_NAME_COLUMNS,
        limit,
    )


def top_late_night_zones(
    hourly_mart: DataFrame, limit: int = 20, last_hour: int = 5
) -> DataFrame:
    """Return the top pickup zones by trip count from midnight through ``last_hour``, inclusive."""
    late_night_totals = (
        hourly_mart.filter(F.col("pickup_hour_of_day") <= last_hour)
        .groupBy(*PICKUP_NAME_COLUMNS)
        .agg(F.sum("trip_count").alias("late_night_trips"), *totals("gross_revenue"))
    )
    return top_n(late_night_totals, "late_night_trips", PICKUP_NAME_COLUMNS, limit)


def week_heatmap(hourly_mart: DataFrame) -> DataFrame:
    """Aggregate trip counts by weekday and hour of day."""
    return hourly_mart.groupBy(*_WEEKDAY_HOUR_KEY).agg(*totals("trip_count"))


def borough_heatmaps(hourly_mart: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough, weekday and hour of day.

    A ``lift`` above 1 means the hour accounts for a larger share of trips in the borough than citywide.
    """
    total_trips = F.sum("trip_count")
    city_share = total_trips.over(
        Window.partitionBy(*_WEEKDAY_HOUR_KEY)
    ) / total_trips.over(Window.partitionBy())
    return (
        hourly_mart.groupBy("pickup_borough", *_WEEKDAY_HOUR_KEY)
        .agg(*totals("trip_count", "gross_revenue"))
        .withColumn("borough_share", share("trip_count", ["pickup_borough"]))
        .withColumn("lift", F.col("borough_share") / city_share)
    )


def filter_known_zones(hourly_mart: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter the hourly mart to rows whose pickup zone is in the zone lookup."""
    return hourly_mart.join(
        zones.selectExpr("location_id AS pickup_location_id"),
        "pickup_location_id",
        "left_semi",
    )


def index_by_hour(hourly_mart: DataFrame, period: Period) -> DataFrame:
    """Return trip counts within ``period``, keyed by zone id and ``hour`` offset from the period start."""
    return (
        hourly_mart.withColumn("micros", clock.to_micros("pickup_hour", period.start))
        .selectExpr(
            "pickup_location_id",
            f"micros div {clock.MICROS_PER_HOUR} AS hour",
            "trip_count",
        )
        .filter(F.col("hour").between(0, period.hours - 1))
    )


def detect_anomalies(
    hourly_mart: DataFrame,
    zones: DataFrame,
    period: Period = LOADED_MONTHS,
    min_score: float = 4,
) -> DataFrame:
    """Detect spikes and drops in each zone's hourly trip count.

    The baseline is the mean for the same hour of the week in the period's other weeks.
    Hours without trips count as 0. They are zero-filled only for hours of the week in which the
    zone has at least one trip, since all others score 0.
    """
    hours_per_week = clock.HOURS_PER_WEEK
    weekly_slots = (
        index_by_hour(filter_known_zones(hourly_mart, zones), period)
        .groupBy("pickup_location_id", F.expr(f"hour % {hours_per_week} AS slot"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "trip_count"))).alias(
                "trips_by_hour"
            ),
            F.sum("trip_count").alias("slot_trips"),
        )
    )
    return (
        weekly_slots.withColumn(
            "hours", F.expr(f"sequence(slot, {period.hours - 1}L, {hours_per_week}L)")
        )
        .withColumn("hour", F.explode("hours"))
        .withColumn("trip_count", F.expr("ifnull(trips_by_hour[hour], 0)"))
        .select(
            "pickup_location_id",
            clock.from_micros(
                F.col("hour") * clock.MICROS_PER_HOUR, period.start
            ).alias("pickup_hour"),
            "trip_count",
            F.expr(
                "try_divide(slot_trips - trip_count, size(hours) - 1) AS expected_trips"
            ),
        )
        .withColumn(
            "score", F.expr("(trip_count - expected_trips) / sqrt(expected_trips + 1)")
        )
        .filter(F.abs("score") > min_score)
        .withColumn("direction", F.expr("if(score > 0, 'spike', 'drop')"))
    )
