"""Fleet utilization reports. Trips have no cab id, so all metrics are derived from timestamps and zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.city import LOADED_MONTHS, Period
from farehouse.functions import clock
from farehouse.operators import intervals


def _as_intervals(trips: DataFrame, period: Period) -> DataFrame:
    return trips.withColumns(
        {
            "start": clock.to_micros("pickup_at", period.start),
            "end": clock.to_micros("dropoff_at", period.start),
        }
    )


def _to_trip_events(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup event and a dropoff event."""
    return trips.selectExpr(
        "stack(2, true, pickup_location_id, pickup_at, false, dropoff_location_id, dropoff_at)"
        " AS (is_pickup, location_id, happened_at)"
    )


def occupied_time(fact: DataFrame, period: Period = LOADED_MONTHS) -> DataFrame:
    """Aggregate occupied time by clock hour and pickup borough, splitting each trip across the hours it spans."""
    trip_intervals = _as_intervals(fact, period).withColumn(
        "weight", F.expr("greatest(passenger_count, 0)")
    )
    return intervals.hourly_overlap(
        trip_intervals, ["pickup_borough"], period.hours * clock.MICROS_PER_HOUR
    ).select(
        clock.from_micros(F.col("hour") * clock.MICROS_PER_HOUR, period.start).alias(
            "hour_start"
        ),
        "pickup_borough",
        F.col("active").alias("active_trips"),
        (F.col("overlap") / clock.MICROS_PER_SECOND).alias("occupied_seconds"),
        (F.col("weighted_overlap") / clock.MICROS_PER_SECOND).alias(
            "passenger_seconds"
        ),
        (F.col("overlap") / clock.MICROS_PER_HOUR).alias("avg_trips_in_progress"),
    )


def daily_peaks(trips: DataFrame, period: Period = LOADED_MONTHS) -> DataFrame:
    """Compute the peak number of concurrent trips per day, a lower bound on fleet size."""
    return intervals.daily_peaks(
        _as_intervals(trips, period), period.hours * clock.MICROS_PER_HOUR
    ).select(
        clock.from_micros(F.col("time"), period.start)
        .cast("date")
        .alias("service_date"),
        F.col("at_midnight").alias("trips_at_midnight"),
        F.col("peak").alias("peak_trips"),
        clock.from_micros(F.col("peak_time"), period.start).alias("peak_at"),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone id and clock hour, with a running total that resets at midnight."""
    zone_day_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        _to_trip_events(trips)
        .groupBy(
            "location_id", clock.truncate_to_hour("happened_at").alias("hour_start")
        )
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("net_inflow", F.expr("dropoffs - pickups"))
        .withColumn("day_balance", F.sum("net_inflow").over(zone_day_window))
    )


def idle_time(trips: DataFrame, max_wait_seconds: float = 3600) -> DataFrame:
    """Aggregate the wait from each dropoff to the next pickup in the same zone, by zone id and hour of day."""
    events = (
        _to_trip_events(trips)
        .filter("location_id IS NOT NULL")
        .select(
            "location_id",
            clock.to_micros("happened_at").alias("time"),
            F.col("is_pickup").alias("awaited"),
        )
    )
    return (
        intervals.time_to_next_event(
            events, ["location_id"], round(max_wait_seconds * clock.MICROS_PER_SECOND)
        )
        .withColumn("seconds", F.col("wait") / clock.MICROS_PER_SECOND)
        .groupBy(
            "location_id",
            F.expr(
                f"int(pmod(time, {clock.MICROS_PER_DAY}) div {clock.MICROS_PER_HOUR}) AS dropoff_hour_of_day"
            ),
        )
        .agg(
            F.expr("sum(count) AS dropoffs"),
            F.expr("sum(if(seconds IS NULL, 0, count)) AS matched_dropoffs"),
            F.expr(
                "sum(seconds * count) / sum(count) FILTER (WHERE seconds IS NOT NULL) AS avg_wait_seconds"
            ),
            F.expr("max(seconds) AS max_wait_seconds"),
        )
    )
