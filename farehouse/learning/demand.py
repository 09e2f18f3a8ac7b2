"""Hourly demand forecasting per zone, and clustering of zones by daily demand profile."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.city import Period
from farehouse.functions import clock
from farehouse.learning.estimators import require_converged
from farehouse.models.marts import totals
from farehouse.reports.demand import index_by_hour, filter_known_zones
from farehouse.storage.scratch import materialize

_ZONE = "pickup_location_id"

# Smoothing prior: a seasonal pattern needs about this many trips to weigh as much as the coarser one it refines.
_PRIOR_TRIPS = 8
# An hour above this multiple of its usual trip count is an outlier, such as an event or a duplicate upload.
_OUTLIER_FACTOR = 3


def _hour_of_week(hour_offset: str, period: Period) -> str:
    """Return SQL that converts an hour offset from the period start to the hour of the week (0 = Monday 00:00)."""
    return f"({hour_offset} + {period.start.weekday() * 24}) % {clock.HOURS_PER_WEEK}"


def _build_zone_hour_grid(zones: DataFrame, num_hours: int) -> DataFrame:
    return zones.selectExpr(
        f"location_id AS {_ZONE}", f"explode(sequence(0L, {num_hours - 1}L)) AS hour"
    )


def _outlier_capped_trips() -> Column:
    """Return a slot's total trips over all ``weeks``, capping the ``busiest`` week based on the mean of the rest."""
    other_weeks_trips = F.col("trip_count") - F.col("busiest")
    cap = (
        _OUTLIER_FACTOR * F.try_divide(other_weeks_trips, F.col("weeks") - 1)
        + _PRIOR_TRIPS
    )
    return F.coalesce(other_weeks_trips + F.least("busiest", cap), F.lit(0))


def estimate_weekly_rates(
    hourly: DataFrame, zones: DataFrame, history: Period
) -> DataFrame:
    """Estimate the expected trips (``rate``) for each zone and hour of the week (``slot``).

    Each zone's overall mean is scaled by three seasonal factors in order: citywide hour of week,
    the zone's weekday or weekend hour of day, and the zone's hour of week. Each factor is shrunk
    towards 1 where data is sparse, so low-volume zones follow the citywide pattern and
    high-volume zones follow their own.
    """
    week_hours = clock.HOURS_PER_WEEK
    if history.hours < week_hours:
        raise ValueError("a weekly pattern needs at least a week of history")
    slot = F.expr(f"{_hour_of_week('hour', history)} AS slot")
    max_trips = F.max("trip_count").alias("busiest")
    observed = (
        index_by_hour(hourly, history)
        .groupBy(_ZONE, slot)
        .agg(*totals("trip_count"), max_trips)
    )
    grid = (
        _build_zone_hour_grid(zones, week_hours)
        .select(
            _ZONE,
            slot,
            F.expr(f"({history.hours - 1} - hour) div {week_hours} + 1 AS weeks"),
        )
        .join(observed, [_ZONE, "slot"], "left")
        .withColumn("trip_count", _outlier_capped_trips())
        .withColumn(
            "expected",
            F.sum("trip_count").over(Window.partitionBy(_ZONE))
            * F.col("weeks")
            / history.hours,
        )
    )
    for keys in (
        ["slot"],
        [_ZONE, F.expr("slot >= 5 * 24"), F.expr("slot % 24")],
        [_ZONE, "slot"],
    ):
        actual, expected = (
            F.sum(name).over(Window.partitionBy(*keys))
            for name in ("trip_count", "expected")
        )
        grid = grid.withColumn(
            "expected",
            F.col("expected") * (actual + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS),
        )
    return grid.selectExpr(_ZONE, "slot", "expected / weeks AS rate")


def forecast(
    hourly: DataFrame, zones: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return ``forecast_trips`` (fitted on ``history`` only) and ``actual_trips`` per zone and hour in ``horizon``."""
    hourly_rates = (
        estimate_weekly_rates(hourly, zones, history)
        .withColumn(
            "first",
            F.expr(
                f"pmod(slot - {_hour_of_week('0', horizon)}, {clock.HOURS_PER_WEEK})"
            ),
        )
        .filter(F.col("first") < horizon.hours)
        .withColumn(
            "hour",
            F.expr(
                f"explode(sequence(first, {horizon.hours - 1}L, {clock.HOURS_PER_WEEK}L))"
            ),
        )
    )
    return hourly_rates.join(
        index_by_hour(hourly, horizon), [_ZONE, "hour"], "left"
    ).select(
        _ZONE,
        clock.from_micros(F.col("hour") * clock.MICROS_PER_HOUR, horizon.start).alias(
            "pickup_hour"
        ),
        F.expr("ifnull(trip_count, 0) AS actual_trips"),
        F.col("rate").alias("forecast_trips"),
    )


def build_day_profiles(
    hourly: DataFrame, zones: DataFrame, min_trips: int
) -> DataFrame:
    """Build a ``profile`` of 24 hour-of-day pickup shares for each known zone with at least ``min_trips`` pickups."""
    shares = ", ".join(
        f"sum(if(pickup_hour_of_day = {hour}, trip_count, 0)) / sum(trip_count)"
        for hour in range(24)
    )
    return (
        filter_known_zones(hourly, zones)
        .groupBy(_ZONE)
        .agg(*totals("trip_count"), F.expr(f"array({shares}) AS profile"))
        .filter(F.col("trip_count") >= min_trips)
    )


def _assign_clusters(profiles: DataFrame, k: int, max_iterations: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed until no cluster is empty."""
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in count():
        model = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=max_iterations, predictionCol="cluster"
        ).fit(features_df)
        require_converged(
            "the clustering of zones", model.summary.numIter, max_iterations
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)


def cluster_zones(
    hourly: DataFrame,
    zones: DataFrame,
    k: int = 4,
    min_trips: int = 50,
    max_iterations: int = 500,
) -> DataFrame:
    """Cluster zones by daily demand profile using k-means. Each cluster is identified by its lowest zone ID.

    ``distance`` is the Euclidean distance from a zone's profile to its cluster centroid.
    Raises ``NotConverged`` if k-means reaches ``max_iterations``.
    """
    profiles = materialize(build_day_profiles(hourly, zones, min_trips).orderBy(_ZONE))
    assigned = _assign_clusters(
        profiles, min(k, profiles.select("profile").distinct().count()), max_iterations
    )
    squared_dist = " + ".join(
        f"pow(profile[{hour}] - avg(profile[{hour}]) OVER (PARTITION BY cluster), 2)"
        for hour in range(24)
    )
    return assigned.selectExpr(
        _ZONE,
        "trip_count",
        f"min({_ZONE}) OVER (PARTITION BY cluster) AS cluster_id",
        f"sqrt({squared_dist}) AS distance",
    )
