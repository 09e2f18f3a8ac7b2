"""Approximate reports using sketches, whose size is bounded regardless of trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.models.marts import measures, totals
from farehouse.reports.routes import ROUTE_KEY

_METRICS = ("trip_distance", "total_amount", "trip_duration_minutes")

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_DISTINCT_BITS = 14
# This many counters keep the error in a route's count below 0.05% of all counted trips.
_TRACKED_ROUTES = 6000


def zone_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of distance, total amount and duration per pickup zone id."""
    quantile_aggs = (
        F.expr(
            f"percentile_approx(double({metric}), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS {metric}"
        )
        for metric in _METRICS
    )
    return (
        trips.groupBy("pickup_location_id")
        .agg(*measures("trip_count"), *quantile_aggs)
        .unpivot(["pickup_location_id", "trip_count"], list(_METRICS), "metric", "at")
        .selectExpr(
            "pickup_location_id",
            "metric",
            "trip_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def _with_route(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=list(ROUTE_KEY)).withColumn(
        "route", F.concat_ws(">", *ROUTE_KEY)
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of routes per pickup date, which can be stored and merged later."""
    sketch = F.hll_sketch_agg("route", _DISTINCT_BITS).alias("routes")
    return (
        _with_route(trips).groupBy("pickup_date").agg(*measures("trip_count"), sketch)
    )


def distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct routes per day, per month and overall, without rescanning trips."""
    return (
        daily_sketches.withColumn("month", F.trunc("pickup_date", "month"))
        .rollup("month", "pickup_date")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS level"
            ),
            *totals("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
        .selectExpr(
            "level",
            "coalesce(pickup_date, month) AS period_start",
            "trip_count",
            "distinct_routes",
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy-hitter routes for each hour of the day.

    Includes every route with at least ``min_share`` of the hour's trips, and none that fall
    0.1 percentage points or more below that share.
    """
    share_threshold = min_share - 0.0005
    top_routes = F.expr(
        f"approx_top_k(route, {int(2 / share_threshold)}, {_TRACKED_ROUTES}) AS busiest"
    )
    return (
        _with_route(trips)
        .groupBy("pickup_hour_of_day")
        .agg(F.count("*").alias("hour_trips"), top_routes)
        .select("pickup_hour_of_day", "hour_trips", F.inline("busiest"))
        .filter(F.col("count") >= F.col("hour_trips") * share_threshold)
        .selectExpr(
            "pickup_hour_of_day",
            "bigint(split_part(item, '>', 1)) AS pickup_location_id",
            "bigint(split_part(item, '>', 2)) AS dropoff_location_id",
            "hour_trips",
            "count AS estimated_trips",
        )
    )
