"""Report entry points. ``folder`` is a data folder, or a warehouse whose stored fact table and marts are read."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import relations
from farehouse.models.access import load_models
from farehouse.reports import (
    airports,
    dashboard,
    demand,
    revenue,
    routes,
    sketches,
    summary,
    tips,
    utilization,
)
from farehouse.storage.warehouse import Warehouse


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw, fact and mart row counts, the pickup date range and the revenue, as strings."""
    models = load_models(spark, folder).sharing_fact()
    return summary.table_metrics(
        models.raw, models.fact, models.daily_mart, models.hourly_mart
    )


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard KPIs: trips, revenue, average fare, average distance and airport trip percentage."""
    return dashboard.compute_kpis(load_models(spark, folder).fact)


def top_pickup_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five pickup boroughs by trip count, with their revenue."""
    return summary.top_boroughs(load_models(spark, folder).fact)


def top_zones_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 pickup zones by revenue, with their revenue per trip."""
    return revenue.top_zones(load_models(spark, folder).daily_mart)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, trips and revenue per mile averaged across zones, in ascending pickup date order."""
    return revenue.daily_trend(load_models(spark, folder).daily_mart)


def daily_yield_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per mile, weighted by distance rather than equally by zone."""
    return revenue.yield_per_mile(load_models(spark, folder).daily_mart)


def borough_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pickup boroughs by revenue, with individual and cumulative shares to show concentration."""
    return revenue.borough_ranking(load_models(spark, folder).daily_mart)


def zone_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by revenue within each borough and month, with a month-over-month comparison."""
    return revenue.monthly_zone_ranking(load_models(spark, folder).daily_mart)


def revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into price, volume and zone mix effects."""
    return revenue.decompose_revenue_change(load_models(spark, folder).daily_mart)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trips and revenue at the zone, borough, month and grand total levels."""
    return revenue.rollup(load_models(spark, folder).daily_mart)


def zone_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per zone, with rolling 7- and 28-day totals that smooth out weekly seasonality."""
    return revenue.rolling_zone_revenue(load_models(spark, folder).daily_mart)


def top_zones_by_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count, with their revenue."""
    return demand.top_zones(load_models(spark, folder).hourly_mart)


def late_night_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count between midnight and 06:00."""
    return demand.top_late_night_zones(load_models(spark, folder).hourly_mart)


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip counts by weekday and hour of day for the dashboard heatmap."""
    return demand.week_heatmap(load_models(spark, folder).hourly_mart)


def borough_weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's demand by weekday and hour of day, with its lift over the citywide share."""
    return demand.borough_heatmaps(load_models(spark, folder).hourly_mart)


def hourly_demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect zone trip counts that are anomalous for the hour of the week, as during events or outages."""
    models = load_models(spark, folder)
    return demand.detect_anomalies(models.hourly_mart, models.zones)


def airport_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of trips that start or end at an airport, by hour of day."""
    return airports.share_by_hour(load_models(spark, folder).hourly_mart)


def airport_pct_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of airport trips by hour of day, as shown on the dashboard."""
    return airports.percent_by_hour(load_models(spark, folder).hourly_mart)


def airport_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand, revenue and travel time between the airports and each zone, in both directions."""
    models = load_models(spark, folder)
    return airports.corridors(models.trips, models.zones)


def airport_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest typical travel time from each airport to every zone.

    Paths go through intermediate zones where direct trips are rare.
    """
    models = load_models(spark, folder)
    return airports.travel_times(models.trips, models.zones)


def high_tip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean tip rate per pickup zone, flagging zones with a high z-score."""
    models = load_models(spark, folder)
    return tips.zone_tip_scores(models.trips, models.zones)


def payment_type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare trip volume, revenue and tipping across payment types."""
    return tips.by_payment_type(load_models(spark, folder).trips)


def tip_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of tip rates per pickup borough and payment type."""
    return tips.rate_histogram(load_models(spark, folder).fact)


def borough_trip_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean fare, tip rate, distance and duration per pickup borough."""
    return tips.borough_averages(load_models(spark, folder).fact)


def long_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distance and duration percentiles and the share of long trips per pickup zone."""
    models = load_models(spark, folder)
    return routes.trip_lengths(models.trips, models.zones)


def route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin-destination matrix: trips, revenue, travel time and speed per zone pair."""
    return routes.origin_destination_matrix(load_models(spark, folder).trips)


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route, indicating possible over- or undercharging."""
    return routes.fare_outliers(load_models(spark, folder).trips)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by PageRank over the graph of passenger trips."""
    models = load_models(spark, folder)
    return routes.flow_rank(models.trips, models.zones)


def occupied_time_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return fleet utilization as occupied time and passenger time per clock hour and pickup borough."""
    return utilization.occupied_time(load_models(spark, folder).fact)


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on fleet size."""
    return utilization.daily_peaks(load_models(spark, folder).trips)


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net inflow of cabs (dropoffs minus pickups) per zone and clock hour."""
    return utilization.net_flow(load_models(spark, folder).trips)


def dropoff_to_next_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cab idle time as the wait from a dropoff to the next pickup in the same zone."""
    return utilization.idle_time(load_models(spark, folder).trips)


def approx_zone_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distance, duration and total amount percentiles per pickup zone in bounded memory."""
    return sketches.zone_quantiles(load_models(spark, folder).trips)


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes with at least 0.5% of the trips in each hour of the day, using bounded memory."""
    return sketches.frequent_routes(load_models(spark, folder).trips)


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.daily_route_sketches(load_models(spark, folder).trips)
    return sketches.distinct_routes(
        Warehouse.in_scratch(spark).store(relations.ROUTE_SKETCHES, daily_sketches)
    )
