"""Datasets for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_ratio, exact_sum, round_to_double
from farehouse.reports import airports, demand, revenue


def compute_kpis(fact: DataFrame) -> DataFrame:
    """Compute a single row of KPIs. ``avg_fare`` is the mean total amount paid, not the metered fare."""
    trip_count = F.count("*")
    gross_revenue = exact_sum("total_amount")
    return fact.agg(
        trip_count.alias("trip_count"),
        round_to_double(gross_revenue).alias("gross_revenue"),
        round_to_double(F.try_divide(gross_revenue, trip_count)).alias("avg_fare"),
        round_to_double(F.try_divide(exact_sum("trip_distance"), trip_count)).alias(
            "avg_distance"
        ),
        round_to_double(
            exact_ratio(F.count_if("is_airport_trip") * 100, trip_count)
        ).alias("airport_trip_pct"),
    )


def build_panels(
    fact: DataFrame, daily: DataFrame, hourly: DataFrame
) -> dict[str, DataFrame]:
    """Build the five dashboard datasets, keyed by name."""
    return {
        "kpi_summary": compute_kpis(fact),
        "daily_revenue_trend": revenue.daily_trend(daily),
        "weekday_hour_demand": demand.week_heatmap(hourly),
        "top_zones_by_trips": demand.top_zones(hourly),
        "airport_pct_by_hour": airports.percent_by_hour(hourly),
    }
