"""Revenue reports built from the daily mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import to_cents, exact_sum
from farehouse.models.marts import PICKUP_NAME_COLUMNS, totals
from farehouse.operators.frames import union_all
from farehouse.reports.ranking import share, top_n


def _revenue_by(daily_mart: DataFrame, *keys) -> DataFrame:
    revenue = exact_sum("gross_revenue").cast("double").alias("gross_revenue")
    return daily_mart.groupBy(*keys).agg(*totals("trip_count"), revenue)


def _with_month(daily_mart: DataFrame) -> DataFrame:
    return daily_mart.withColumn("pickup_month", F.trunc("pickup_date", "month"))


def top_zones(daily_mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top pickup zones by revenue, compared in whole cents, with their revenue per trip."""
    return top_n(
        _revenue_by(daily_mart, *PICKUP_NAME_COLUMNS),
        to_cents("gross_revenue"),
        PICKUP_NAME_COLUMNS,
        limit,
    ).selectExpr(
        *PICKUP_NAME_COLUMNS,
        "gross_revenue",
        "trip_count",
        "gross_revenue / trip_count AS revenue_per_trip",
    )


def daily_trend(daily_mart: DataFrame) -> DataFrame:
    """Aggregate revenue and trips by date. ``avg_revenue_per_mile`` weights zones equally, regardless of volume."""
    return (
        daily_mart.groupBy("pickup_date")
        .agg(
            *totals("gross_revenue", "trip_count"),
            F.avg("avg_revenue_per_mile").alias("avg_revenue_per_mile"),
        )
        .orderBy("pickup_date")
    )


def yield_per_mile(daily_mart: DataFrame) -> DataFrame:
    """Return daily revenue divided by total miles, alongside the mean of zone means from :func:`daily_trend`.

    That mean is unweighted, so one short trip in a low-volume zone can count as much as a high-volume zone's whole day.
    """
    return (
        daily_mart.groupBy("pickup_date")
        .agg(
            *totals("trip_count", "gross_revenue"),
            F.expr("sum(avg_trip_distance * trip_count) AS miles"),
            F.expr("avg(avg_revenue_per_mile) AS mean_of_zone_means"),
        )
        .withColumn("revenue_per_mile", F.try_divide("gross_revenue", "miles"))
    )


def borough_ranking(daily_mart: DataFrame) -> DataFrame:
    """Rank all pickup boroughs by revenue in whole cents. Ties get the same rank and cumulative share."""
    rank_window = Window.orderBy(to_cents("gross_revenue").desc())
    return (
        _revenue_by(daily_mart, "pickup_borough")
        .withColumns(
            {
                "revenue_rank": F.rank().over(rank_window),
                "revenue_share": share("gross_revenue"),
            }
        )
        .withColumn("cumulative_share", F.sum("revenue_share").over(rank_window))
    )


def monthly_zone_ranking(daily_mart: DataFrame) -> DataFrame:
    """Rank zones by revenue within each borough and month, and compare with the previous calendar month."""
    rank_window = Window.partitionBy("pickup_month", "pickup_borough").orderBy(
        to_cents("gross_revenue").desc()
    )
    month_index = F.year("pickup_month") * 12 + F.month("pickup_month")
    previous_month_window = (
        Window.partitionBy(*PICKUP_NAME_COLUMNS)
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    return (
        _revenue_by(_with_month(daily_mart), "pickup_month", *PICKUP_NAME_COLUMNS)
        .withColumn("revenue_rank", F.rank().over(rank_window))
        .withColumns(
            {
                "previous_rank": F.max("revenue_rank").over(previous_month_window),
                "previous_revenue": F.max("gross_revenue").over(previous_month_window),
            }
        )
        .withColumn("revenue_ratio", F.try_divide("gross_revenue", "previous_revenue"))
    )


def decompose_revenue_change(daily_mart: DataFrame) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into additive price, volume and mix effects.

    ``volume_effect`` is the change in trip count valued at the previous month's revenue per trip.
    ``price_effect`` comes from changes in revenue per trip within each zone. ``mix_effect`` is the
    residual, caused by trips shifting between lower- and higher-priced zones.
    Only boroughs with trips in both calendar months are included.
    """
    current_month_row = "pickup_month, trip_count, gross_revenue, NULL, NULL"
    next_month_row = (
        "add_months(pickup_month, 1), NULL, NULL, trip_count, gross_revenue"
    )
    measure_columns = (
        "trip_count",
        "gross_revenue",
        "previous_trips",
        "previous_revenue",
    )
    price_effect_sql = "gross_revenue - trip_count * previous_revenue / previous_trips"
    return (
        _with_month(daily_mart)
        .selectExpr(
            *PICKUP_NAME_COLUMNS,
            f"stack(2, {current_month_row}, {next_month_row}) AS (pickup_month, {', '.join(measure_columns)})",
        )
        .groupBy("pickup_month", *PICKUP_NAME_COLUMNS)
        .agg(*totals(*measure_columns))
        .groupBy("pickup_month", "pickup_borough")
        .agg(
            *totals(*measure_columns),
            F.expr(f"ifnull(sum({price_effect_sql}), 0) AS price_effect"),
        )
        .filter("trip_count > 0 AND previous_trips > 0")
        .withColumn(
            "volume_effect",
            F.expr("(trip_count - previous_trips) * previous_revenue / previous_trips"),
        )
        .withColumn(
            "mix_effect",
            F.expr("gross_revenue - previous_revenue - price_effect - volume_effect"),
        )
    )


def rollup(daily_mart: DataFrame) -> DataFrame:
    """Roll up totals by zone, borough, month and overall. ``level`` distinguishes rollup nulls from unknown names."""
    measure_columns = ("trip_count", "airport_trip_count", "gross_revenue")
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END"
    )
    # Spark's rollup returns no rows for empty input, so add a zero row to guarantee a grand total.
    zero_row = daily_mart.sparkSession.sql(
        "SELECT 0L AS trip_count, 0L AS airport_trip_count"
    )
    return (
        union_all([_with_month(daily_mart), zero_row])
        .rollup("pickup_month", *PICKUP_NAME_COLUMNS)
        .agg(level.alias("level"), *totals(*measure_columns))
        .filter("trip_count > 0 OR level = 'total'")
        .select("level", "pickup_month", *PICKUP_NAME_COLUMNS, *measure_columns)
    )


def rolling_zone_revenue(daily_mart: DataFrame) -> DataFrame:
    """Return each zone's revenue over the trailing 7 and 28 calendar days, and on the same day a week earlier."""
    zone_window = Window.partitionBy(*PICKUP_NAME_COLUMNS).orderBy("day")
    return daily_mart.withColumn("day", F.unix_date("pickup_date")).select(
        "pickup_date",
        *PICKUP_NAME_COLUMNS,
        "gross_revenue",
        F.sum("gross_revenue")
        .over(zone_window.rangeBetween(-6, 0))
        .alias("revenue_7d"),
        F.sum("gross_revenue")
        .over(zone_window.rangeBetween(-27, 0))
        .alias("revenue_28d"),
        F.sum("trip_count").over(zone_window.rangeBetween(-6, 0)).alias("trips_7d"),
        F.sum("gross_revenue")
        .over(zone_window.rangeBetween(-7, -7))
        .alias("revenue_week_before"),
    )
