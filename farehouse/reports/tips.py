"""Reports on payment and tipping. A tip rate is the tip as a fraction of the fare."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import to_cents, is_finite
from farehouse.models.fact import prefix_zone_columns
from farehouse.models.marts import PICKUP_NAME_COLUMNS, means, measures, totals
from farehouse.reports.ranking import share


def zone_tip_scores(
    trips: DataFrame, zones: DataFrame, min_trips: int = 30, min_z_score: float = 2
) -> DataFrame:
    """Compute the mean tip rate and its z-score among known zones with at least ``min_trips`` finite tip rates."""
    tip_rate = F.col("avg_tip_pct_of_fare")
    global_window = Window.partitionBy()
    mean = F.avg(tip_rate).over(global_window)
    stddev = F.stddev_samp(tip_rate).over(global_window)
    # Floating-point summation can make equal rates differ slightly, so treat a negligible stddev as zero.
    z_score = F.when(stddev > F.abs(mean) * 1e-12, (tip_rate - mean) / stddev)
    return (
        trips.filter(is_finite("tip_pct_of_fare"))
        .groupBy("pickup_location_id")
        .agg(F.count("*").alias("rated_trips"), *means("tip_pct_of_fare"))
        .filter(F.col("rated_trips") >= min_trips)
        .join(prefix_zone_columns(zones, "pickup"), "pickup_location_id")
        .select(
            "pickup_location_id",
            *PICKUP_NAME_COLUMNS,
            "rated_trips",
            tip_rate,
            z_score.alias("z_score"),
        )
        .withColumn("is_high", F.coalesce(F.col("z_score") > min_z_score, F.lit(False)))
    )


def by_payment_type(trips: DataFrame) -> DataFrame:
    """Aggregate trip volume, revenue and tipping metrics by payment type."""
    tipped_count = F.count_if(is_finite("tip_amount") & (F.col("tip_amount") > 0))
    payment_stats = trips.groupBy("payment_type").agg(
        *measures("trip_count", "gross_revenue", "tip_revenue"),
        *means("total_amount", "trip_distance", "tip_pct_of_fare"),
        (tipped_count / F.count("*")).alias("tipped_share"),
    )
    return payment_stats.select(
        "payment_type",
        "trip_count",
        share("trip_count").alias("trip_share"),
        *payment_stats.columns[2:],
    )


def rate_histogram(
    fact: DataFrame, bucket_width: int = 5, max_bucket: int = 50
) -> DataFrame:
    """Count trips per tip percentage bucket, by borough and payment type. Integer cents keep the boundaries exact."""
    group_columns = ("pickup_borough", "payment_type")
    tip_pct_sql = "try_multiply(100, tip_cents) div fare_cents"
    bucket = F.expr(
        f"int(least({tip_pct_sql} div {bucket_width} * {bucket_width}, {max_bucket})) AS band_pct"
    )
    return (
        fact.select(
            *group_columns,
            to_cents("fare_amount").alias("fare_cents"),
            to_cents("tip_amount").alias("tip_cents"),
        )
        .filter("fare_cents > 0 AND tip_cents >= 0")
        .groupBy(*group_columns, bucket)
        .agg(*measures("trip_count"), *totals("tip_cents"))
        .withColumn("band_share", share("trip_count", group_columns))
        .withColumn(
            "cumulative_share",
            F.sum("band_share").over(
                Window.partitionBy(*group_columns).orderBy("band_pct")
            ),
        )
    )


def borough_averages(fact: DataFrame) -> DataFrame:
    """Compute the mean fare, tip rate, distance and duration per pickup borough, weighting trips equally."""
    return fact.groupBy("pickup_borough").agg(
        *measures("trip_count"),
        *means("fare_amount", "total_amount", "tip_pct_of_fare"),
        *means("trip_distance", "trip_duration_minutes", "revenue_per_mile"),
    )
