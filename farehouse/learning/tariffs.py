"""Estimate effective tariffs from the fares that riders paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import METERED_RATE
from farehouse.functions.numbers import is_finite
from farehouse.learning.durations import ORDINARY_DURATION


def fit_tariffs(fact: DataFrame, min_trips: int = 100) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` to each pickup borough's metered trips by least squares.

    With two predictors there is a closed-form solution from means and covariances, so all boroughs are
    fitted in one aggregation. The coefficients are null if distance or duration is constant, or they are collinear.
    """
    metered = (
        fact.filter((F.col("rate_code_id") == METERED_RATE) & is_finite("fare_amount"))
        .filter(f"fare_amount > 0 AND trip_distance > 0 AND {ORDINARY_DURATION}")
        .withColumnsRenamed(
            {
                "trip_distance": "miles",
                "trip_duration_minutes": "minutes",
                "fare_amount": "fare",
            }
        )
    )
    moments = metered.groupBy("pickup_borough").agg(
        F.count("*").alias("trip_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in ("miles", "minutes", "fare")),
        *(
            F.var_pop(name).alias(f"var_{name}")
            for name in ("miles", "minutes", "fare")
        ),
        F.covar_pop("miles", "minutes").alias("miles_minutes"),
        F.covar_pop("miles", "fare").alias("miles_fare"),
        F.covar_pop("minutes", "fare").alias("minutes_fare"),
    )
    determinant = F.expr("var_miles * var_minutes - miles_minutes * miles_minutes")
    # With constant or collinear predictors, the determinant is zero up to floating-point error.
    is_full_rank = (F.col("var_miles") > 1e-20) & (
        determinant > F.expr("1e-10 * var_miles * var_minutes")
    )
    return (
        moments.filter(F.col("trip_count") >= min_trips)
        .withColumn("determinant", F.when(is_full_rank, determinant))
        .withColumn(
            "per_mile",
            F.expr(
                "(miles_fare * var_minutes - minutes_fare * miles_minutes) / determinant"
            ),
        )
        .withColumn(
            "per_minute",
            F.expr(
                "(minutes_fare * var_miles - miles_fare * miles_minutes) / determinant"
            ),
        )
        .selectExpr(
            "pickup_borough",
            "trip_count",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(var_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
        )
    )
