"""Row-level checks for trips rejected by cleaning and for anomalous trips that pass it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.numbers import to_cents
from farehouse.models.marts import measures
from farehouse.models.staging import REJECTION_RULES, IS_REJECTED, IS_VALID
from farehouse.operators.row_sets import flag_matching_rows
from farehouse.sources.fields import FILE_MONTH_PATTERN

# Charge columns that should sum to a trip's total_amount.
CHARGES = (
    "fare_amount",
    "extra_amount",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


@dataclass(frozen=True)
class TripLimits:
    """Anomaly thresholds. Fare and distance minimums are exclusive; duration and speed bounds are inclusive."""

    min_fare: float = 0
    min_distance: float = 0
    min_seconds: float = 60
    max_seconds: float = 10_800
    max_mph: float = 80


def rejection_reasons() -> Column:
    """Return a column with the comma-separated names of the cleaning rules a row violates."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"if({condition}, '{rule}', NULL)")
            for rule, condition in REJECTION_RULES.items()
        ),
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with all their columns, ``copies``, ``reasons`` and ``has_valid_version``."""
    rejected = (
        df.filter(IS_REJECTED).groupBy(df.columns).agg(F.count("*").alias("copies"))
    )
    return flag_matching_rows(
        rejected.withColumn("reasons", rejection_reasons()),
        df,
        {"has_valid_version": IS_VALID},
    )


def _build_check_columns(limits: TripLimits) -> dict[str, Column]:
    """Build one column per check, holding the failing value or null if the trip passes."""
    fare, tip, distance = map(F.col, ("fare_amount", "tip_amount", "trip_distance"))
    seconds = clock.elapsed_micros("pickup_at", "dropoff_at") / clock.MICROS_PER_SECOND
    speed = distance * 3600 / seconds
    return {
        "fare_not_positive": F.when(fare <= limits.min_fare, fare),
        "tip_above_fare": F.when((tip > fare) & ~F.isnan(tip), tip),
        "zero_distance": F.when(distance <= limits.min_distance, distance),
        "too_short": F.when(seconds < limits.min_seconds, seconds),
        "too_long": F.when(seconds > limits.max_seconds, seconds),
        # Allow for floating-point error so that a speed exactly at the limit passes.
        "too_fast": F.when(
            (seconds >= limits.min_seconds) & (speed > limits.max_mph * (1 + 1e-14)),
            speed,
        ),
    }


def _total_mismatch_cents() -> Column:
    return to_cents("total_amount") - sum(
        F.coalesce(to_cents(charge), F.lit(0)) for charge in CHARGES
    )


def abnormal_trips(trips: DataFrame, limits: TripLimits = TripLimits()) -> DataFrame:
    """Return one row per trip and failed check, with the ``observed`` value. Null and NaN inputs pass."""
    checks = _build_check_columns(limits)
    return (
        trips.withColumns(checks)
        .filter(F.coalesce(*checks).isNotNull())
        .unpivot(["trip_id", "source_file"], list(checks), "check_name", "observed")
        .filter("observed IS NOT NULL")
        .select("trip_id", "check_name", "source_file", "observed")
    )


def total_mismatches(trips: DataFrame) -> DataFrame:
    """Summarize mismatches in cents between trip totals and the sum of their charges, per vendor and payment type."""
    return (
        trips.withColumn("gap", _total_mismatch_cents())
        .groupBy("vendor_id", "payment_type")
        .agg(
            *measures("trip_count"),
            F.expr("count_if(gap > 0) AS over_trips"),
            F.expr("count_if(gap < 0) AS under_trips"),
            F.expr("sum(gap) AS net_gap_cents"),
            F.expr("max(abs(gap)) AS max_gap_cents"),
        )
    )


def summarize_vendor_errors(
    fact: DataFrame, limits: TripLimits = TripLimits()
) -> DataFrame:
    """Count trips by error type per vendor and pickup month. ``sound_share`` is the share of error-free trips."""
    error_flags = {
        "abnormal_trips": F.coalesce(
            *_build_check_columns(limits).values()
        ).isNotNull(),
        "mismatched_trips": _total_mismatch_cents() != 0,
        "unplaced_trips": F.expr("pickup_zone IS NULL OR dropoff_zone IS NULL"),
        "riderless_trips": F.expr("(passenger_count > 0) IS NOT TRUE"),
    }
    return (
        fact.withColumns(error_flags)
        .groupBy("vendor_id", F.trunc("pickup_date", "month").alias("pickup_month"))
        .agg(
            *measures("trip_count"),
            *(F.count_if(name).alias(name) for name in error_flags),
            (F.count_if(~F.greatest(*error_flags)) / F.count("*")).alias("sound_share"),
        )
    )


def summarize_out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Summarize trips picked up outside the month in their file name, per file and pickup month."""
    return (
        trips.groupBy("source_file", F.trunc("pickup_date", "month").alias("month"))
        .agg(*measures("trip_count", "gross_revenue"))
        .withColumn(
            "file_month", F.regexp_substr("source_file", F.lit(FILE_MONTH_PATTERN))
        )
        .selectExpr(
            "source_file",
            "left(string(month), 7) AS pickup_month",
            "file_month",
            "(int(left(file_month, 4)) - year(month)) * 12 + int(right(file_month, 2)) - month(month) AS months_late",
            "trip_count",
            "gross_revenue",
            "trip_count / sum(trip_count) OVER (PARTITION BY source_file) AS file_share",
        )
        .filter("pickup_month IS DISTINCT FROM file_month")
    )
