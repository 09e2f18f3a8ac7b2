"""Validate delivered files before ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import BOROUGHS
from farehouse.functions.numbers import exceeds_percent
from farehouse.models.staging import IS_VALID, parse_raw_records
from farehouse.sources.fields import FILE_KEYS
from farehouse.sources.trip_files import read_records
from farehouse.sources.zone_files import parse_snapshots

DELIVERY_KEY = ["file_name", "delivered_at"]

_VALIDATION_FIELDS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)


def check_trip_files(
    inspected_files: DataFrame, max_invalid_percent: float = 5
) -> DataFrame:
    """Validate each inspected delivery's columns and the percentage of rows that cleaning would drop.

    A delivery passes if it is readable, is not empty, has all expected columns and is within ``max_invalid_percent``.
    """
    records = read_records(
        inspected_files.withColumn("loaded_at", F.col("delivered_at")),
        _VALIDATION_FIELDS,
    )
    valid_counts = (
        parse_raw_records(records)
        .groupBy("source_file", "loaded_at")
        .agg(F.count_if(F.expr(IS_VALID)))
    )
    expected_columns = F.lit(sorted(FILE_KEYS))
    report = inspected_files.join(
        valid_counts.toDF(*DELIVERY_KEY, "valid_rows"), DELIVERY_KEY, "left"
    ).select(
        *DELIVERY_KEY,
        F.isnull("error").alias("readable"),
        "row_count",
        F.array_join(F.array_except(expected_columns, "columns"), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.array_except("columns", expected_columns), ",").alias(
            "unexpected_columns"
        ),
        F.expr("row_count - ifnull(valid_rows, 0) AS invalid_rows"),
    )
    is_complete = F.expr("readable AND row_count > 0 AND missing_columns = ''")
    return report.withColumn(
        "passed",
        is_complete
        & ~exceeds_percent("invalid_rows", "row_count", max_invalid_percent),
    )


def read_validated_records(inspected_files: DataFrame, report: DataFrame) -> DataFrame:
    """Read raw records from the deliveries that passed validation, using the delivery time as ``loaded_at``."""
    valid_files = inspected_files.join(
        report.filter("passed"), DELIVERY_KEY, "left_semi"
    )
    return read_records(valid_files.withColumn("loaded_at", F.col("delivered_at")))


def check_zone_snapshots(
    snapshots: DataFrame, boroughs: Sequence[str] = BOROUGHS
) -> DataFrame:
    """Count the data test failures that each zone lookup snapshot would cause in the zone models."""
    invalid_borough = F.when(~F.col("borough").isin(list(boroughs)), F.col("borough"))
    location_stats = (
        parse_snapshots(snapshots)
        .groupBy("fetched_at", "locationid")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("borough")).alias("null_boroughs"),
            F.count_if(F.isnull("zone")).alias("null_zones"),
            F.collect_set(invalid_borough).alias("unlisted"),
        )
    )
    failure_exprs = {
        "null_ids": "sum(lines) FILTER (WHERE locationid IS NULL)",
        "null_boroughs": "sum(null_boroughs)",
        "null_zones": "sum(null_zones)",
        "repeated_ids": "count_if(lines > 1 AND locationid IS NOT NULL)",
        "unlisted_boroughs": "size(array_distinct(flatten(collect_set(unlisted))))",
    }
    counts = (
        F.expr(f"ifnull({expr}, 0L) AS {name}")
        for name, expr in {"zone_rows": "sum(lines)", **failure_exprs}.items()
    )
    return (
        snapshots.select("fetched_at")
        .join(location_stats, "fetched_at", "left")
        .groupBy("fetched_at")
        .agg(*counts)
        .withColumn("passed", F.greatest(*failure_exprs) == 0)
    )
