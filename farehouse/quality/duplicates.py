"""Audits of revenue overstated in the fact table by duplicate and reversed trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.numbers import to_cents, floor_div
from farehouse.models.staging import IS_REJECTED, TRIP_ID
from farehouse.operators.components import cluster_by_proximity
from farehouse.operators.frames import join_null_safe
from farehouse.operators.running import running_total
from farehouse.operators.versions import latest_version
from farehouse.sources.fields import TRIP_KEY
from farehouse.storage.scratch import materialize

# There is no ride ID, so these columns form a ride's natural key, compared with null-safe equality.
_RIDE_KEY_WITHOUT_TIMES = (
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "total_amount",
)
_RIDE_KEY = ("pickup_at", "dropoff_at", *_RIDE_KEY_WITHOUT_TIMES)
_CHARGE_KEY = (
    "pickup_at",
    "dropoff_at",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "amount",
)

_ROWS_PER_BAND = 65_536


def _find_duplicate_candidates(trips: DataFrame) -> DataFrame:
    """Prefilter to trips whose ride key hash is not unique. Counting only hashes keeps the shuffle small."""
    rides = materialize(trips.select(*_RIDE_KEY, *TRIP_KEY)).withColumn(
        "ride_hash", F.xxhash64(*_RIDE_KEY)
    )
    duplicate_hashes = materialize(
        rides.groupBy("ride_hash").count().filter("count > 1").select("ride_hash")
    )
    return materialize(
        rides.join(duplicate_hashes, "ride_hash", "left_semi").drop("ride_hash")
    )


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return each duplicate trip with its original, the matching trip with the lowest file name and row number.

    Originals are aggregated and joined back, so a heavily duplicated ride is never collected in a single task.
    """
    candidates = _find_duplicate_candidates(trips)
    originals = (
        candidates.groupBy(*_RIDE_KEY)
        .agg(
            F.min(F.struct(*TRIP_KEY)).alias("original"),
            F.count("*").alias("ride_trips"),
        )
        .filter("ride_trips > 1")
        .select("*", "original.*")
        .selectExpr(
            *_RIDE_KEY, "original", "ride_trips", f"{TRIP_ID} AS original_trip_id"
        )
    )
    same_file = "source_file = original.source_file AS same_file"
    return (
        join_null_safe(candidates, originals, _RIDE_KEY)
        .filter(F.struct(*TRIP_KEY) != F.col("original"))
        .selectExpr(
            f"{TRIP_ID} AS trip_id",
            "original_trip_id",
            same_file,
            "ride_trips",
            "total_amount",
        )
    )


def find_near_duplicates(trips: DataFrame, max_drift_seconds: float = 60) -> DataFrame:
    """Cluster trips whose ride keys match apart from their timestamps.

    Trips are linked transitively when both their pickup and dropoff times are within ``max_drift_seconds``.
    """
    times = clock.to_micros("pickup_at").alias("x"), clock.to_micros(
        "dropoff_at"
    ).alias("y")
    points = materialize(
        trips.select(*TRIP_KEY, *_RIDE_KEY_WITHOUT_TIMES, *times)
    ).withColumn("id", F.expr(TRIP_ID))
    clusters = cluster_by_proximity(
        points,
        _RIDE_KEY_WITHOUT_TIMES,
        round(max_drift_seconds * clock.MICROS_PER_SECOND),
    )
    return clusters.withColumnRenamed("id", "trip_id")


def _charges_and_reversals(typed_rows: DataFrame) -> DataFrame:
    """Return fact trips and reversals with their absolute ``amount``.

    A reversal is the latest row of a trip key with no valid version, if its total is negative.
    """
    latest = latest_version(
        typed_rows.withColumn("is_trip", ~F.expr(IS_REJECTED)),
        TRIP_KEY,
        ["is_trip", "loaded_at"],
    )
    return latest.filter("is_trip OR total_amount < 0").withColumn(
        "amount", F.abs("total_amount")
    )


def match_reversals(typed_rows: DataFrame) -> DataFrame:
    """Match reversals (negative rows dropped by cleaning) one-to-one with the trips they reverse.

    ``typed_rows`` must be uncleaned. Within a charge key, trips and reversals are paired in file and row number order.
    """
    entries = materialize(
        _charges_and_reversals(typed_rows).select(*_CHARGE_KEY, "is_trip", *TRIP_KEY)
    )
    reversed_charges = entries.filter("NOT is_trip").select(*_CHARGE_KEY).distinct()
    numbered = materialize(
        running_total(
            materialize(join_null_safe(entries, reversed_charges, _CHARGE_KEY)),
            keys=[*_CHARGE_KEY, "is_trip"],
            order=TRIP_KEY,
            weight=F.lit(1),
            band=F.struct(
                "source_file",
                floor_div("source_row_number", _ROWS_PER_BAND).alias("rows"),
            ),
        )
    )
    reversals = numbered.filter("NOT is_trip").selectExpr(
        *_CHARGE_KEY,
        "running_total",
        "source_file AS reversal_source_file",
        "source_row_number AS reversal_row_number",
    )
    return join_null_safe(
        numbered.filter("is_trip"), reversals, [*_CHARGE_KEY, "running_total"]
    ).selectExpr(
        f"{TRIP_ID} AS trip_id",
        "date(pickup_at) AS pickup_date",
        "amount AS total_amount",
        "reversal_source_file",
        "reversal_row_number",
    )


def net_revenue(typed_rows: DataFrame) -> DataFrame:
    """Compute ``gross``, ``reversed``, ``repeated`` and ``net`` trip counts and revenue in cents per pickup date.

    ``typed_rows`` must be uncleaned. Reversals cancel duplicates of a charge before the original, so a ride that
    was sent twice and reversed once still counts once.
    """
    charges = (
        _charges_and_reversals(typed_rows)
        .groupBy(*_CHARGE_KEY, "trip_distance")
        .agg(
            F.expr("count_if(is_trip) AS trips"),
            F.expr("count_if(NOT is_trip) AS reversals"),
        )
        .groupBy(*_CHARGE_KEY)
        .agg(
            F.expr("sum(trips) AS gross"),
            F.expr("least(sum(trips), sum(reversals)) AS reversed"),
            F.expr("count_if(trips > 0) AS rides"),
        )
        .filter("gross > 0")
        .withColumn("net", F.expr("least(rides, gross - reversed)"))
        .withColumns(
            {"repeated": F.expr("gross - reversed - net"), "cents": to_cents("amount")}
        )
    )
    agg_exprs = (
        F.expr(f"sum({category} * {multiplier}) AS {category}_{unit}")
        for category in ("gross", "reversed", "repeated", "net")
        for unit, multiplier in (("trips", "1"), ("cents", "cents"))
    )
    return charges.groupBy(F.expr("date(pickup_at) AS pickup_date")).agg(*agg_exprs)
