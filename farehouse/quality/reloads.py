"""Audits of how past reloads changed trips, and previews of the next batch's merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import to_cents
from farehouse.models.staging import IS_VALID, TRIP_ID
from farehouse.operators.row_sets import flag_matching_rows
from farehouse.sources.fields import LINEAGE_COLUMNS, TRIP_FIELDS, TRIP_KEY
from farehouse.storage.scratch import materialize


def version_history(typed_rows: DataFrame) -> DataFrame:
    """Return one row per load for each trip loaded more than once, flagging the version kept in the fact table.

    Duplicates within a load are aggregated first, so each window partition holds one row per load.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("loaded_at")
    unbounded_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_valid_load = F.max(F.expr("if(is_valid, loaded_at, NULL)")).over(
        unbounded_window
    )
    return (
        typed_rows.groupBy(*LINEAGE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.expr(f"bool_or(({IS_VALID}) IS TRUE) AS is_valid"),
        )
        .withColumns(
            {
                "trip_rows": F.sum("copies").over(unbounded_window),
                "version": F.row_number().over(trip_window),
                "superseded_at": F.lead("loaded_at").over(trip_window),
                "in_fact": F.col("loaded_at").eqNullSafe(last_valid_load),
            }
        )
        .filter("trip_rows > 1")
        .withColumn("trip_id", F.expr(TRIP_ID))
        .select(
            "trip_id",
            "loaded_at",
            *TRIP_KEY,
            "version",
            "copies",
            "superseded_at",
            "is_valid",
            "in_fact",
        )
    )


def restatements(staged_trips: DataFrame) -> DataFrame:
    """Count the trips added and withdrawn per pickup date and load, with running trip and revenue totals.

    A trip version is effective from its own load until the next valid version is loaded.
    """
    next_load = F.lead("loaded_at").over(
        Window.partitionBy(*TRIP_KEY).orderBy("loaded_at")
    )
    changes = (
        staged_trips.select(
            *LINEAGE_COLUMNS,
            F.expr("date(pickup_at) AS pickup_date"),
            to_cents("total_amount").alias("cents"),
        )
        .distinct()
        .withColumn("superseded_at", next_load)
        .selectExpr(
            "pickup_date",
            "cents",
            "stack(2, loaded_at, 1, superseded_at, -1) AS (loaded_at, sign)",
        )
        .filter("sign = 1 OR loaded_at IS NOT NULL")
        .groupBy("pickup_date", "loaded_at")
        .agg(
            F.expr("count_if(sign = 1) AS added_trips"),
            F.expr("count_if(sign = -1) AS withdrawn_trips"),
            F.expr("sum(sign * cents) AS change_cents"),
        )
    )
    cumulative_window = Window.partitionBy("pickup_date").orderBy("loaded_at")
    return changes.select(
        "*",
        F.sum(F.col("added_trips") - F.col("withdrawn_trips"))
        .over(cumulative_window)
        .alias("trip_count"),
        F.sum("change_cents").over(cumulative_window).alias("revenue_cents"),
    )


def filter_to_reissued_files(
    history: DataFrame, batch: DataFrame, max_in_list_size: int = 1000
) -> DataFrame:
    """Filter ``history`` to the files reissued in ``batch``, the only rows the batch can affect.

    Up to ``max_in_list_size`` file names are pushed down as an IN predicate, so the scan skips the row
    groups of other files. Longer lists fall back to a semi join.
    """
    batch_files = batch.select("source_file").distinct()
    file_names = [name for (name,) in batch_files.take(max_in_list_size + 1)]
    if len(file_names) <= max_in_list_size:
        return history.filter(F.col("source_file").isin(file_names))
    return history.join(materialize(batch_files), "source_file", "left_semi")


def preview_merge(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the trips a merge would insert or update, with their ``changed_fields``, excluding no-op updates."""
    field_names = sorted(field.name for field in TRIP_FIELDS)
    old_values = old_trips.selectExpr(
        *TRIP_KEY, f"struct({', '.join(field_names)}) AS old"
    )
    changed_fields_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in field_names
    )
    return (
        new_trips.join(old_values, list(TRIP_KEY), "left")
        .selectExpr(
            f"{TRIP_ID} AS trip_id",
            "source_file",
            "if(old IS NULL, 'insert', 'update') AS action",
            f"if(old IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS changed_fields",
            "old.total_amount AS old_total_amount",
            "total_amount AS new_total_amount",
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )


def stale_trips(reissued_trips: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Find trips a merge would retain although they are missing or invalid in the reissued file.

    ``reason`` is 'vanished' for missing trips and 'now_invalid' for invalid ones.
    """
    return (
        flag_matching_rows(
            reissued_trips, batch_rows, {"still_there": "true", "still_valid": IS_VALID}
        )
        .filter("NOT still_valid")
        .selectExpr(
            f"{TRIP_ID} AS trip_id",
            *TRIP_KEY,
            "pickup_date",
            "total_amount",
            "if(still_there, 'now_invalid', 'vanished') AS reason",
        )
    )
