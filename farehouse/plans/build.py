"""Build the models from a warehouse's raw table and zone list."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import AIRPORTS
from farehouse.models import relations, staging
from farehouse.models.fact import (
    FACT_COLUMNS,
    ZONE_COLUMNS,
    fact_rows,
    latest_trips,
    with_zones,
)
from farehouse.models.zones import flag_airports, deduplicate_zones, staged_zones_query
from farehouse.operators.frames import union_all
from farehouse.plans.load import SINGLE_LOAD
from farehouse.plans.refresh import refresh_marts
from farehouse.storage.merge import merge, update
from farehouse.storage.table import Version
from farehouse.storage.warehouse import Relation, Warehouse, normalize_layer_name


def define_trips_view(
    warehouse: Warehouse, raw_table: str, strict: bool = False
) -> None:
    """Create the staging view over ``raw_table``. With ``strict``, invalid casts raise an error at read time."""
    query = staging.staging_query(warehouse.spark.table(raw_table), raw_table, strict)
    warehouse.create_view(relations.STAGED_TRIPS, query)


def define_zones_view(warehouse: Warehouse) -> None:
    warehouse.create_view(
        relations.STAGED_ZONES,
        staged_zones_query(warehouse.sql_name(relations.ZONE_LIST)),
    )


def define_views(warehouse: Warehouse, strict: bool = False) -> None:
    """Define the two staging views over the warehouse's own raw table and zone list."""
    define_trips_view(warehouse, warehouse.sql_name(relations.RAW_TRIPS), strict)
    define_zones_view(warehouse)


def build_zones(warehouse: Warehouse, airports: Sequence[str] = AIRPORTS) -> DataFrame:
    """Overwrite and return the zone dimension."""
    return warehouse.store(
        relations.ZONES, flag_airports(warehouse.read(relations.STAGED_ZONES), airports)
    )


def _read_deduplicated_zones(warehouse: Warehouse) -> DataFrame:
    return deduplicate_zones(warehouse.read(relations.ZONES))


def merge_fact(
    warehouse: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    relation: Relation = relations.FACT,
    **options,
) -> Version:
    """Upsert already deduplicated ``trips`` into the fact table, tracking changed dates for the marts.

    The table schema evolves to match ``columns``. For ``options``, see :func:`merge`.
    """
    to_fact_rows = partial(fact_rows, zones=zones, columns=columns)
    return merge(
        warehouse.table(relation),
        trips,
        relation.key,
        widen=to_fact_rows,
        track="pickup_date",
        **options,
    )


def _updated_progress(warehouse: Warehouse, raw_version: Version) -> dict[str, int]:
    return {
        **warehouse.table(relations.FACT).latest().progress,
        relations.RAW_TRIPS.name: raw_version.number,
    }


def current_trips(staged_trips: DataFrame, raw_version: Version) -> DataFrame:
    """Return the latest version of each staged trip. A full reload has no duplicates, so the shuffle is skipped."""
    return (
        staged_trips.drop("trip_id")
        if raw_version.notes.get(SINGLE_LOAD)
        else latest_trips(staged_trips)
    )


def build_fact(warehouse: Warehouse) -> Version:
    """Merge all staged trips into the fact table, retaining trips that are no longer in the raw table."""
    raw_version = warehouse.table(relations.RAW_TRIPS).latest()
    trips = current_trips(warehouse.read(relations.STAGED_TRIPS), raw_version)
    return merge_fact(
        warehouse,
        trips,
        _read_deduplicated_zones(warehouse),
        progress=_updated_progress(warehouse, raw_version),
    )


def rebuild_fact(warehouse: Warehouse) -> Version:
    """Overwrite the fact table with the staged trips. Unlike a merge, this drops trips no longer in the raw table."""
    raw_version = warehouse.table(relations.RAW_TRIPS).latest()
    fact_table = warehouse.table(relations.FACT)
    trips = fact_table.gather(
        current_trips(warehouse.read(relations.STAGED_TRIPS), raw_version),
        fact_table.partition_by,
    )
    return fact_table.replace(
        fact_rows(trips, _read_deduplicated_zones(warehouse)),
        gathered=True,
        progress=_updated_progress(warehouse, raw_version),
    )


def extend_fact(warehouse: Warehouse, strict: bool = False) -> Version:
    """Merge trips like :func:`build_fact`, but incrementally, reading only raw records written since the last build.

    Existing trips keep their zone names until :func:`restate_zones` updates them.
    """
    raw_table = warehouse.table(relations.RAW_TRIPS)
    latest_version = raw_table.latest()
    processed_version = raw_table.version(
        warehouse.table(relations.FACT)
        .latest()
        .progress.get(relations.RAW_TRIPS.name, 0)
    )
    trips = current_trips(
        staging.clean_trips(
            staging.parse_raw_records(
                raw_table.read(latest_version.added_since(processed_version)), strict
            )
        ),
        latest_version,
    )
    progress = _updated_progress(warehouse, latest_version)
    return merge_fact(
        warehouse,
        trips,
        _read_deduplicated_zones(warehouse),
        newer_by=["loaded_at"],
        progress=progress,
    )


def build_models(
    warehouse: Warehouse,
    airports: Sequence[str] = AIRPORTS,
    strict: bool = False,
    incremental: bool = False,
    full_refresh: bool = False,
) -> None:
    """Build all six models in dependency order, without loading any files.

    An ``incremental`` build reads only new raw records and aggregates only the affected dates.
    A ``full_refresh`` overwrites the fact table instead of merging into it.
    """
    if incremental and full_refresh:
        raise ValueError("a build is either incremental or a full refresh")
    define_views(warehouse, strict)
    build_zones(warehouse, airports)
    if incremental:
        extend_fact(warehouse, strict)
    elif full_refresh:
        rebuild_fact(warehouse)
    else:
        build_fact(warehouse)
    refresh_marts(warehouse, full=not incremental)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return each model's layer, materialization, and row and column counts, reading it by its catalog name."""

    def describe_model(model: Relation) -> DataFrame:
        df = warehouse.spark.table(warehouse.sql_name(model))
        return df.agg(
            F.lit(model.name).alias("model"),
            F.lit(normalize_layer_name(model.layer)).alias("layer"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(map(describe_model, relations.MODELS))


def restate_zones(warehouse: Warehouse) -> DataFrame:
    """Update the zone columns of all stored trips from the current dimension and refresh the marts.

    Returns the trips that changed: ``trip_id``, the new zone columns and ``was_airport_trip``.
    """
    fact_df = warehouse.read(relations.FACT)
    zones = _read_deduplicated_zones(warehouse)

    def apply_current_zones(trips: DataFrame) -> DataFrame:
        return with_zones(trips.drop(*ZONE_COLUMNS), zones).selectExpr(*trips.columns)

    def find_changed_trips(trips: DataFrame) -> DataFrame:
        zone_struct = F.struct(*ZONE_COLUMNS)
        return apply_current_zones(trips.withColumn("before", zone_struct)).filter(
            ~zone_struct.eqNullSafe(F.col("before"))
        )

    update(
        warehouse.table(relations.FACT),
        find_changed_trips,
        apply_current_zones,
        track="pickup_date",
    )
    refresh_marts(warehouse)
    return find_changed_trips(fact_df).selectExpr(
        "trip_id", *ZONE_COLUMNS, "before.is_airport_trip AS was_airport_trip"
    )
