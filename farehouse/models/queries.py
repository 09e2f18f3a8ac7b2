"""Build individual models from a data folder's tables into a scratch warehouse and read them back."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import relations, staging
from farehouse.models.access import Models
from farehouse.models.fact import latest_trips
from farehouse.plans.build import merge_fact
from farehouse.plans.trials import warehouse_with_fact
from farehouse.sources.tables import read_table
from farehouse.storage.warehouse import Warehouse


def staging_trips(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid raw records, typed and keyed, including duplicates and older versions.

    Also registers them as the temp view ``stg_yellow_taxi_trips``. A value that cannot be
    cast becomes null, or fails the query if ``strict`` is set.
    """
    staged_trips = staging.clean_trips(
        staging.parse_raw_records(read_table(spark, data_dir, "raw_trips"), strict)
    )
    staged_trips.createOrReplaceTempView(relations.STAGED_TRIPS.name)
    return staged_trips


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension with its airport flag. Registers the staged zones as the temp view ``stg_taxi_zones``."""
    models = Models(spark, data_dir)
    models.staged_zones.createOrReplaceTempView(relations.STAGED_ZONES.name)
    return Warehouse.in_scratch(spark).store(relations.ZONES, models.zones)


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from flat input rows, keeping the latest valid version of each trip."""
    return warehouse_with_fact(spark, data_dir).read(relations.FACT)


def trip_fact_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from semi-structured records with schema drift."""
    warehouse = Warehouse.in_scratch(spark)
    merge_fact(
        warehouse,
        latest_trips(staging_trips(spark, data_dir)),
        Models(spark, data_dir).zones,
    )
    return warehouse.read(relations.FACT)


def daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for revenue reports: revenue, tips and trip efficiency by pickup date, borough and zone name."""
    return Warehouse.in_scratch(spark).store(
        relations.DAILY_REVENUE, Models(spark, data_dir).daily_mart
    )


def hourly_zone_demand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for demand reports: trip counts and averages by pickup hour and zone id."""
    return Warehouse.in_scratch(spark).store(
        relations.HOURLY_DEMAND, Models(spark, data_dir).hourly_mart
    )
