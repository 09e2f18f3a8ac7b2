"""Access a folder's models as DataFrames, either read from a warehouse or computed from flat input tables."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import marts, relations, staging
from farehouse.models.fact import ZONE_COLUMNS, fact_rows, latest_trips, with_measures
from farehouse.models.zones import flag_airports, deduplicate_zones, stage_zones
from farehouse.sources.tables import read_table
from farehouse.storage.scratch import materialize
from farehouse.storage.warehouse import Warehouse


class Models:
    """Models computed from ``table`` and the zone lookup in a data folder.

    Nothing is persisted, so a report reads and shuffles only the columns that it uses.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str = "trip_records"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table

    @cached_property
    def raw(self) -> DataFrame:
        """All raw rows, as loaded."""
        return read_table(self.spark, self.folder, self.table)

    @cached_property
    def typed_rows(self) -> DataFrame:
        """All loaded rows with staging column names and types, before validation."""
        return staging.cast_flat_rows(self.raw)

    @cached_property
    def staged_trips(self) -> DataFrame:
        """The valid rows, including duplicates and older versions."""
        return staging.clean_trips(self.typed_rows)

    @cached_property
    def staged_zones(self) -> DataFrame:
        return stage_zones(read_table(self.spark, self.folder, "zone_lookup"))

    @cached_property
    def zones(self) -> DataFrame:
        return flag_airports(self.staged_zones)

    @cached_property
    def latest_trips(self) -> DataFrame:
        """The latest staged row for each trip, ready to merge."""
        return latest_trips(self.staged_trips)

    @cached_property
    def trips(self) -> DataFrame:
        """The fact table without its zone columns."""
        return with_measures(self.latest_trips)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_rows(self.latest_trips, self.zones)

    @property
    def daily_mart(self) -> DataFrame:
        return marts.daily_revenue(self.fact)

    @property
    def hourly_mart(self) -> DataFrame:
        return marts.hourly_demand(self.fact)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the six models, keyed by the names that the data tests use."""
        dfs = (
            self.staged_trips,
            self.staged_zones,
            self.zones,
            self.fact,
            self.daily_mart,
            self.hourly_mart,
        )
        return {model.name: df for model, df in zip(relations.MODELS, dfs, strict=True)}

    def sharing_fact(self, *columns: str) -> "Models":
        """Return a copy with the fact table materialized once, pruned to ``columns`` and the marts' inputs."""
        required_columns = {
            *columns,
            *marts.DAILY_MART.inputs,
            *marts.HOURLY_MART.inputs,
        }
        models = copy(self)
        models.fact = materialize(
            self.fact.selectExpr(
                *(name for name in self.fact.columns if name in required_columns)
            )
        )
        return models


class StoredModels(Models):
    """Models read from the warehouse in ``folder``, so that a report on a mart does not scan trips."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._read = Warehouse(spark, folder).read

    @cached_property
    def raw(self) -> DataFrame:
        return self._read(relations.RAW_TRIPS)

    @cached_property
    def typed_rows(self) -> DataFrame:
        return staging.parse_raw_records(self.raw)

    @cached_property
    def staged_zones(self) -> DataFrame:
        return stage_zones(self._read(relations.ZONE_LIST))

    @cached_property
    def zones(self) -> DataFrame:
        return deduplicate_zones(self._read(relations.ZONES))

    @cached_property
    def trips(self) -> DataFrame:
        return self.fact.drop(*ZONE_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        return self._read(relations.FACT)

    @property
    def daily_mart(self) -> DataFrame:
        return self._read(relations.DAILY_REVENUE)

    @property
    def hourly_mart(self) -> DataFrame:
        return self._read(relations.HOURLY_DEMAND)

    def by_name(self) -> dict[str, DataFrame]:
        return {**super().by_name(), relations.ZONES.name: self._read(relations.ZONES)}

    def sharing_fact(self, *columns: str) -> "Models":
        return self


def load_models(spark: SparkSession, folder: str) -> Models:
    """Return the stored models if ``folder`` is a warehouse, otherwise models computed from its input tables."""
    return (
        StoredModels(spark, folder)
        if Warehouse(spark, folder).exists()
        else Models(spark, folder)
    )
