"""Fit the models on the trips in ``folder`` (a warehouse or a data folder) and score held-out trips.

Fitted models are saved to scratch storage, or permanently to ``model_path``, which must not already exist.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.city import LOADED_MONTHS, TRAINING_END, Period
from farehouse.learning import demand, durations, generosity, tariffs
from farehouse.models.access import load_models
from farehouse.models.staging import TRIP_ID
from farehouse.sources.fields import TRIP_KEY
from farehouse.storage.scratch import materialize, create_scratch_folder

_KNOWN_AT_PICKUP = (
    *TRIP_KEY,
    "pickup_at",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
)


def _train_test_split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(trips)
    is_train = F.expr(f"pickup_at < TIMESTAMP_NTZ '{TRAINING_END}'")
    return materialized.filter(is_train), materialized.filter(~is_train).withColumn(
        "trip_id", F.expr(TRIP_ID)
    )


def _save_and_reload(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    path = path or f"{create_scratch_folder(spark)}/model"
    model.save(path)
    return PipelineModel.load(path)


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effective base fare, price per mile and price per minute for each pickup borough."""
    return tariffs.fit_tariffs(load_models(spark, folder).fact)


def duration_outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pickup zone's normal duration range, for use as outlier thresholds on new trips."""
    return durations.compute_normal_ranges(load_models(spark, folder).trips)


def trip_duration_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the trip duration model, then score the held-out trips with the reloaded model."""
    trips = load_models(spark, folder).trips.filter(durations.ORDINARY_DURATION)
    train_df, test_df = _train_test_split(
        trips.select(*_KNOWN_AT_PICKUP, "trip_duration_minutes")
    )
    scored = durations.predict_durations(
        _save_and_reload(spark, durations.fit_duration_model(train_df), model_path),
        test_df,
    )
    return scored.selectExpr(
        "trip_id", "trip_duration_minutes AS actual_minutes", "predicted_minutes"
    )


def generous_tip_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a classifier for card tips of at least 20% of the fare, then score the held-out trips."""
    trips = generosity.label_card_trips(load_models(spark, folder).trips)
    train_df, test_df = _train_test_split(
        trips.select(*_KNOWN_AT_PICKUP, "vendor_id", "fare_amount", "is_generous")
    )
    scored = generosity.predict_generosity(
        _save_and_reload(spark, generosity.fit_tip_model(train_df), model_path), test_df
    )
    return scored.select("trip_id", "is_generous", "probability")


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last loaded month from the prior months, alongside the actuals."""
    models = load_models(spark, folder)
    hourly = materialize(
        models.hourly_mart.select("pickup_hour", "pickup_location_id", "trip_count")
    )
    history = Period(LOADED_MONTHS.start, TRAINING_END)
    horizon = Period(TRAINING_END, LOADED_MONTHS.end)
    return demand.forecast(hourly, models.zones, history, horizon)


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster pickup zones by daily demand profile to distinguish commuter, office and nightlife areas."""
    models = load_models(spark, folder)
    return demand.cluster_zones(models.hourly_mart, models.zones)
