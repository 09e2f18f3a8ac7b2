"""Trip duration prediction and normal duration ranges per zone."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from farehouse.learning.estimators import build_trip_pipeline
from farehouse.operators.clipping import sigma_clip

_SHORTEST, _LONGEST = 1, 180
ORDINARY_DURATION = f"trip_duration_minutes BETWEEN {_SHORTEST} AND {_LONGEST}"

# A metered distance of zero, or the maximum allowed by cleaning, is uninformative and treated as missing.
_HAS_VALID_DISTANCE = "trip_distance > 0 AND trip_distance < 100"
_NUMERIC_FEATURES = {
    "log_miles": f"if({_HAS_VALID_DISTANCE}, ln(trip_distance + 0.1), 0D)",
    "log_miles_squared": f"if({_HAS_VALID_DISTANCE}, pow(ln(trip_distance + 0.1), 2), 0D)",
    "unmeasured": f"if({_HAS_VALID_DISTANCE}, 0D, 10D)",
}
_CATEGORICAL_FEATURES = {
    "traffic_hour": "hour(pickup_at) + if(weekday(date(pickup_at)) > 4, 24, 0)",
    "origin": "pickup_location_id",
    "destination": "dropoff_location_id",
}

# Regularization strength: the coefficient of a zone or hour with about this many trips is shrunk by half.
_PRIOR_TRIPS = 20
# Fallback prediction when there is no training data.
_BASELINE_MINUTES = 15


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit a trip duration model on features known at pickup: route, distance and time.

    Traffic has a multiplicative effect, so the model is a ridge regression on log duration.
    The normal equation solver needs only one pass over the trips.
    """
    train_df = trips.filter(ORDINARY_DURATION).selectExpr(
        "*", "ln(trip_duration_minutes) AS label"
    )
    if not (trip_count := train_df.count()):
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, ln({_BASELINE_MINUTES}) AS prediction FROM __THIS__"
                )
            ]
        )
    estimator = LinearRegression(
        solver="normal", standardization=False, regParam=_PRIOR_TRIPS / trip_count
    )
    return build_trip_pipeline(
        _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, 1024, estimator
    ).fit(train_df)


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to trips."""
    minutes_expr = f"least(greatest(exp(prediction), {_SHORTEST}), {_LONGEST}) AS predicted_minutes"
    return model.transform(trips).selectExpr(*trips.columns, minutes_expr)


def compute_normal_ranges(trips: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute duration statistics per pickup zone after sigma clipping until no outliers remain."""
    return sigma_clip(
        trips, "pickup_location_id", "trip_duration_minutes", sigmas
    ).selectExpr(
        "pickup_location_id",
        "count AS trip_count",
        "kept AS kept_trips",
        "passes AS rounds",
        "least AS min_minutes",
        "greatest AS max_minutes",
        "mean AS mean_minutes",
        "stddev AS stddev_minutes",
    )
