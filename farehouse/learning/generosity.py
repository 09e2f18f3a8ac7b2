"""Predict whether the tip on a card trip is at least 20% of the fare. Cash tips are not recorded."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import CARD_PAYMENT
from farehouse.functions.numbers import to_cents, is_finite
from farehouse.learning.estimators import require_converged, build_trip_pipeline
from farehouse.storage.scratch import materialize

# Exclude the tip, and the total that includes it, to avoid target leakage.
_INPUT_COLUMNS = (
    "pickup_location_id",
    "vendor_id",
    "pickup_at",
    "fare_amount",
    "trip_distance",
)
_BINNED_COLUMNS = ("fare_amount", "trip_distance")
_NUMERIC_FEATURES = {
    "log_fare": "ln(least(fare_amount, 1000) + 1) - 3",
    "log_miles": "ln(trip_distance + 1) - 1.5",
    "tens_of_miles": "least(trip_distance, 40) / 10",
    "day_sine": "sin(hour(pickup_at) * pi() / 12)",
    "day_cosine": "cos(hour(pickup_at) * pi() / 12)",
}
_CATEGORICAL_FEATURES = {
    "origin": "pickup_location_id",
    "vendor": "vendor_id",
    "hour_of_day": "hour(pickup_at)",
}

# L2 regularization: the precision of the prior that shrinks each log-odds coefficient towards 0.
_PRIOR_PRECISION = 3


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a finite tip and a finite, positive fare, and add the ``is_generous`` label."""
    has_valid_amounts = (
        is_finite("tip_amount") & is_finite("fare_amount") & (F.col("fare_amount") > 0)
    )
    return trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & has_valid_amounts
    ).withColumn("is_generous", to_cents("tip_amount") * 5 >= to_cents("fare_amount"))


def _build_weighted_examples(
    labeled_df: DataFrame, band_width: float | None
) -> DataFrame:
    """Aggregate trips with the same label and similar features into examples weighted by trip count.

    The number of examples is bounded by the zones, hours and fare and distance bins, so the cost of
    each training iteration does not grow with trip volume.
    """
    bins = [
        F.floor(F.log1p(name) / band_width) if band_width else F.log1p(name)
        for name in _BINNED_COLUMNS
    ]
    return (
        labeled_df.groupBy(
            "pickup_location_id", "vendor_id", "is_generous", F.hour("pickup_at"), *bins
        )
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_at").alias("pickup_at"),
            *(F.avg(name).alias(name) for name in _BINNED_COLUMNS),
        )
        .selectExpr(*_INPUT_COLUMNS, "trips", "double(is_generous) AS label")
    )


def fit_tip_model(
    labeled_df: DataFrame, band_width: float | None = 0.5, max_iterations: int = 1000
) -> PipelineModel:
    """Fit a logistic regression for ``is_generous`` on fare, distance, time, pickup zone and vendor.

    Trips with the same zone, vendor, hour and label become one weighted example, at their mean fare and distance,
    if ln(1 + fare) and ln(1 + miles) fall into the same bins of width ``band_width``. With None, only equal values
    are merged and the fit is exact. Raises ``NotConverged`` if training reaches ``max_iterations``.
    With no training data, the model predicts a probability of 0.5.
    """
    train_df = materialize(_build_weighted_examples(labeled_df, band_width))
    (trip_count,) = train_df.agg(F.sum("trips")).first()
    if not trip_count:
        baseline = SQLTransformer(
            statement="SELECT *, 0.5D AS no, 0.5D AS yes FROM __THIS__"
        )
        return PipelineModel(
            [baseline, VectorAssembler(inputCols=["no", "yes"], outputCol="chances")]
        )
    estimator = LogisticRegression(
        weightCol="trips",
        probabilityCol="chances",
        standardization=False,
        regParam=_PRIOR_PRECISION / trip_count,
        maxIter=max_iterations,
        tol=1e-5,
    )
    model = build_trip_pipeline(
        _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, 16_384, estimator
    ).fit(train_df)
    require_converged(
        "the tip model", model.stages[-1].summary.totalIterations, max_iterations
    )
    return model


def predict_generosity(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip to trips with a positive fare."""
    return model.transform(trips).select(
        *trips.columns, vector_to_array("chances")[1].alias("probability")
    )
