"""Evaluate the ML models on held-out trips."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farehouse.city import TRAINING_END, Period
from farehouse.learning import demand, generosity, tariffs
from farehouse.learning import queries as learning
from farehouse.learning.estimators import NotConverged
from farehouse.models.access import Models
from farehouse.models.fact import fact_rows
from farehouse.models.marts import hourly_demand
from tests.builders import NOON, make_zone_dimension, make_trip, make_trips_df
from tests.compare import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_reference_sql("trip_fact", data_dir).to_pandas()


@pytest.fixture(scope="module")
def zone_ids(data_dir):
    return run_reference_sql("zone_dimension", data_dir)["location_id"].to_pylist()


def test_duration_model_outperforms_median_baseline(spark, data_dir, fact):
    predictions = learning.trip_duration_model(spark, data_dir).toPandas()
    valid_trips = fact[fact.trip_duration_minutes.between(1, 180)]
    train_mask = valid_trips.pickup_date < TRAINING_END
    assert sorted(predictions.trip_id) == sorted(valid_trips.trip_id[~train_mask])
    assert predictions.predicted_minutes.between(1, 180).all()
    baseline_mae = (
        (
            predictions.actual_minutes
            - valid_trips.trip_duration_minutes[train_mask].median()
        )
        .abs()
        .mean()
    )
    assert (
        predictions.actual_minutes - predictions.predicted_minutes
    ).abs().mean() < 0.5 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir, fact):
    predictions = learning.generous_tip_model(spark, data_dir).toPandas()
    is_eligible = (
        (fact.payment_type == 1)
        & np.isfinite(fact.tip_amount + fact.fare_amount)
        & (fact.fare_amount > 0)
    )
    holdout = fact[is_eligible & (fact.pickup_date >= TRAINING_END)]
    labels = (
        5 * (100 * holdout.tip_amount).round() >= (100 * holdout.fare_amount).round()
    )
    assert dict(zip(predictions.trip_id, predictions.is_generous)) == dict(
        zip(holdout.trip_id, labels)
    )
    num_positive = predictions.is_generous.sum()
    num_negative = (~predictions.is_generous).sum()
    roc_auc = (
        predictions.probability.rank()[predictions.is_generous].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert roc_auc > 0.72
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(
        predictions.is_generous.mean(), abs=0.03
    )


def test_tip_model_handles_missing_tip_and_total_and_unseen_zones(spark):
    rows = [
        make_trip(row, pulocationid=row % 2, tip_amount=3.0 * (row % 2))
        for row in range(60)
    ]
    model = generosity.fit_tip_model(
        generosity.label_card_trips(make_trips_df(spark, rows))
    )
    unlabeled_df = make_trips_df(
        spark,
        [make_trip(row, pulocationid=zone) for row, zone in enumerate([0, None, 1])],
    )
    scored_df = generosity.predict_generosity(
        model, unlabeled_df.drop("tip_amount", "total_amount")
    )
    low_prob, unseen_prob, high_prob = (
        row.probability for row in scored_df.orderBy("source_row_number").collect()
    )
    assert low_prob < 0.3 < unseen_prob < 0.7 < high_prob


def test_forecast_outperforms_zone_mean_baseline(spark, data_dir, fact, zone_ids):
    forecast = learning.hourly_demand_forecast(spark, data_dir).toArrow().to_pandas()
    index = pd.MultiIndex.from_frame(forecast[["pickup_location_id", "pickup_hour"]])
    assert index.is_unique and len(index) == 744 * len(zone_ids)
    assert (
        fact.groupby(index.names).size().reindex(index, fill_value=0).to_numpy()
        == forecast.actual_trips
    ).all()
    history = fact[
        (fact.pickup_date >= date(2024, 1, 1)) & (fact.pickup_date < TRAINING_END)
    ]
    baseline = forecast.pickup_location_id.map(
        history.pickup_location_id.value_counts() / 1440
    ).fillna(0)
    assert (forecast.forecast_trips >= 0).all()
    sse, baseline_sse = (
        ((forecast.actual_trips - pred) ** 2).sum()
        for pred in (forecast.forecast_trips, baseline)
    )
    assert sse < 0.95 * baseline_sse


def test_forecast_does_not_leak_future_data(spark, samples):
    models = Models(spark, str(samples / "sf0.001"))
    history = Period(date(2024, 1, 3), date(2024, 2, 1))
    horizon = Period(date(2024, 2, 1), date(2024, 2, 3))
    with_future, without_future = (
        demand.forecast(hourly_df, models.zones, history, horizon)
        .drop("actual_trips")
        .toArrow()
        for hourly_df in (
            models.hourly_mart,
            models.hourly_mart.where(F.col("pickup_date") < horizon.start),
        )
    )
    assert_same_rows(with_future, without_future)


def test_forecast_is_robust_to_single_outlier(spark):
    hourly_df = spark.range(28 * 24).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '1' HOUR * id AS pickup_hour",
        "1L AS pickup_location_id",
        "if(id = 30, 1000000, 100) AS trip_count",
    )
    history = Period(date(2024, 1, 1), date(2024, 1, 29))
    horizon = Period(date(2024, 1, 29), date(2024, 2, 5))
    forecast_df = demand.forecast(
        hourly_df, make_zone_dimension(spark), history, horizon
    ).where("pickup_location_id = 1")
    assert forecast_df.where("forecast_trips BETWEEN 95 AND 160").count() == 7 * 24


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, fact, zone_ids):
    actual = (
        learning.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("pickup_location_id")
        .sort_index()
    )
    counts = pd.crosstab(fact.pickup_location_id, fact.pickup_hour_of_day)
    counts = counts[counts.index.isin(zone_ids) & (counts.sum(axis=1) >= 50)]
    assert actual.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    distances = pd.DataFrame(
        {
            cluster: np.linalg.norm(
                profiles - profiles[actual.cluster_id == cluster].mean(axis=0), axis=1
            )
            for cluster in actual.cluster_id.unique()
        }
    )
    assert len(distances.columns) == 4
    assert all(
        cluster == zones.index.min() for cluster, zones in actual.groupby("cluster_id")
    )
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1).to_numpy())
    assert (actual.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_cluster_even_if_fewer_than_k_remain(spark):
    rows = [
        make_trip(zone, NOON.replace(hour=hour), pulocationid=zone)
        for zone, hour in {1: 8, 2: 22, 3: 8}.items()
    ]
    hourly_df = hourly_demand(
        fact_rows(make_trips_df(spark, rows), make_zone_dimension(spark))
    )
    actual = demand.cluster_zones(
        hourly_df, make_zone_dimension(spark), min_trips=1
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 1, 0), (2, 1, 2, 0), (3, 1, 1, 0)]


def test_fit_raises_not_converged_at_max_iterations(spark, data_dir):
    models = Models(spark, data_dir)
    with pytest.raises(NotConverged, match="tip model"):
        generosity.fit_tip_model(
            generosity.label_card_trips(models.trips), band_width=None, max_iterations=2
        )
    with pytest.raises(NotConverged, match="clustering"):
        demand.cluster_zones(models.hourly_mart, models.zones, max_iterations=1)


def test_fit_tariffs_recovers_coefficients_unless_features_are_collinear(spark):
    def make_metered_trip(row, zone, miles, minutes):
        fare = 3 + 2 * miles + 0.5 * minutes
        return make_trip(
            row,
            seconds=60 * minutes,
            pulocationid=zone,
            trip_distance=miles,
            fare_amount=fare,
        )

    rows = [make_metered_trip(n, 1, 1 + n % 4, 5 + n % 7) for n in range(20)] + [
        make_metered_trip(n, 2, n / 10, n) for n in range(20, 40)
    ]
    fitted = tariffs.fit_tariffs(
        fact_rows(make_trips_df(spark, rows), make_zone_dimension(spark)), min_trips=20
    ).collect()
    assert {row.pickup_borough: row[2:] for row in fitted} == {
        "Aldmere": pytest.approx((3, 2, 0.5, 0), abs=1e-6),
        "Brenwick": (None, None, None, None),
    }
