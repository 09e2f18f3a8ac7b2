"""The default data tests that gate a run. Jobs also accept a custom list of tests."""

from collections.abc import Sequence

from farehouse.city import BOROUGHS, PAYMENT_TYPES
from farehouse.models import relations
from farehouse.quality.data_tests import (
    DataTest,
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
)


def standard_tests(
    boroughs: Sequence[str] = BOROUGHS, payment_types: Sequence[int] = PAYMENT_TYPES
) -> list[DataTest]:
    """Build the 26 tests for the six models, using the given boroughs and payment types as accepted values."""
    staged_trips, staged_zones, zones, fact, daily, hourly = (
        model.name for model in relations.MODELS
    )
    return [
        *not_null(
            staged_trips,
            "trip_id",
            "pickup_at",
            "dropoff_at",
            "pickup_location_id",
            "dropoff_location_id",
        ),
        accepted_values(staged_trips, "payment_type", payment_types),
        *not_null(staged_zones, "location_id", "borough", "zone"),
        unique(staged_zones, "location_id"),
        *not_null(zones, "location_id"),
        unique(zones, "location_id"),
        accepted_values(zones, "borough", boroughs),
        *not_null(
            fact,
            "trip_id",
            "pickup_date",
            "total_amount",
            "pickup_location_id",
            "dropoff_location_id",
        ),
        unique(fact, "trip_id"),
        relationships(fact, "pickup_location_id", zones, "location_id"),
        relationships(fact, "dropoff_location_id", zones, "location_id"),
        *not_null(daily, "pickup_date", "trip_count"),
        *not_null(hourly, "pickup_hour", "pickup_location_id", "trip_count"),
    ]


def range_tests(
    fare: tuple[float, float] = (0.01, 1000),
    miles: tuple[float, float] = (0.01, 100),
    minutes: tuple[int, int] = (1, 180),
) -> dict[str, DataTest]:
    """Build range tests for plausible trips, keyed by check name. These are stricter than the cleaning rules."""
    return {
        "amount_range": accepted_range(
            relations.FACT.name, "fare_amount", *fare, nan_passes=True
        ),
        "distance_range": accepted_range(
            relations.FACT.name, "trip_distance", *miles, nan_passes=True
        ),
        "duration_range": accepted_range(
            relations.FACT.name, "trip_duration_minutes", *minutes
        ),
    }


DATA_TESTS = tuple(standard_tests())
