"""The marts: fact table aggregates whose size scales with zones and dates rather than trips."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.city import AIRPORTS
from farehouse.models import relations
from farehouse.models.fact import calendar_columns
from farehouse.storage.warehouse import Relation

# Zone names are not unique, so grouping by these columns merges ids with the same borough and zone name.
PICKUP_NAME_COLUMNS = ("pickup_borough", "pickup_zone")

# Measure definitions shared by all marts and reports. Sums and averages ignore nulls.
_MEASURES = {
    "trip_count": "count(*)",
    "airport_trip_count": "count_if(is_airport_trip)",
    "gross_revenue": "sum(total_amount)",
    "fare_revenue": "sum(fare_amount)",
    "tip_revenue": "sum(tip_amount)",
}


def measures(*names: str) -> list[Column]:
    """Return the aggregate expressions for the named trip measures."""
    return [F.expr(f"{_MEASURES[name]} AS {name}") for name in names]


def means(*columns: str) -> list[Column]:
    """Return the unweighted average of each column, aliased as ``avg_<column>``."""
    return [F.expr(f"avg({column}) AS avg_{column}") for column in columns]


def totals(*names: str) -> list[Column]:
    """Return expressions that roll up a mart's counts and sums to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, tips and trip efficiency by pickup date, borough and zone name."""
    return fact.groupBy("pickup_date", *PICKUP_NAME_COLUMNS).agg(
        *measures(
            "trip_count",
            "airport_trip_count",
            "gross_revenue",
            "fare_revenue",
            "tip_revenue",
        ),
        *means(
            "tip_pct_of_fare",
            "trip_distance",
            "trip_duration_minutes",
            "revenue_per_mile",
        ),
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Aggregate demand by pickup hour and zone id. Calendar columns are added after grouping."""
    hourly = fact.groupBy(
        "pickup_hour", "pickup_location_id", *PICKUP_NAME_COLUMNS
    ).agg(
        *measures("trip_count", "gross_revenue"),
        *means("total_amount", "trip_distance", "trip_duration_minutes"),
        *measures("airport_trip_count"),
    )
    calendar = calendar_columns("pickup_hour")
    return hourly.withColumns(calendar).selectExpr(
        "pickup_hour", *calendar, *hourly.columns[1:]
    )


def airport_demand(fact: DataFrame, airports: Sequence[str] = AIRPORTS) -> DataFrame:
    """Aggregate pickups and revenue per airport in one-hour windows that slide every 15 minutes.

    Trips are pre-aggregated into 15-minute buckets, so only the buckets are expanded into four windows each.
    """
    buckets = (
        fact.filter(F.col("pickup_zone").isin(list(airports)))
        .groupBy(
            F.col("pickup_zone").alias("airport"),
            F.window("pickup_at", "15 minutes").start.alias("quarter"),
        )
        .agg(F.count("*").alias("pickups"), *measures("gross_revenue"))
    )
    return (
        buckets.groupBy("airport", F.window("quarter", "1 hour", "15 minutes"))
        .agg(*totals("pickups", "gross_revenue"))
        .selectExpr(
            "airport",
            "window.start AS window_start",
            "window.end AS window_end",
            "pickups",
            "gross_revenue",
        )
    )


@dataclass(frozen=True)
class Mart:
    """A materialized aggregate of the fact table that can be refreshed incrementally by date.

    Attributes:
        inputs: the fact columns that ``aggregate`` reads.
        dated_by: the date or timestamp column that determines a mart row's date.
        days_ahead: the lookahead: a row also depends on pickups up to this many days after its date.
    """

    relation: Relation
    aggregate: Callable[[DataFrame], DataFrame]
    inputs: tuple[str, ...]
    dated_by: str = "pickup_date"
    days_ahead: int = 0


_COMMON_INPUTS = (
    *PICKUP_NAME_COLUMNS,
    "is_airport_trip",
    "total_amount",
    "trip_distance",
    "trip_duration_minutes",
)

DAILY_MART = Mart(
    relations.DAILY_REVENUE,
    daily_revenue,
    inputs=(
        "pickup_date",
        *_COMMON_INPUTS,
        "fare_amount",
        "tip_amount",
        "tip_pct_of_fare",
        "revenue_per_mile",
    ),
)
HOURLY_MART = Mart(
    relations.HOURLY_DEMAND,
    hourly_demand,
    inputs=("pickup_hour", "pickup_location_id", *_COMMON_INPUTS),
)
AIRPORT_MART = Mart(
    relations.AIRPORT_DEMAND,
    airport_demand,
    inputs=("pickup_at", "pickup_zone", "total_amount"),
    dated_by="window_start",
    days_ahead=1,
)
