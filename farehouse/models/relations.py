"""Table and view definitions for the warehouse."""

from dataclasses import replace

from farehouse.sources.fields import FILE_MONTH_PATTERN, TRIP_KEY
from farehouse.storage.catalog import Description
from farehouse.storage.warehouse import Relation

# A single fact subpartition for the few trips dated far from their file's month, to avoid many small files.
OUT_OF_RANGE_PARTITION = "stray"


def year_month_sql(column: str) -> str:
    """Return SQL that formats a date or wall-clock timestamp as yyyy-MM."""
    return f"left(string({column}), 7)"


_FILE_MONTH = f"regexp_extract(ifnull(source_file, ''), '{FILE_MONTH_PATTERN}', 0)"
_PICKUP_MONTH = year_month_sql("date(pickup_at)")
_DAY_OF_FILE_MONTH = f"datediff(date(pickup_at), try_cast({_FILE_MONTH} AS date))"

_LINEAGE_COLUMN_DOCS = {
    "source_file": "The name of the trip file that the row came from.",
    "source_row_number": "The row's position in that file, from 1. Null in loads from before it was recorded.",
    "loaded_at": "When this version of the row was loaded.",
}

RAW_TRIPS = Relation(
    "raw",
    "yellow_taxi_trips",
    description=Description(
        "Every row of the trip files as it was delivered, uncleaned.",
        {
            "src": "The whole row as one record, with the file's own field names and values.",
            **_LINEAGE_COLUMN_DOCS,
        },
    ),
)

# Per-file status from a full reload, the ingest stream and the pre-load checks.
LOAD_REPORT = Relation("raw", "load_report")
DELIVERY_LOG = Relation("raw", "delivery_log")
FILE_CHECKS = Relation("raw", "file_checks")

# The zone lookup as loaded, and the two staging views.
ZONE_LIST = Relation("transform", "taxi_zone_lookup")
STAGED_TRIPS = Relation(
    "transform",
    "stg_yellow_taxi_trips",
    "view",
    reads=(RAW_TRIPS,),
    description=Description(
        "The raw rows that are possible trips, typed and keyed. Older versions are included."
    ),
)
STAGED_ZONES = Relation(
    "transform",
    "stg_taxi_zones",
    "view",
    description=Description("The loaded zone list, typed, line for line."),
)

# Quarantine tables for malformed records and for rows that fail validation.
UNTYPABLE_RECORDS = Relation("raw", "untypable_records")
REJECTED_TRIPS = Relation("transform", "rejected_trips")

# Outputs of the load monitoring stream.
CLEAN_ROWS = Relation("transform", "clean_rows")
QUARANTINED_ROWS = Relation("transform", "quarantined_rows")
LOAD_QUALITY = Relation(
    "transform", "load_quality", partition_by=year_month_sql("loaded_at")
)

# Data test results and the failing rows.
TEST_REPORT = Relation("transform", "data_test_report")
TEST_FAILURES = Relation("transform", "data_test_failures")

# Results of the latest release checks and the latest model-by-model build.
RELEASE_CHECKS = Relation("transform", "release_checks")
BUILD_REPORT = Relation("transform", "build_report")

# Analyst-facing tables.
ZONES = Relation(
    "marts",
    "dim_zones",
    reads=(STAGED_ZONES,),
    description=Description(
        "The city's zones, with their boroughs. Names can repeat; ids do not.",
        {"is_airport": "Whether the zone's name is exactly that of an airport."},
    ),
)
# All versions of a trip share a source file, but a correction can change its date. Merges therefore prune by file
# month and rewrite data files, which hold contiguous ranges of source rows, while refreshes prune by pickup month.
FACT = Relation(
    "marts",
    "fct_taxi_trips",
    "incremental",
    partition_by=f"concat('m', {_FILE_MONTH})",
    split_by=f"if({_DAY_OF_FILE_MONTH} NOT BETWEEN -62 AND 92, '{OUT_OF_RANGE_PARTITION}', {_PICKUP_MONTH})",
    cluster_by=f"if({_PICKUP_MONTH} = {_FILE_MONTH}, hash(source_file, source_row_number div 262144), 0)",
    sort_by=TRIP_KEY,
    key=TRIP_KEY,
    reads=(STAGED_TRIPS, ZONES),
    description=Description(
        "One row for each trip, in its latest valid version, with its calendar columns and both zones.",
        {
            "trip_id": "The MD5 of source file and row number.",
            "trip_duration_minutes": "The minute boundaries crossed between pickup and dropoff.",
            "tip_pct_of_fare": "Tip divided by fare; null for a fare of 0. Cash tips go unrecorded.",
            "revenue_per_mile": "Total divided by distance; null for a distance of 0.",
            "is_airport_trip": "Whether either end is an airport.",
            **_LINEAGE_COLUMN_DOCS,
        },
    ),
)
DAILY_REVENUE = Relation(
    "marts",
    "mart_daily_revenue",
    partition_by=year_month_sql("pickup_date"),
    reads=(FACT,),
    description=Description(
        "Revenue, tips and trip efficiency for each pickup date, borough and zone name."
    ),
)
HOURLY_DEMAND = Relation(
    "marts",
    "agg_hourly_zone_demand",
    partition_by=year_month_sql("pickup_date"),
    reads=(FACT,),
    description=Description(
        "Trips and revenue for each clock hour and pickup zone id."
    ),
)
AIRPORT_DEMAND = Relation(
    "marts", "agg_airport_demand", partition_by=year_month_sql("window_start")
)
ROUTE_SKETCHES = Relation("marts", "agg_daily_route_sketches")
RUN_SUMMARY = Relation("marts", "run_summary")
DATA_DICTIONARY = Relation("marts", "data_dictionary")

FACT_AND_MARTS = (FACT, DAILY_REVENUE, HOURLY_DEMAND)

# The models of a build, in dependency order.
MODELS = (STAGED_TRIPS, STAGED_ZONES, ZONES, *FACT_AND_MARTS)
DOCUMENTED_RELATIONS = (RAW_TRIPS, *MODELS)


def dashboard_relation(dataset: str) -> Relation:
    """Return the table that backs one dashboard panel."""
    return Relation("marts", f"dashboard_{dataset}")


def mart_source_relation(mart: Relation) -> Relation:
    """Return the narrow version of the fact table from which a stream refreshes ``mart``."""
    return replace(
        FACT,
        layer="transform",
        name=f"trips_behind_{mart.name}",
        description=Description(),
    )
