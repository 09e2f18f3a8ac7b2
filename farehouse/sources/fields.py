"""Trip file schema and the lineage columns added at load time."""

from typing import NamedTuple


class TripField(NamedTuple):
    """Mapping from a trip file field to its staging column name and data type."""

    key: str
    name: str
    data_type: str


# Each field's case-sensitive source key, with its column name and data type from staging onward.
TRIP_FIELDS = (
    TripField("VendorID", "vendor_id", "bigint"),
    TripField("tpep_pickup_datetime", "pickup_at", "timestamp_ntz"),
    TripField("tpep_dropoff_datetime", "dropoff_at", "timestamp_ntz"),
    TripField("passenger_count", "passenger_count", "bigint"),
    TripField("trip_distance", "trip_distance", "double"),
    TripField("RatecodeID", "rate_code_id", "bigint"),
    TripField("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    TripField("PULocationID", "pickup_location_id", "bigint"),
    TripField("DOLocationID", "dropoff_location_id", "bigint"),
    TripField("payment_type", "payment_type", "bigint"),
    TripField("fare_amount", "fare_amount", "double"),
    TripField("extra", "extra_amount", "double"),
    TripField("mta_tax", "mta_tax", "double"),
    TripField("tip_amount", "tip_amount", "double"),
    TripField("tolls_amount", "tolls_amount", "double"),
    TripField("improvement_surcharge", "improvement_surcharge", "double"),
    TripField("total_amount", "total_amount", "double"),
    TripField("congestion_surcharge", "congestion_surcharge", "double"),
    TripField("Airport_fee", "airport_fee", "double"),
)
FILE_KEYS = {field.key: field.data_type for field in TRIP_FIELDS}

# A trip is keyed by source file and row number; each load of that row is one version of the trip.
TRIP_KEY = ("source_file", "source_row_number")
LINEAGE_COLUMNS = (*TRIP_KEY, "loaded_at")
LOAD_KEY = ("source_file", "loaded_at")

# The month that a file covers is the first yyyy-MM in its name.
FILE_MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
