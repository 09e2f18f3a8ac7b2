"""Boundary and invalid rows for every rule. All data is synthetic, including the malformed JSON and corrupt files."""

import math
from datetime import datetime, timedelta

import pyarrow as pa

from tests.builders import (
    FIRST_LOAD,
    NOON,
    SECOND_LOAD,
    THIRD_LOAD,
    ZONE_HEADER,
    make_record_json,
    make_corrupt_parquet,
    to_parquet_bytes,
    make_raw_row,
    record,
    make_trip,
)

_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, -1.5)
_DOUBLE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "fare_amount",
    "tip_amount",
    "extra",
    "total_amount",
)

_EDGE_CASE_TRIPS = [
    *({column: value} for column in _DOUBLE_COLUMNS for value in _EDGE_CASE_NUMBERS),
    *({"trip_distance": miles} for miles in (0, 100, 100.01)),
    *({"total_amount": total} for total in (-0.01, 0, 1000, 1000.01)),
    *(
        {column: code}
        for column in ("pulocationid", "dolocationid", "payment_type")
        for code in (None, -7, 2**40)
    ),
    *(
        {"seconds": seconds}
        for seconds in (-1, 0, 0.000001, 59.999999, 60, 10_800, 10_800.5, 200 * 86_400)
    ),
    *(
        {"source_file": name}
        for name in ("", "no month.parquet", "2024-13_2023-12|é/'\".parquet")
    ),
    {"tpep_pickup_datetime": None},
    {"tpep_dropoff_datetime": None},
    {"pickup": datetime(2024, 3, 10, 2, 30)},
    {"pickup": datetime(2024, 3, 10, 1, 59, 59), "seconds": 3602},
    {"pickup": datetime(2023, 12, 31, 23, 50), "seconds": 1200},
    {"pickup": datetime(2024, 1, 31, 23, 50)},
    {"pickup": datetime(2024, 2, 1)},
    {"pickup": datetime(2024, 3, 31, 23, 59, 59)},
    {"pickup": datetime(1969, 12, 31, 23, 59, 30, 500_000), "pulocationid": 9001},
    {"pickup": datetime(2200, 6, 1, 0, 5), "pulocationid": 9001, "dolocationid": 9001},
    {"trip_distance": 20, "seconds": 900},
    # Duplicates of the same trip, even though the zero distances differ in sign.
    *({"total_amount": 66.0, "trip_distance": zero} for zero in (0.0, -0.0)),
    # One trip charged three times and reversed twice, then a chain of clock-drift near-duplicates with one gap too large.
    *(
        {"vendorid": None, "total_amount": total}
        for total in (77.0, 77.0, 77.0, -77.0, -77.0)
    ),
    *(
        {"total_amount": 88.0, "pickup": NOON + timedelta(seconds=drift)}
        for drift in (0, 60, 120, 180, 240.000001)
    ),
]
_TRIP_VERSIONS = [
    *[make_trip(901)] * 3,
    make_trip(901, loaded_at=SECOND_LOAD, total_amount=-1),
    make_trip(902, total_amount=2000),
    make_trip(902, loaded_at=SECOND_LOAD),
    make_trip(903, datetime(2011, 1, 1)),
    make_trip(903, datetime(2012, 1, 1), loaded_at=THIRD_LOAD),
    make_trip(904, tip_amount=math.nan),
]
_RELOADS = [
    make_trip(901, total_amount=20, access_fee=1.5),
    make_trip(902, loaded_at=THIRD_LOAD, trip_distance=None),
    make_trip(903, datetime(2013, 1, 1)),
    make_trip(904, loaded_at=SECOND_LOAD, tip_amount=math.nan),
    make_trip(905, access_fee=0.75),
]

_EDGE_CASE_VALUES = (
    None,
    True,
    "",
    "n/a",
    "12,50",
    " 12",
    "1e2",
    "1.0E7",
    "-.5",
    "+2.50",
    "[1]",
    [1],
    {"a": 1},
    1e-5,
    3e9,
)
_EDGE_CASE_TIMESTAMPS = (
    "2024-01-15",
    "2024-02-30 10:00:00",
    "2024-01-15T11:00:00.25",
    "2024-01-15T11:00:00Z",
    1_705_000_000,
)
_EDGE_CASE_RECORDS = [
    *(
        make_record_json(**{key: value})
        for key in ("fare_amount", "passenger_count", "trip_distance")
        for value in _EDGE_CASE_VALUES
    ),
    *(make_record_json(tpep_pickup_datetime=value) for value in _EDGE_CASE_TIMESTAMPS),
    make_record_json(
        airport_fee=9, VENDORID=2, meter={"total_amount": "x"}, note='"quoted" \\ ☃'
    ),
    *(None, "", "null", "7", '"text"', "[]", "{}"),
    *(
        f"[{make_record_json()}]",
        make_record_json()[:-1],
        make_record_json() + "}",
        make_record_json() + ',"x":1',
        f" {make_record_json()}\n",
    ),
]


def _make_delivery(name: str, month: int, content: bytes) -> dict:
    return {
        "file_name": name,
        "delivered_at": datetime(2024, month, 2),
        "content": content,
    }


_SAMPLE_RECORDS = [record(total_amount=10.0 + i) for i in range(10)]
_DELIVERIES = [
    _make_delivery(
        "shrinks.parquet", 2, to_parquet_bytes(_SAMPLE_RECORDS, row_group_size=3)
    ),
    _make_delivery(
        "shrinks.parquet",
        3,
        to_parquet_bytes([record(total_amount=-1.0), record(total_amount=50.0)]),
    ),
    _make_delivery("breaks.parquet", 2, to_parquet_bytes(_SAMPLE_RECORDS)),
    _make_delivery("breaks.parquet", 4, make_corrupt_parquet(_SAMPLE_RECORDS)),
    _make_delivery("no bytes.parquet", 3, b""),
    _make_delivery(
        "no rows.parquet",
        3,
        to_parquet_bytes(pa.Table.from_pylist(_SAMPLE_RECORDS).slice(0, 0)),
    ),
    _make_delivery(
        "../_odd name%20+[é]*.parquet",
        3,
        to_parquet_bytes([record(airport_fee=3.0, tags=["a", "b"])]),
    ),
    _make_delivery(
        "texts.parquet",
        4,
        to_parquet_bytes([record(tpep_pickup_datetime="2024-01-15T11:00:00.5")]),
    ),
    _make_delivery(
        "поездки за январь, исправленные после проверки счётчиков.parquet",
        4,
        to_parquet_bytes([record()]),
    ),
    _make_delivery("strangers.parquet", 4, to_parquet_bytes([{"answer": 42}])),
]

_EDGE_CASE_ZONE_CSV = f"""{ZONE_HEADER}
1,"Aldmere","St. Mary's, ""Old"" Quay","Core"

1,"aldmere ",,""
x,"N/A","N/A"
,"Aldmere","Fünf","Core","surplus"
"""

TABLES = {
    "trip_records": [
        *(
            make_trip(row_number, **overrides)
            for row_number, overrides in enumerate(_EDGE_CASE_TRIPS, 1)
        ),
        *_TRIP_VERSIONS,
    ],
    "trip_reloads": _RELOADS,
    "raw_trips": [
        *(
            make_raw_row(row_number, src)
            for row_number, src in enumerate(_EDGE_CASE_RECORDS, 1)
        ),
        *[make_raw_row(1, make_record_json(total_amount=99), loaded_at=None)] * 2,
    ],
    "raw_trips_legacy": [
        make_raw_row(0, make_record_json(total_amount=total)) for total in (1, 1, 2, -3)
    ],
    "trip_files": _DELIVERIES,
    "trip_files_next": [
        _make_delivery(
            "shrinks.parquet",
            1,
            to_parquet_bytes([record(), record(total_amount=-5.0)]),
        )
    ],
    "zone_lookup": [
        {"locationid": 9001, "zone": "Halvern Airport"},
        {"locationid": -7},
        {"locationid": 9002},
    ],
    "zone_files": [
        {"fetched_at": FIRST_LOAD - timedelta(days=400 + age), "content": content}
        for age, content in enumerate([_EDGE_CASE_ZONE_CSV, ZONE_HEADER, ""])
    ],
}
