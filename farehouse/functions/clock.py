"""Wall-clock arithmetic on ``timestamp_ntz`` columns, passed by name.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to the session time zone,
which shifts timestamps that fall in a DST gap. These helpers are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

HOURS_PER_WEEK = 7 * 24

_EPOCH = date(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def elapsed_micros(start: str, end: str) -> Column:
    """Return the wall-clock difference between two timestamps, in microseconds."""
    return F.expr(f"({end} - {start}) div {_MICROSECOND}")


def to_micros(timestamp_col: str, origin: date = _EPOCH) -> Column:
    """Convert a timestamp to microseconds since the start of the ``origin`` date."""
    return elapsed_micros(f"TIMESTAMP_NTZ '{origin}'", timestamp_col)


def from_micros(micros: Column, origin: date = _EPOCH) -> Column:
    """Convert microseconds since ``origin`` to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(f"TIMESTAMP_NTZ '{origin}'") + F.expr(_MICROSECOND) * micros


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.expr(
        f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour({timestamp_col})"
    )


def count_minute_boundaries(start: str, end: str) -> Column:
    """Count the minute boundaries crossed between two timestamps: 00:00:59 to 00:01:01 counts as one."""
    return F.expr(
        f"datediff(CAST({end} AS DATE), CAST({start} AS DATE)) * 1440L"
        f" + (hour({end}) - hour({start})) * 60 + minute({end}) - minute({start})"
    )
