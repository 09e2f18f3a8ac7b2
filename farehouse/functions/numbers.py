"""Rounding and money arithmetic. All rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def round_to_bigint(value: Column | str) -> Column:
    """Round to the nearest bigint, or return null if it is not representable. A plain cast would truncate."""
    return F.round(value).try_cast("bigint")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", _to_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, or null if it is not finite.

    Only amounts near a half-cent boundary use the slower decimal cast, where 1.005 is an exact tie.
    """
    scaled = _to_column(amount) * 100
    exact_cents = (_to_column(amount).try_cast("decimal(18,2)") * 100).cast("bigint")
    return F.when(
        F.abs(scaled - F.rint(scaled)) < 0.49, F.rint(scaled).try_cast("bigint")
    ).otherwise(exact_cents)


def exact_sum(amount: Column | str) -> Column:
    """Sum as decimals so the result is independent of row order. Use for metrics that are rounded or ranked."""
    return F.sum(_to_column(amount).cast("decimal(24,8)"))


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts as decimals, returning null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("decimal(19,0)"),
        _to_column(denominator).cast("decimal(19,0)"),
    )


def round_to_double(value: Column | str, digits: int = 2) -> Column:
    """Round a decimal and cast it to double for reporting."""
    return F.round(value, digits).cast("double")


def exceeds_percent(count: Column | str, total: Column | str, percent: float) -> Column:
    """Check whether ``count`` is strictly more than ``percent`` percent of ``total``. Exact at the threshold."""
    return _to_column(count) * 100 > _to_column(total) * F.lit(Decimal(str(percent)))
