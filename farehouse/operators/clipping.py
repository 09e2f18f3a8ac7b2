"""Sigma clipping for integer values."""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_RESULT_SCHEMA = pa.schema(
    {
        "count": pa.int64(),
        "kept": pa.int64(),
        "passes": pa.int32(),
        "least": pa.int64(),
        "greatest": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
    }
)


def _clip_histogram(
    values: list[int], counts: list[int], num_stddevs: Fraction
) -> dict:
    """Sigma-clip a sorted histogram. Bounds use exact arithmetic, so values exactly on a bound are retained."""
    prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    index_range, passes = (0, len(values)), 0
    while True:
        n, total, sum_squares = (
            prefix[index_range[1]] - prefix[index_range[0]] for prefix in prefix_sums
        )
        variance = Fraction(n * sum_squares - total**2, n * max(n - 1, 1))
        margin = math.isqrt(math.floor(variance * (num_stddevs * n) ** 2))
        clipped_range = (
            bisect_left(values, Fraction(total - margin, n), *index_range),
            bisect_right(values, Fraction(total + margin, n), *index_range),
        )
        if clipped_range == index_range:
            break
        index_range, passes = clipped_range, passes + 1
    return {
        "count": prefix_sums[0][-1],
        "kept": n,
        "passes": passes,
        "least": values[index_range[0]],
        "greatest": values[index_range[1] - 1],
        "mean": total / n,
        "stddev": math.sqrt(variance) if n > 1 else None,
    }


def sigma_clip(
    df: DataFrame, key_col: str, value_col: str, num_stddevs: float = 3
) -> DataFrame:
    """Iteratively remove outliers more than ``num_stddevs`` sample standard deviations from each key's mean.

    Returns the input ``count``, the number of values ``kept``, the number of ``passes`` that removed
    outliers, and the ``least``, ``greatest``, ``mean`` and ``stddev`` of the retained values. The input
    is scanned once to build a histogram, which is clipped until no outliers remain. This suits coarse
    units such as minutes, where cardinality per key is bounded by the value range, not the row count.
    """
    if num_stddevs < 1:
        raise ValueError(
            "below one standard deviation, clipping could drop every value"
        )

    def clip_group(histogram: pa.Table) -> pa.Table:
        sorted_hist = histogram.sort_by(value_col)
        result = _clip_histogram(
            sorted_hist[value_col].to_pylist(),
            sorted_hist["count"].to_pylist(),
            Fraction(num_stddevs),
        )
        return pa.Table.from_pylist([result], _RESULT_SCHEMA).add_column(
            0, key_col, histogram[key_col][:1]
        )

    schema = StructType([df.schema[key_col], *from_arrow_schema(_RESULT_SCHEMA)])
    return (
        df.groupBy(key_col, value_col)
        .count()
        .groupBy(key_col)
        .applyInArrow(clip_group, schema)
    )
