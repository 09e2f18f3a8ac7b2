"""Top-N and share-of-total helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, measure: Column | str, tiebreak_columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure``, descending. Break ties by ``tiebreak_columns``, nulls last."""
    return df.orderBy(F.desc(measure), *map(F.asc_nulls_last, tiebreak_columns)).limit(
        limit
    )


def share(measure: str, partition_columns: Sequence[str] = ()) -> Column:
    """Return ``measure`` as a fraction of its window partition's total, or null if the total is 0.

    Use only on rows already aggregated by zone, code or hour.
    """
    return F.try_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_columns))
    )
