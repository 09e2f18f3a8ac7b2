"""Deduplicate and rank rows by version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls ranked highest.

    Spark applies the one-row limit in each map task before the shuffle, so a heavily duplicated
    key shuffles only one row per task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_first, version))
    return (
        df.withColumn("recency", F.row_number().over(newest_first))
        .filter("recency = 1")
        .drop("recency")
    )


def version_rank(version: Sequence[str]) -> Column:
    """Return a non-null sort key consistent with :func:`latest_version`. All rows tie if ``version`` is empty."""
    fields = [
        field
        for name in version
        for field in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    return F.struct(fields) if fields else F.lit(0)
