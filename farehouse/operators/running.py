"""Running totals and exact percentiles within groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.frames import join_null_safe


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    band: Column | None = None,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    ``order`` must be unique within a group. ``band`` splits each group into ranges that are sorted in
    separate tasks, and must be non-decreasing in ``order``; only the band totals are then shuffled to
    one task per group. Omit it only when the group size is bounded.
    """

    def cumulative_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    group_window = Window.partitionBy(*keys)
    if band is None:
        return df.withColumns(
            {
                "running_total": F.sum(weight).over(cumulative_window(keys, order)),
                "group_total": F.sum(weight).over(group_window),
            }
        )

    banded_df = df.withColumn("band", band)
    band_keys = [*keys, "band"]
    band_totals = banded_df.groupBy(band_keys).agg(F.sum(weight).alias("band_total"))
    offsets = running_total(
        band_totals, keys, ["band"], F.col("band_total")
    ).selectExpr(*band_keys, "running_total - band_total AS before_band", "group_total")
    band_running_totals = banded_df.withColumn(
        "running_total", F.sum(weight).over(cumulative_window(band_keys, order))
    )
    return (
        join_null_safe(band_running_totals, offsets, band_keys)
        .withColumn("running_total", F.expr("before_band + running_total"))
        .drop("band", "before_band")
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band: Column | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's ``count`` and exact percentiles, interpolated at position p * (n - 1).

    ``histogram`` has one row per group and value with its ``count``, so cost scales with the number of
    distinct values. For high-cardinality values, pass ``band`` as in :func:`running_total`.
    ``percentiles`` maps output column names to integer percentages, which keeps positions exact.
    ``also`` lists additional aggregates to compute over the histogram rows.
    """

    def percentile_expr(percent: int) -> Column:
        position = f"{percent} * (group_total - 1)"
        lower = f"double(min({value_col}) FILTER (WHERE running_total > {position} div 100))"
        upper = f"double(min({value_col}) FILTER (WHERE running_total > ({position} + 99) div 100))"
        return F.expr(f"{lower} + ({upper} - {lower}) * (max({position} % 100) / 100D)")

    return (
        running_total(histogram, keys, [value_col], F.col("count"), band)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(percentile_expr(p).alias(name) for name, p in percentiles.items()),
            *also,
        )
    )
