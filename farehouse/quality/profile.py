"""Data profiling for detecting drift and setting check thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.numbers import is_finite
from farehouse.sources.fields import LINEAGE_COLUMNS, LOAD_KEY
from farehouse.storage.scratch import materialize

# Histogram bins: negative, below 1, below 2, below 4 and so on, 1024 and above, and null or NaN.
_BIN_EDGES = (0, *(2**power for power in range(11)))
_NUM_BINS = len(_BIN_EDGES) + 2
# For a load of n rows, sampling noise alone rarely produces a PSI above this factor divided by n.
_PSI_NOISE_FACTOR = 20
# Shares are quantized to this many steps to bound the memory used by the exact median.
_SHARE_STEPS = 10_000


def column_profile(df: DataFrame) -> DataFrame:
    """Compute counts, range and mean for every numeric field, per file and load.

    All statistics, including the exact distinct count, come from a single value histogram. It is partially
    aggregated before the shuffle and distributes a large file across all tasks.
    """
    stack_args = [
        f"'{name}', double({name}), {name if data_type == 'bigint' else '0L'}"
        for name, data_type in df.dtypes
        if data_type in ("bigint", "double") and name not in LINEAGE_COLUMNS
    ]
    # Large integers lose precision as doubles, so also group by the original bigint value.
    histogram = (
        df.selectExpr(
            *LOAD_KEY,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value, whole)",
        )
        .groupBy(*LOAD_KEY, "column_name", "value", "whole")
        .count()
    )

    def count_where(condition: str, name: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {name}")

    return (
        histogram.withColumn("finite", F.when(is_finite("value"), F.col("value")))
        .groupBy(*LOAD_KEY, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where("value IS NULL", "null_count"),
            count_where("value IS NOT NULL AND finite IS NULL", "non_finite_count"),
            count_where("finite < 0", "negative_count"),
            count_where("finite = 0", "zero_count"),
            F.count("finite").alias("distinct_count"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            F.expr(
                "sum(finite * count) / sum(count) FILTER (WHERE finite IS NOT NULL) AS mean_value"
            ),
        )
    )


def value_drift(typed_rows: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Compute the population stability index (PSI) of uncleaned rows per file, load and metric.

    The baseline is each bin's median share across all loads, which is robust to a few bad loads. It requires at least
    three loads; otherwise ``stability_index`` is null. Identical distributions score 0, and ``has_drifted`` is true
    when the PSI exceeds ``threshold`` by more than sampling noise. A pseudocount of 0.5 per bin keeps the PSI finite.
    """
    metrics = {
        "total_amount": F.col("total_amount"),
        "trip_distance": F.col("trip_distance"),
        "trip_duration_minutes": clock.count_minute_boundaries(
            "pickup_at", "dropoff_at"
        ).cast("double"),
    }
    bin_index_sql = " + ".join(f"int(value >= {edge})" for edge in _BIN_EDGES)
    bin_counts_sql = ", ".join(
        f"count_if(band = {bin_index})" for bin_index in range(_NUM_BINS)
    )
    by_load = materialize(
        typed_rows.withColumns(metrics)
        .unpivot(list(LOAD_KEY), list(metrics), "metric", "value")
        .withColumn(
            "band",
            F.expr(
                f"if(value IS NULL OR isnan(value), {_NUM_BINS - 1}, {bin_index_sql})"
            ),
        )
        .groupBy(*LOAD_KEY, "metric")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"posexplode(array({bin_counts_sql})) AS (band, own)"),
        )
    )
    baseline = by_load.groupBy("metric", "band").agg(
        F.expr(
            f"if(count(*) >= 3, median(own * {_SHARE_STEPS} div row_count), NULL) AS usual_steps"
        )
    )
    observed = F.col("own") + 0.5
    expected = F.col("usual_steps") * F.col("row_count") / _SHARE_STEPS + 0.5
    psi_term = (
        (observed - expected)
        * F.log(observed / expected)
        / (F.col("row_count") + _NUM_BINS / 2)
    )
    return (
        by_load.join(baseline, ["metric", "band"])
        .groupBy(*LOAD_KEY, "metric", "row_count")
        .agg(F.sum(psi_term).alias("stability_index"))
        .withColumn(
            "has_drifted",
            F.expr(
                f"(stability_index > {threshold} + {_PSI_NOISE_FACTOR} / row_count) IS TRUE"
            ),
        )
    )
