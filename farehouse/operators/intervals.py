"""Temporal operators: hourly overlap, peak concurrency and time to the next event.

Times are integer microseconds. Intervals are half-open, ``[start, end)``, and are measured from
the first midnight of a period lasting ``period_length``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from farehouse.functions.numbers import floor_div


def _clip_intervals(intervals: DataFrame, period_length: int) -> DataFrame:
    return intervals.filter(f"start < {period_length}L AND end > 0").withColumns(
        {
            "start": F.expr("greatest(start, 0)"),
            "end": F.expr(f"least(end, {period_length}L)"),
        }
    )


def _aggregate_boundary_hours(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate, per group and hour, the intervals that start or end in that hour.

    An interval spanning multiple hours contributes a ``step`` of 1 in its first hour and -1 in its last.
    """
    first_hour_sql = f"first_hour, least(end, (first_hour + 1) * {MICROS_PER_HOUR}) - start, int(first_hour < last_hour)"
    last_hour_sql = (
        f"nullif(last_hour, first_hour), end - last_hour * {MICROS_PER_HOUR}, -1"
    )
    return (
        intervals.withColumns(
            {
                "first_hour": F.expr(f"start div {MICROS_PER_HOUR}"),
                "last_hour": F.expr(f"(end - 1) div {MICROS_PER_HOUR}"),
            }
        )
        .selectExpr(
            *keys,
            "double(weight) AS weight",
            f"stack(2, {first_hour_sql}, {last_hour_sql}) AS (hour, overlap, step)",
        )
        .filter("hour IS NOT NULL")
        .groupBy(*keys, "hour")
        .agg(
            F.expr("count(*) AS active"),
            F.expr("sum(double(overlap)) AS overlap"),
            F.expr("sum(overlap * weight) AS weighted_overlap"),
            F.expr("sum(step) AS change"),
            F.expr("sum(step * weight) AS weight_change"),
            F.expr("count_if(step = 1) AS opened"),
            F.expr("sum(if(step = 1, weight, 0)) AS opened_weight"),
        )
    )


def hourly_overlap(
    intervals: DataFrame, keys: Sequence[str], period_length: int
) -> DataFrame:
    """Compute the ``active`` interval count, ``overlap`` and ``weighted_overlap`` per group and ``hour`` index.

    Each interval has a ``weight`` and emits rows only for its first and last hour, regardless of its
    duration. These boundary rows are aggregated, then the hours in between are filled from running sums.
    """
    hour_window = Window.partitionBy(*keys).orderBy("hour")
    running_totals = _aggregate_boundary_hours(
        _clip_intervals(intervals, period_length), keys
    ).withColumns(
        {
            "open": F.sum("change").over(hour_window),
            "open_weight": F.sum("weight_change").over(hour_window),
            "next_mark": F.lead("hour").over(hour_window),
        }
    )
    # A boundary hour is fully covered by the open intervals that started earlier; a gap hour by all open intervals.
    return running_totals.selectExpr(
        "*", "explode(sequence(hour, if(open > 0, next_mark - 1, hour))) AS filled"
    ).selectExpr(
        *keys,
        "filled AS hour",
        "if(filled = hour, open - opened + active, open) AS active",
        f"if(filled = hour, (open - opened) * {MICROS_PER_HOUR}D + overlap, open * {MICROS_PER_HOUR}D) AS overlap",
        f"if(filled = hour, (open_weight - opened_weight) * {MICROS_PER_HOUR}D + weighted_overlap, open_weight * {MICROS_PER_HOUR}D)"
        " AS weighted_overlap",
    )


def _max_prefix_sum(deltas: DataFrame, width: int) -> DataFrame:
    """Aggregate deltas into time buckets of size ``width``, each with its net ``change`` and earliest peak."""
    bucket_window = (
        Window.partitionBy("span")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.withColumn("span", F.expr(f"time div {width} * {width}"))
        .withColumn(
            "peak",
            F.sum("change").over(bucket_window) - F.col("change") + F.col("peak"),
        )
        .groupBy("span")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("sum(at_midnight) AS at_midnight"),
            F.expr("max(peak) AS peak"),
            F.expr("max_by(peak_time, struct(peak, -peak_time)) AS peak_time"),
        )
        .withColumnRenamed("span", "time")
    )


def daily_peaks(intervals: DataFrame, period_length: int) -> DataFrame:
    """Compute concurrency ``at_midnight``, ``peak`` concurrency and the earliest ``peak_time`` per day (``time``).

    The sweep over interval endpoints runs within ten-second buckets, then within days, and finally
    across days, so no group is larger than the number of distinct timestamps in ten seconds.
    """
    endpoints = _clip_intervals(intervals, period_length).selectExpr(
        "stack(2, start, 1L, end, -1L) AS (time, change)"
    )
    midnights = intervals.sparkSession.range(
        0, period_length, MICROS_PER_DAY, 1
    ).selectExpr("id AS time", "0L AS change")
    deltas = (
        endpoints.filter(f"time < {period_length}L")
        .union(midnights)
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            "*",
            f"if(time % {MICROS_PER_DAY} = 0, change, 0) AS at_midnight",
            "change AS peak",
            "time AS peak_time",
        )
    )
    daily_deltas = _max_prefix_sum(
        _max_prefix_sum(deltas, 10 * MICROS_PER_SECOND), MICROS_PER_DAY
    )
    return daily_deltas.withColumn(
        "before", F.sum("change").over(Window.orderBy("time")) - F.col("change")
    ).selectExpr(
        "time",
        "before + at_midnight AS at_midnight",
        "before + peak AS peak",
        "peak_time",
    )


def time_to_next_event(
    events: DataFrame, keys: Sequence[str], max_wait: int
) -> DataFrame:
    """Compute the time from each source event to the next target event with a forward as-of self-join.

    ``events`` has non-null ``keys``, a ``time`` and an ``awaited`` flag (true for targets, false for
    sources). Returns one row per group and time with source events: their ``count``, and the ``wait``
    until the first strictly later target, or null if it exceeds ``max_wait``. Events are sorted only
    within each minute. Those with no match in their minute fall back to the first target in a later
    minute, looked up in a per-minute summary.
    """

    def next_target_time(partition_cols: Sequence[str], order_col: str) -> Column:
        following_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("awaited_at").over(following_window)

    minute_keys = ["minute", *keys]
    events_by_time = (
        events.groupBy(*keys, "time")
        .agg(
            F.expr("count_if(NOT awaited) AS count"), F.expr("any(awaited) AS awaited")
        )
        .withColumns(
            {
                "minute": floor_div("time", MICROS_PER_MINUTE),
                "awaited_at": F.expr("if(awaited, time, NULL)"),
            }
        )
    )
    minute_summary = (
        events_by_time.groupBy(minute_keys)
        .agg(F.sum("count").alias("waiting"), F.min("awaited_at").alias("awaited_at"))
        .select(
            *minute_keys,
            "waiting",
            next_target_time(keys, "minute").alias("afterwards"),
        )
        .filter("waiting > 0")
    )
    return (
        events_by_time.withColumn("in_minute", next_target_time(minute_keys, "time"))
        .filter("count > 0")
        .join(minute_summary, minute_keys, "left")
        .withColumn("wait", F.expr("coalesce(in_minute, afterwards) - time"))
        .selectExpr(
            *keys, "time", "count", f"if(wait <= {max_wait}L, wait, NULL) AS wait"
        )
    )
