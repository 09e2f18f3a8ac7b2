"""Reconciliation of trip counts and revenue across warehouse layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.numbers import to_cents, exact_sum
from farehouse.models.staging import IS_VALID
from farehouse.operators.frames import union_all
from farehouse.operators.row_sets import ROW_WORD, row_bitmap_agg
from farehouse.sources.fields import LOAD_KEY, TRIP_KEY

_TABLES = ("fact", "daily", "hourly")


def reconcile_layers(typed_rows: DataFrame) -> DataFrame:
    """Reconcile row counts per file: raw rows = rejected rows + superseded rows + fact rows."""
    by_trip = (
        typed_rows.withColumn("is_valid", F.expr(IS_VALID))
        .groupBy(*TRIP_KEY)
        .agg(
            F.expr("count(*) AS raw"),
            F.expr("count_if(is_valid) AS staged"),
            F.expr(
                "max_by(total_amount, loaded_at) FILTER (WHERE is_valid) AS total_amount"
            ),
        )
    )
    by_file = by_trip.groupBy("source_file").agg(
        F.expr("sum(raw) AS raw_rows"),
        F.expr("sum(raw - staged) AS rejected_rows"),
        F.expr("sum(staged) AS staged_rows"),
        F.expr("sum(staged) - count_if(staged > 0) AS superseded_rows"),
        F.expr("count_if(staged > 0) AS fact_rows"),
        F.expr("count_if(staged = 0) AS lost_trips"),
        F.expr("sum(total_amount) AS gross_revenue"),
    )
    return (
        typed_rows.groupBy("source_file")
        .agg(F.count_distinct("loaded_at").alias("loads"))
        .join(by_file, "source_file")
    )


def row_coverage(df: DataFrame) -> DataFrame:
    """Check per file and load that row numbers are contiguous from 1 and reach the maximum of all earlier loads.

    ``missing_rows`` counts gaps below the load's last row number, and ``cut_rows`` counts rows truncated after it.
    """
    bitmap_words = df.groupBy(*LOAD_KEY, F.expr(ROW_WORD)).agg(
        F.count("*").alias("rows"),
        row_bitmap_agg("source_row_number > 0").alias("seen"),
        F.max("source_row_number").alias("last"),
    )
    cumulative_window = Window.partitionBy("source_file").orderBy(
        F.asc_nulls_last("loaded_at")
    )
    return (
        bitmap_words.groupBy(*LOAD_KEY)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(bit_count(seen)) AS distinct_rows"),
            F.expr("greatest(max(last), 0) AS last_row_number"),
        )
        .withColumn("missing_rows", F.expr("last_row_number - distinct_rows"))
        .withColumn(
            "cut_rows",
            F.max("last_row_number").over(cumulative_window) - F.col("last_row_number"),
        )
        .withColumn("is_complete", F.expr("missing_rows = 0 AND cut_rows = 0"))
    )


def metrics_by_date(fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute each table's ``_rows``, ``_trips`` and decimal ``_revenue`` per pickup date, with 0 for missing dates."""
    fact_trips = fact.selectExpr(
        "pickup_date", "1L AS trip_count", "total_amount AS gross_revenue"
    )
    metrics = union_all(
        df.groupBy("pickup_date").agg(
            F.count("*").alias(f"{name}_rows"),
            F.sum("trip_count").alias(f"{name}_trips"),
            exact_sum("gross_revenue").alias(f"{name}_revenue"),
        )
        for name, df in zip(_TABLES, (fact_trips, daily, hourly))
    )
    return metrics.groupBy("pickup_date").agg(
        *(F.expr(f"ifnull(max({name}), 0) AS {name}") for name in metrics.columns[1:])
    )


def count_stale_dates(
    fact: DataFrame, daily: DataFrame, hourly: DataFrame, tolerance: float
) -> DataFrame:
    """Count the dates on which each mart differs from the fact table in trip count or revenue.

    Returns a single row with ``daily_mart`` and ``hourly_mart``. ``tolerance`` applies only to revenue.
    """
    mismatch_template = (
        "{0}_trips != fact_trips OR abs({0}_revenue - fact_revenue) > {1}"
    )
    count_exprs = (
        f"count_if({mismatch_template.format(mart, tolerance)}) AS {mart}_mart"
        for mart in _TABLES[1:]
    )
    return metrics_by_date(fact, daily, hourly).selectExpr(*count_exprs)


def reconcile_marts(fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare trip counts and revenue in cents across the fact table and both marts, per pickup date."""
    trip_cols = [f"{name}_trips" for name in _TABLES]
    revenues = {
        f"{name}_revenue_cents": to_cents(f"{name}_revenue") for name in _TABLES
    }
    is_consistent = (F.least(*trip_cols) == F.greatest(*trip_cols)) & (
        F.least(*revenues) == F.greatest(*revenues)
    )
    return (
        metrics_by_date(fact, daily, hourly)
        .withColumns(revenues)
        .select("pickup_date", *trip_cols, *revenues, is_consistent.alias("consistent"))
    )
