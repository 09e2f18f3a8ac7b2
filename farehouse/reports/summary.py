"""Summary metrics for a completed run, as rows of ``metric`` and string ``value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_sum, round_to_double
from farehouse.models import relations
from farehouse.models.marts import measures
from farehouse.operators.frames import union_all
from farehouse.reports.ranking import top_n


def _aggregate_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    aggregated = df.agg(
        *(expr.cast("string").alias(name) for name, expr in metrics.items())
    )
    return aggregated.unpivot([], list(metrics), "metric", "value")


def _row_count_metrics(
    raw: DataFrame, daily_mart: DataFrame, hourly_mart: DataFrame
) -> list[DataFrame]:
    table_names = (
        f"raw_{relations.RAW_TRIPS.name}",
        relations.DAILY_REVENUE.name,
        relations.HOURLY_DEMAND.name,
    )
    return [
        _aggregate_metrics(df, {name: F.count("*")})
        for name, df in zip(table_names, (raw, daily_mart, hourly_mart))
    ]


def _aggregate_fact(fact: DataFrame, *keys: str) -> DataFrame:
    date_bounds = F.min("pickup_date").alias("first_date"), F.max("pickup_date").alias(
        "last_date"
    )
    return fact.groupBy(*keys).agg(
        *measures("trip_count"),
        exact_sum("total_amount").alias("revenue"),
        *date_bounds,
    )


def _fact_metrics() -> dict[str, Column]:
    """Return the fact table metrics as aggregate expressions over the output of :func:`_aggregate_fact`."""
    return {
        relations.FACT.name: F.expr("ifnull(sum(trip_count), 0)"),
        "pickup_date_range": F.expr(
            "concat(string(min(first_date)), ' to ', string(max(last_date)))"
        ),
        "gross_revenue": F.round(F.sum("revenue"), 2),
    }


def table_metrics(
    raw: DataFrame, fact: DataFrame, daily_mart: DataFrame, hourly_mart: DataFrame
) -> DataFrame:
    """Return each table's row count, plus the pickup date range and revenue, scanning the fact table once."""
    return union_all(
        [
            *_row_count_metrics(raw, daily_mart, hourly_mart),
            _aggregate_metrics(_aggregate_fact(fact), _fact_metrics()),
        ]
    )


def top_boroughs(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top pickup boroughs by trip count, with their revenue."""
    revenue = round_to_double(exact_sum("total_amount")).alias("gross_revenue")
    borough_totals = fact.groupBy("pickup_borough").agg(
        *measures("trip_count"), revenue
    )
    return top_n(borough_totals, "trip_count", ["pickup_borough"], limit)


def run_summary(
    raw: DataFrame,
    fact: DataFrame,
    daily_mart: DataFrame,
    hourly_mart: DataFrame,
    borough_limit: int = 5,
) -> DataFrame:
    """Return the table metrics and top boroughs (``top_borough_1`` and so on), scanning the fact table once."""
    ranked_sql = "sort_array(collect_list(struct(-trip_count, isnull(pickup_borough), pickup_borough)))"
    to_pair_sql = "(borough, place) -> array('top_borough_' || (place + 1), borough.pickup_borough)"
    top_boroughs_sql = (
        f"transform(slice({ranked_sql}, 1, {borough_limit}), {to_pair_sql})"
    )
    metric_pairs = F.array(
        *(
            F.array(F.lit(name), expr.cast("string"))
            for name, expr in _fact_metrics().items()
        )
    )
    aggregated = _aggregate_fact(fact, "pickup_borough").agg(
        F.concat(metric_pairs, F.expr(top_boroughs_sql)).alias("pairs")
    )
    fact_summary = aggregated.selectExpr("explode(pairs) AS pair").selectExpr(
        "pair[0] AS metric", "pair[1] AS value"
    )
    return union_all([*_row_count_metrics(raw, daily_mart, hourly_mart), fact_summary])
