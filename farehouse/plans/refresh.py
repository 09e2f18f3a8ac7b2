"""Keep the marts and the dashboard in sync with the fact table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.models import relations
from farehouse.models.marts import DAILY_MART, HOURLY_MART, Mart
from farehouse.reports.dashboard import build_panels
from farehouse.session import run_concurrently
from farehouse.storage.table import Table, Version
from farehouse.storage.warehouse import Relation, Warehouse


def get_changed_dates(fact_table: Table, after: int, through: int) -> set[date] | None:
    """Return the pickup dates changed between two fact table versions, or None if any date may have changed."""
    changed_dates = set()
    for version_number in range(after + 1, through + 1):
        version_dates = fact_table.version(version_number).notes.get("touched")
        if version_dates is None:
            return None
        changed_dates.update(map(date.fromisoformat, version_dates))
    return changed_dates


def build_date_filter(column: str, dates: set[date]) -> Column:
    """Build a predicate matching a date or timestamp column to ``dates``. Uses literals to allow row group skipping."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return (
        F.expr(f"CAST({column} AS DATE) IN ({date_literals})")
        if dates
        else F.lit(False)
    )


def _shift_dates(dates: set[date], day_offsets: range) -> set[date]:
    return {
        day + timedelta(n)
        for day in dates
        for n in day_offsets
        if date.min - day <= timedelta(n) <= date.max - day
    }


def read_trips_for_dates(
    fact_table: Table, version: Version, dates: set[date]
) -> DataFrame:
    """Read trips picked up on ``dates``, scanning only their month partitions and the small out-of-range partitions."""
    partitions = {
        relations.OUT_OF_RANGE_PARTITION,
        *(day.isoformat()[:7] for day in dates),
    }
    return fact_table.read(version.only_splits(partitions)).filter(
        build_date_filter("pickup_date", dates)
    )


def refresh_mart(
    warehouse: Warehouse,
    mart: Mart,
    full: bool = False,
    source: Relation = relations.FACT,
) -> None:
    """Incrementally refresh a mart from the trips in ``source``, recomputing only the affected dates.

    Each mart records the source version it was built from, so the next refresh catches up after a
    missed or failed one. Rows for other dates are left unchanged unless ``full`` is set.
    """
    fact_table = warehouse.table(source)
    mart_table = warehouse.table(mart.relation)
    fact_version = fact_table.latest()
    mart_version = mart_table.latest()
    metadata = {source.name: fact_version.number}
    changed_dates = (
        None
        if full
        else get_changed_dates(
            fact_table, mart_version.notes.get(source.name, 0), fact_version.number
        )
    )
    if changed_dates is None:
        mart_table.replace(
            mart.aggregate(fact_table.read(fact_version)), notes=metadata
        )
    elif changed_dates:
        stale_dates = _shift_dates(changed_dates, range(-mart.days_ahead, 1))
        trips = read_trips_for_dates(
            fact_table,
            fact_version,
            _shift_dates(stale_dates, range(mart.days_ahead + 1)),
        )
        is_stale = build_date_filter(mart.dated_by, stale_dates)
        months = {day.isoformat()[:7] for day in stale_dates}
        rows = (
            mart_table.read(mart_version.only(months))
            .filter(~is_stale)
            .unionByName(mart.aggregate(trips).filter(is_stale))
        )
        mart_table.append(rows, replacing=months, notes=metadata)


def refresh_marts(
    warehouse: Warehouse, marts: Sequence[Mart] = (DAILY_MART, HOURLY_MART), **options
) -> None:
    """Refresh multiple marts concurrently. See :func:`refresh_mart`."""
    run_concurrently(
        warehouse.spark,
        [partial(refresh_mart, warehouse, mart, **options) for mart in marts],
    )


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write each dataset to a ``dashboard_<name>`` table in the marts layer, and return them keyed by name.

    The marts are refreshed first so that all datasets reflect the same fact table version.
    """
    refresh_marts(warehouse)
    datasets = build_panels(*map(warehouse.read, relations.FACT_AND_MARTS))
    write_tasks = [
        partial(warehouse.store, relations.dashboard_relation(name), df)
        for name, df in datasets.items()
    ]
    return dict(
        zip(datasets, run_concurrently(warehouse.spark, write_tasks), strict=True)
    )
