"""Quality gate that a warehouse build must pass before its run summary is published."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.numbers import exceeds_percent
from farehouse.models import relations
from farehouse.operators.frames import union_all
from farehouse.quality.data_tests import (
    DataTest,
    DataTestsFailed,
    failed_tests,
    failing_rows,
    run_tests,
)
from farehouse.quality.reconciliation import count_stale_dates
from farehouse.quality.suite import DATA_TESTS, range_tests
from farehouse.reports.summary import run_summary
from farehouse.storage.warehouse import Warehouse

_DATA_TESTS = "data_tests"


@dataclass(frozen=True)
class SanityChecks:
    """Range and mart reconciliation checks that a release must pass in addition to the data tests.

    Attributes:
        ranges: range tests on the fact table, keyed by check name.
        allowed_percent: maximum percentage of trips that may fail each range test.
        revenue_tolerance: maximum revenue difference per date between a mart and the fact table.
    """

    ranges: dict[str, DataTest] = field(default_factory=range_tests)
    allowed_percent: float = 3
    revenue_tolerance: float = 0.005


def _read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {model.name: warehouse.read(model) for model in relations.MODELS}


def check_models(
    warehouse: Warehouse, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Run all data tests on the stored models, then store and return the report."""
    return warehouse.store(
        relations.TEST_REPORT, run_tests(_read_models(warehouse), tests)
    )


def store_failures(
    warehouse: Warehouse, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Store and return the model rows that fail a data test, so that they can be traced to their source."""
    return warehouse.store(
        relations.TEST_FAILURES, failing_rows(_read_models(warehouse), tests)
    )


def check_release(warehouse: Warehouse, checks: SanityChecks) -> DataFrame:
    """Run all release checks, then store and return one row per range test, one per mart and one for the data tests."""
    fact, daily, hourly = map(warehouse.read, relations.FACT_AND_MARTS)
    test_status = warehouse.read(relations.TEST_REPORT).selectExpr(
        f"least(count_if(NOT passed), 1) AS {_DATA_TESTS}"
    )
    results = [
        counts.unpivot([], counts.columns, "check_name", "failures").withColumn(
            "passed", F.col("failures") == 0
        )
        for counts in (
            test_status,
            count_stale_dates(fact, daily, hourly, checks.revenue_tolerance),
        )
    ]
    if checks.ranges:
        failure_counts = (
            F.count_if(test.offends(F.col(test.column))).alias(name)
            for name, test in checks.ranges.items()
        )
        range_results = fact.agg(F.count("*").alias("trips"), *failure_counts).unpivot(
            "trips", None, "check_name", "failures"
        )
        results.append(
            range_results.withColumn(
                "passed", ~exceeds_percent("failures", "trips", checks.allowed_percent)
            )
        )
    return warehouse.store(relations.RELEASE_CHECKS, union_all(results).drop("trips"))


def summary_state(warehouse: Warehouse) -> str:
    """Return 'current' if the latest gate run published the summary, 'outdated' if an earlier one did, else 'none'."""
    if not warehouse.table(relations.RUN_SUMMARY).exists():
        return "none"
    return (
        "current"
        if warehouse.read(relations.RUN_SUMMARY).first().is_current
        else "outdated"
    )


def release_summary(
    warehouse: Warehouse, checks: SanityChecks | None = None
) -> DataFrame:
    """Store and return the run summary if the stored test report has no failures and ``checks`` pass.

    Otherwise raise ``DataTestsFailed``. Models are not rolled back, and any previous summary is kept
    with ``is_current`` set to false.
    """
    failed_names = failed_tests(warehouse.read(relations.TEST_REPORT))
    if checks:
        failed_checks = check_release(warehouse, checks).filter(
            f"NOT passed AND check_name != '{_DATA_TESTS}'"
        )
        failed_names += sorted(row.check_name for row in failed_checks.collect())
    if failed_names:
        summary_table = warehouse.table(relations.RUN_SUMMARY)
        if summary_table.exists():
            summary_table.replace(
                summary_table.read().withColumn("is_current", F.lit(False))
            )
        raise DataTestsFailed(failed_names)
    summary = run_summary(
        *map(warehouse.read, (relations.RAW_TRIPS, *relations.FACT_AND_MARTS))
    )
    return warehouse.store(
        relations.RUN_SUMMARY, summary.withColumn("is_current", F.lit(True))
    ).drop("is_current")
