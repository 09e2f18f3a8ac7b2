"""Build models one at a time in an isolated warehouse, testing each before building its downstream models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.city import AIRPORTS
from farehouse.models import relations
from farehouse.models.marts import DAILY_MART, HOURLY_MART
from farehouse.operators.frames import union_all
from farehouse.plans import build, load
from farehouse.plans.refresh import refresh_mart
from farehouse.quality.data_tests import (
    DataTest,
    DataTestsFailed,
    failed_tests,
    run_tests,
)
from farehouse.quality.suite import DATA_TESTS
from farehouse.storage.scratch import materialize
from farehouse.storage.table import create_empty_df
from farehouse.storage.warehouse import Warehouse

BUILD_REPORT = "model string, status string, row_count bigint, tests_failed bigint, failures bigint"


class BuildFailed(DataTestsFailed):
    """Raised when models fail their ``tests``. ``skipped`` lists the downstream models that were not built."""

    def __init__(self, tests: Sequence[str], skipped: Sequence[str]) -> None:
        super().__init__(tests)
        self.args = (f"{self}; skipped: {', '.join(skipped) or 'nothing'}",)
        self.skipped = tuple(skipped)


def build_and_test(
    target: Warehouse,
    raw_table: str,
    zones: str | DataFrame,
    airports: Sequence[str] = AIRPORTS,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataFrame:
    """Build and test the six models in ``target`` from ``raw_table``, which is not modified, and a zone list.

    A model that fails a test remains queryable, but its downstream models are skipped. Persists and returns a
    report covering every model. If any test fails, ``BuildFailed`` is raised after the report is persisted.
    """
    builders = {
        relations.STAGED_TRIPS.name: lambda: build.define_trips_view(target, raw_table),
        relations.STAGED_ZONES.name: lambda: build.define_zones_view(target),
        relations.ZONES.name: lambda: build.build_zones(target, airports),
        relations.FACT.name: lambda: build.build_fact(target),
        relations.DAILY_REVENUE.name: lambda: refresh_mart(
            target, DAILY_MART, full=True
        ),
        relations.HOURLY_DEMAND.name: lambda: refresh_mart(
            target, HOURLY_MART, full=True
        ),
    }
    load.load_zones(target, zones)
    built_models = {}
    passed_models = {relations.RAW_TRIPS.name}
    all_failures = []
    skipped_models = []
    report_dfs = [create_empty_df(target.spark, BUILD_REPORT)]
    for model in relations.MODELS:
        if not passed_models.issuperset(source.name for source in model.reads):
            skipped_models.append(model.name)
            report_dfs.append(
                target.spark.sql(f"SELECT '{model.name}' AS model, 'skipped' AS status")
            )
            continue
        builders[model.name]()
        built_models[model.name] = target.read(model)
        results = materialize(
            run_tests(
                built_models, [test for test in tests if test.model == model.name]
            )
        )
        all_failures += (model_failures := failed_tests(results))
        if not model_failures:
            passed_models.add(model.name)
        report_dfs.append(
            union_all(
                [
                    results,
                    built_models[model.name].selectExpr(
                        "count(*) AS row_count", "0L AS failures"
                    ),
                ]
            ).agg(
                F.lit(model.name).alias("model"),
                F.lit("failed" if model_failures else "passed").alias("status"),
                F.max("row_count").alias("row_count"),
                F.count_if(~F.col("passed")).alias("tests_failed"),
                F.sum("failures").alias("failures"),
            )
        )
    report = target.store(relations.BUILD_REPORT, union_all(report_dfs))
    if all_failures:
        raise BuildFailed(all_failures, skipped_models)
    return report
