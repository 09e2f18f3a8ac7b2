"""Declarative data tests: not null, unique, accepted values, accepted range and relationships.

All tests on a model except ``unique`` share one scan, and all models share one query, so a failed
test never prevents another from running. Nulls pass every test except ``not_null``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import union_all
from farehouse.storage.scratch import materialize
from farehouse.storage.table import create_empty_df

_TEST_KEY = ("model", "test", "column_name")

# These test types count distinct failing values; the others count failing rows.
_COUNTED_BY_VALUE = ("unique", "accepted_values")


@dataclass(frozen=True)
class DataTest:
    """A test on a single model column. Create instances with the factory functions below.

    Attributes:
        offends: predicate that is true when a value fails the test.
        parent: the referenced model and column for a referential integrity test.
    """

    model: str
    kind: str
    column: str
    offends: Callable[[Column], Column] | None = None
    parent: tuple[str, str] | None = None


def not_null(model: str, *columns: str) -> list[DataTest]:
    """Create a not-null test for each column."""
    return [DataTest(model, "not_null", column, offends=F.isnull) for column in columns]


def unique(model: str, column: str) -> DataTest:
    """Create a test that the column has no duplicate values."""
    return DataTest(model, "unique", column)


def accepted_values(model: str, column: str, values: Sequence) -> DataTest:
    """Create a test that every value exactly matches one of ``values``."""
    return DataTest(
        model,
        "accepted_values",
        column,
        offends=lambda value: ~value.isin(list(values)),
    )


def accepted_range(
    model: str,
    column: str,
    min_value: float,
    max_value: float,
    nan_passes: bool = False,
) -> DataTest:
    """Create a test that every value is between ``min_value`` and ``max_value``, inclusive."""

    def is_out_of_range(value: Column) -> Column:
        return ~(
            value.between(min_value, max_value) | (F.isnan(value) & F.lit(nan_passes))
        )

    return DataTest(model, "accepted_range", column, is_out_of_range)


def relationships(
    model: str, column: str, parent_model: str, parent_column: str
) -> DataTest:
    """Create a referential integrity test that every value exists in the parent column."""
    return DataTest(
        model, "relationships", column, parent=(parent_model, parent_column)
    )


class DataTestsFailed(Exception):
    """Raised when a run fails its data tests. ``tests`` holds the names of the failed tests."""

    def __init__(self, tests: Sequence[str]) -> None:
        super().__init__(f"{len(tests)} data tests failed: {', '.join(tests)}")
        self.tests = tuple(tests)


def _test_label_sql(test: DataTest) -> str:
    return f"'{test.model}' AS model, '{test.kind}' AS test, '{test.column}' AS column_name"


def _failure_struct(test: DataTest) -> Column:
    return F.expr(f"struct({_test_label_sql(test)}, string({test.column}) AS value)")


def _with_failure_context(failures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten ``failure`` and add the source file and JSON record. Spark prunes these columns when they are unused."""
    return failures.selectExpr(
        "failure.*",
        "source_file" if "source_file" in columns else "string(NULL) AS source_file",
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')) AS record",
    )


def _find_model_failures(
    models: Mapping[str, DataFrame], model: str, tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row for each combination of a model row and a test that it fails."""
    df, failure_exprs = models[model], []
    for index, test in enumerate(tests):
        value = F.col(test.column)
        if test.parent:
            (parent_model, parent_column), join_key = test.parent, f"parent_{index}"
            parent_keys = (
                models[parent_model]
                .select(F.col(parent_column).alias(join_key))
                .distinct()
            )
            df = df.join(parent_keys, value == F.col(join_key), "left")
            is_failure = value.isNotNull() & F.isnull(join_key)
        else:
            is_failure = test.offends(value)
        failure_exprs.append(F.when(is_failure, _failure_struct(test)))
    failures = df.filter(F.coalesce(*failure_exprs).isNotNull()).withColumn(
        "failure", F.explode(F.array(failure_exprs))
    )
    return _with_failure_context(
        failures.filter("failure IS NOT NULL"), models[model].columns
    )


def _find_row_failures(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> list[DataFrame]:
    tests_by_model: dict[str, list[DataTest]] = {}
    for test in tests:
        if test.kind != "unique":
            tests_by_model.setdefault(test.model, []).append(test)
    return [
        _find_model_failures(models, model, model_tests)
        for model, model_tests in tests_by_model.items()
    ]


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in ``column``.

    Strings are prefiltered by duplicate hash. Hashes are cheaper to shuffle, and few or no strings remain to count.
    """
    values = df.select(column).dropna()
    if values.dtypes[0][1] == "string":
        hashed = values.withColumn("value_hash", F.xxhash64(column))
        duplicate_hashes = materialize(
            hashed.groupBy("value_hash").count().filter("count > 1")
        )
        values = hashed.join(duplicate_hashes, "value_hash", "left_semi")
    return values.groupBy(column).count().filter("count > 1").select(column)


def run_tests(models: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Run the tests and return one row per test with its ``failures`` count and ``passed`` flag."""
    spark = next(iter(models.values())).sparkSession
    if not tests:
        return create_empty_df(
            spark,
            "model string, test string, column_name string, failures bigint, passed boolean",
        )
    uniqueness_failures = [
        _find_duplicate_values(models[test.model], test.column)
        .withColumn("failure", _failure_struct(test))
        .select("failure.*")
        for test in tests
        if test.kind == "unique"
    ]
    failure_counts = (
        union_all(_find_row_failures(models, tests) + uniqueness_failures)
        .groupBy(*_TEST_KEY, "value")
        .agg(
            F.when(F.col("test").isin(*_COUNTED_BY_VALUE), 1)
            .otherwise(F.count("*"))
            .alias("failures")
        )
    )
    # Seed every test with a zero count so that passing tests also appear in the report.
    zero_counts_sql = ", ".join(
        f"struct({_test_label_sql(test)}, 0L AS failures)" for test in tests
    )
    return (
        union_all(
            [spark.sql(f"SELECT inline(array({zero_counts_sql}))"), failure_counts]
        )
        .groupBy(*_TEST_KEY)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def failing_rows(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return every failing row with its test, the failing ``value``, its ``source_file`` and the ``record`` as JSON."""

    def find_duplicate_rows(test: DataTest) -> DataFrame:
        df = models[test.model]
        # Materialize the duplicate values so Spark knows their size and can broadcast a small set
        # instead of shuffling the model.
        duplicates = df.join(
            materialize(_find_duplicate_values(df, test.column)),
            test.column,
            "left_semi",
        )
        return _with_failure_context(
            duplicates.withColumn("failure", _failure_struct(test)), df.columns
        )

    return union_all(
        _find_row_failures(models, tests)
        + [find_duplicate_rows(test) for test in tests if test.kind == "unique"]
    )


def summarize_failures(failures: DataFrame) -> DataFrame:
    """Count :func:`failing_rows` by test and value, including the first source file by name for debugging."""
    return failures.groupBy(*_TEST_KEY, "value").agg(
        F.count("*").alias("row_count"), F.min("source_file").alias("first_source_file")
    )


def failed_tests(report: DataFrame) -> list[str]:
    """Return the sorted names of the failed tests in a :func:`run_tests` report."""
    failed = report.filter("NOT passed").select(*_TEST_KEY).collect()
    return sorted(f"{test}({model}.{column})" for model, test, column in failed)
