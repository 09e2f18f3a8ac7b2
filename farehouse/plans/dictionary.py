"""Build a data dictionary from catalog metadata for every column of the raw table and the models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from farehouse.models import relations
from farehouse.operators.frames import union_all
from farehouse.quality.data_tests import DataTest
from farehouse.quality.suite import DATA_TESTS
from farehouse.storage.catalog import literal
from farehouse.storage.warehouse import Relation, Warehouse, normalize_layer_name


def _name_list_literal(names: Iterable[str]) -> str:
    return literal(",".join(sorted(set(names))))


def _comment_literal(comment: str | None) -> str:
    return literal(comment) if comment else "string(NULL)"


def _entries(
    warehouse: Warehouse, relation: Relation, tests: Sequence[DataTest]
) -> DataFrame:
    table_name = warehouse.sql_name(relation)
    df = warehouse.spark.table(table_name)
    relation_tests = [test for test in tests if test.model == relation.name]
    column_structs = (
        f"struct({literal(column.name)} AS column_name, {position} AS column_position,"
        f" {_name_list_literal(test.kind for test in relation_tests if test.column == column.name)} AS tests,"
        f" {_comment_literal(column.metadata.get('comment'))} AS column_description)"
        for position, column in enumerate(df.schema, 1)
    )
    return (
        df.selectExpr("count(*) AS row_count")
        .selectExpr("row_count", f"inline(array({', '.join(column_structs)}))")
        .selectExpr(
            f"{literal(relation.name)} AS relation",
            "column_name",
            f"{literal(normalize_layer_name(relation.layer))} AS layer",
            "column_position",
            "row_count",
            f"{_name_list_literal(source.name for source in relation.reads)} AS depends_on",
            "tests",
            f"{_comment_literal(warehouse.spark.catalog.getTable(table_name).description)} AS relation_description",
            "column_description",
        )
    )


def publish_dictionary(
    warehouse: Warehouse, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Persist and return one row per column with descriptions, tests, and its relation's row count and dependencies."""
    entries = (
        _entries(warehouse, relation, tests)
        for relation in relations.DOCUMENTED_RELATIONS
    )
    return warehouse.store(relations.DATA_DICTIONARY, union_all(entries))
