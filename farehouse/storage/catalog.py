"""Register tables and views in the Spark catalog so that they can be queried with SQL."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class Description(NamedTuple):
    """A table or view comment, with optional column comments."""

    summary: str = ""
    columns: Mapping[str, str] = {}


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def columns_to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(location)}")


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    columns: Iterable[str],
    description: Description,
) -> None:
    """Create or replace a view with comments shown by ``DESCRIBE``. ``columns`` lists the query's output columns."""
    comments = {
        column: f" COMMENT {literal(text)}"
        for column, text in description.columns.items()
    }
    column_defs = ", ".join(
        identifier(column) + comments.get(column, "") for column in columns
    )
    column_clause = f"({column_defs})" if comments else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {column_clause} COMMENT {literal(description.summary)} AS {query}"
    )


def _partition_spec(folder: str) -> str:
    return f"PARTITION (table_folder = {literal(folder)})"


def _add_partitions(
    spark: SparkSession, table: str, root: str, folders: Collection[str]
) -> None:
    if folders:
        partitions = (
            f"{_partition_spec(folder)} LOCATION {literal(f'{root}/{folder}')}"
            for folder in folders
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")


def create_external_table(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    root: str,
    folders: Collection[str],
) -> None:
    """Register Parquet ``folders`` under ``root`` as an external table. Dropping it or a partition deletes no files."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_to_ddl(columns)}, table_folder string)"
        f" USING parquet PARTITIONED BY (table_folder) LOCATION {literal(root)}"
    )
    _add_partitions(spark, table, root, folders)


def has_partition(spark: SparkSession, table: str, folder: str) -> bool:
    return bool(
        spark.sql(f"SHOW PARTITIONS {table} {_partition_spec(folder)}").collect()
    )


def reuse_external_table(
    spark: SparkSession,
    old_table: str,
    new_table: str,
    root: str,
    added_folders: Collection[str],
    removed_folders: Collection[str],
) -> None:
    """Update only the changed partitions of the external table ``old_table``, then rename it to ``new_table``."""
    if removed_folders:
        spark.sql(
            f"ALTER TABLE {old_table} DROP IF EXISTS {', '.join(map(_partition_spec, removed_folders))}"
        )
    _add_partitions(spark, old_table, root, added_folders)
    spark.sql(f"ALTER TABLE {old_table} RENAME TO {new_table}")
