"""Audits of raw JSON records for schema drift, cast errors and key collisions that would affect staging."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.records import (
    JsonRecords,
    evaluate_once,
    is_unconvertible,
    parse_marked_entries,
    strip_string_marker,
    value_kind,
)
from farehouse.models.staging import IS_VALID, TRIP_ID, parse_raw_records
from farehouse.sources.fields import FILE_KEYS, LINEAGE_COLUMNS, TRIP_FIELDS, TRIP_KEY
from farehouse.storage.scratch import materialize

_EXPECTED_TYPES = {"timestamp_ntz": "timestamp", "double": "number", "bigint": "number"}


def _cast_error_sql(condition: str, field: str, expected_type: str) -> str:
    return f"if({condition}, struct('{field}' AS field, '{expected_type}' AS expected), NULL)"


def find_malformed_records(raw: DataFrame) -> DataFrame:
    """Return the distinct records that are not JSON objects or contain a value that cannot be cast.

    Each entry in ``errors`` holds the ``field``, its ``expected`` type and, for JSON strings, the ``bad_text``.
    """
    records = JsonRecords(FILE_KEYS)
    checks = [_cast_error_sql(records.is_broken, "$", "object")]
    for key, _, data_type in TRIP_FIELDS:
        if expected_type := _EXPECTED_TYPES.get(data_type):
            cast_failed = is_unconvertible(
                records, key, "double" if expected_type == "number" else data_type
            )
            checks.append(_cast_error_sql(cast_failed, key, expected_type))
    for helper_column in records.helper_columns:
        raw = raw.selectExpr("*", helper_column)
    malformed = (
        raw.selectExpr(
            *LINEAGE_COLUMNS,
            "src",
            evaluate_once(f"array_compact(array({', '.join(checks)}))", "faults"),
        )
        .filter("size(faults) > 0")
        .distinct()
    )
    # Reparse only the few malformed records, to distinguish strings from arrays, objects and booleans.
    field_entries = f"filter(map_entries(entries), entry -> {strip_string_marker('entry.key')} = fault.field)"
    bad_text = (
        strip_string_marker(f"try_element_at({field_entries}, -1).value")
        + " AS bad_text"
    )
    return malformed.selectExpr("*", parse_marked_entries("entries")).selectExpr(
        *LINEAGE_COLUMNS,
        "src",
        f"transform(faults, fault -> struct(fault.field, fault.expected, {bad_text})) AS errors",
    )


def detect_key_drift(raw: DataFrame) -> DataFrame:
    """Compute the count and share of each file's records by top-level key and value type.

    ``status`` is 'expected' for keys in ``FILE_KEYS``, 'case_variant' for keys that staging misses only
    because of case, and 'unknown' otherwise. If an object has duplicate keys, the last value is used.
    """
    objects = raw.selectExpr("source_file", parse_marked_entries("record")).filter(
        "record IS NOT NULL"
    )
    # A file has few distinct record schemas, so aggregate by schema before exploding the keys.
    value_types = F.expr(
        f"transform(map_values(record), value -> {value_kind('value')}) AS kinds"
    )
    schemas = materialize(
        objects.groupBy(
            "source_file", F.map_keys("record").alias("keys"), value_types
        ).count()
    )
    key_counts = (
        schemas.select("*", F.posexplode("keys").alias("position", "key"))
        .filter("position + array_position(reverse(keys), key) = size(keys)")
        .groupBy(
            "source_file",
            F.expr(f"{strip_string_marker('key')} AS field"),
            F.expr("kinds[position] AS value_kind"),
        )
        .agg(F.sum("count").alias("row_count"))
    )
    lowercase_field = F.translate(
        "field", string.ascii_uppercase, string.ascii_lowercase
    )
    status = (
        F.when(F.col("field").isin(*FILE_KEYS), "expected")
        .when(lowercase_field.isin([key.lower() for key in FILE_KEYS]), "case_variant")
        .otherwise("unknown")
    )
    return key_counts.join(
        schemas.groupBy("source_file").agg(F.sum("count").alias("file_rows")),
        "source_file",
    ).select(
        "source_file",
        "field",
        "value_kind",
        status.alias("status"),
        "row_count",
        F.expr("row_count / file_rows AS file_share"),
    )


def find_key_collisions(raw: DataFrame) -> DataFrame:
    """Find trip keys with multiple distinct valid records in their latest load. The fact table keeps only one.

    Missing row numbers are the usual cause. Records are compared by the SHA-256 hash of their raw text.
    """
    valid_records = parse_raw_records(
        raw.withColumn("record", F.unhex(F.sha2("src", 256)))
    ).filter(IS_VALID)
    by_load = (
        valid_records.groupBy(*LINEAGE_COLUMNS, "record")
        .count()
        .groupBy(*LINEAGE_COLUMNS)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_records"))
    )
    return (
        by_load.groupBy(*TRIP_KEY)
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.max(
                F.struct(F.isnull("loaded_at"), "loaded_at", "distinct_records")
            ).alias("last"),
        )
        .filter("last.distinct_records > 1")
        .selectExpr(
            f"{TRIP_ID} AS trip_id",
            "source_file",
            "last.loaded_at",
            "staged_rows",
            "last.distinct_records",
            "last.distinct_records - 1 AS lost_trips",
        )
    )
