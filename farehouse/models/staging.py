"""Staging: rename and cast the loaded columns, filter out invalid trips and add the trip key."""

from pyspark.sql import DataFrame

from farehouse.functions.numbers import round_to_bigint
from farehouse.functions.records import JsonRecords, VariantRecords, is_unconvertible
from farehouse.sources.fields import FILE_KEYS, LINEAGE_COLUMNS, TRIP_FIELDS

# Inclusive range checks for a plausible trip. Null and NaN do not pass.
_PLAUSIBLE_DISTANCE = "trip_distance BETWEEN 0 AND 100"
_PLAUSIBLE_TOTAL = "total_amount BETWEEN 0 AND 1000"

IS_VALID = f"pickup_at < dropoff_at AND {_PLAUSIBLE_DISTANCE} AND {_PLAUSIBLE_TOTAL}"
IS_REJECTED = f"({IS_VALID}) IS NOT TRUE"

# IS_REJECTED as individual rules. Each predicate is true if a row violates the rule, and is never null.
REJECTION_RULES = {
    "missing_pickup": "pickup_at IS NULL",
    "missing_dropoff": "dropoff_at IS NULL",
    "time_order": "(pickup_at >= dropoff_at) IS TRUE",
    "distance_range": f"({_PLAUSIBLE_DISTANCE}) IS NOT TRUE",
    "total_range": f"({_PLAUSIBLE_TOTAL}) IS NOT TRUE",
}

TRIP_ID = "md5(concat_ws('|', ifnull(source_file, ''), ifnull(string(source_row_number), '')))"


def _build_cast_projections(raw_df: DataFrame, strict: bool) -> list[list[str]]:
    """Build the sequence of projections that parses raw records (JSON strings or variants) into typed columns."""
    parser = (
        JsonRecords(FILE_KEYS)
        if dict(raw_df.dtypes)["src"] == "string"
        else VariantRecords()
    )
    helper_projections = [["*", helper] for helper in parser.helper_columns]
    cast_exprs = [
        f"{parser.value(field.key, field.data_type)} AS {field.name}"
        for field in TRIP_FIELDS
    ]
    passthrough = [
        *LINEAGE_COLUMNS,
        *(name for name in raw_df.columns if name not in ("src", *LINEAGE_COLUMNS)),
    ]
    if not strict:
        return [*helper_projections, [*cast_exprs, *passthrough]]
    error_clauses = " ".join(
        f"WHEN {is_unconvertible(parser, field.key, field.data_type)} THEN raise_error(concat_ws(' ',"
        f" '{field.key} is no {field.data_type} in', source_file, 'row', string(source_row_number)))"
        for field in TRIP_FIELDS
    )
    validated_struct = (
        f"CASE {error_clauses} ELSE struct({', '.join(cast_exprs)}) END AS trip"
    )
    # Unpacking with a generator blocks predicate pushdown, so later filters cannot drop a row before it is checked.
    return [
        *helper_projections,
        [validated_struct, *passthrough],
        ["inline(array(trip))", *passthrough],
    ]


def parse_raw_records(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw records into trip fields and lineage columns, without filtering. Extra columns pass through.

    Keys are case-sensitive, and a missing key yields null. A value that cannot be cast also yields null,
    unless ``strict`` is set: then it fails the query, even in a row that validation would drop.
    """
    for projection in _build_cast_projections(df, strict):
        df = df.selectExpr(*projection)
    return df


def rename_to_staging_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of flat input rows from lowercase file keys to their staging names."""
    staging_names = {field.key.lower(): field.name for field in TRIP_FIELDS}
    return df.toDF(*(staging_names.get(name, name) for name in df.columns))


def cast_flat_rows(df: DataFrame) -> DataFrame:
    """Rename and cast flat input rows to the staging schema, as :func:`parse_raw_records` does for raw records."""
    renamed_df = rename_to_staging_columns(df)
    bigint_columns = {
        field.name for field in TRIP_FIELDS if field.data_type == "bigint"
    }
    columns_to_round = [
        name
        for name, data_type in renamed_df.dtypes
        if name in bigint_columns and data_type == "double"
    ]
    return renamed_df.withColumns(
        {name: round_to_bigint(name) for name in columns_to_round}
    )


def clean_trips(typed_df: DataFrame) -> DataFrame:
    """Filter to valid rows and add ``trip_id``. Duplicates and older versions are kept."""
    return typed_df.filter(IS_VALID).selectExpr(f"{TRIP_ID} AS trip_id", "*")


def staging_query(raw_df: DataFrame, table_name: str, strict: bool = False) -> str:
    """Return view SQL over ``table_name`` equivalent to ``clean_trips(parse_raw_records(raw_df, strict))``."""
    source = table_name
    for projection in _build_cast_projections(raw_df, strict):
        source = f"(SELECT {', '.join(projection)} FROM {source})"
    return f"SELECT {TRIP_ID} AS trip_id, * FROM {source} WHERE {IS_VALID}"
