"""Map Parquet file schemas to Spark read schemas and to SQL that losslessly converts rows to raw records."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farehouse.storage.catalog import identifier, literal

_PRECISION_BY_UNIT = {"s": 0, "ms": 3, "us": 6, "ns": 9}


class TypeMapping(NamedTuple):
    """A column's Spark read type and a function that builds the SQL to convert it to a record value."""

    data_type: DataType
    to_record: Callable[[str], str] = str


def _widen_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(arrow_type):
        return _widen_type(arrow_type.value_type)
    if isinstance(arrow_type, pa.BaseExtensionType):
        return _widen_type(arrow_type.storage_type)
    if (
        (pa.types.is_integer(arrow_type) and arrow_type != pa.uint64())
        or pa.types.is_null(arrow_type)
        or pa.types.is_duration(arrow_type)
    ):
        return pa.int64()
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit != "ns":
        return pa.timestamp("us", arrow_type.tz)
    return {
        pa.float32(): pa.float64(),
        pa.large_string(): pa.string(),
        pa.string_view(): pa.string(),
    }.get(arrow_type, arrow_type)


def normalize_schema(schema: pa.Schema) -> pa.Schema:
    """Sort columns and widen types that Spark's reader can upcast, so that compatible files share one schema."""
    if len(set(schema.names)) < len(schema.names):
        raise pa.ArrowInvalid(
            "two columns have the same name, and a record could keep only one"
        )
    return pa.schema(sorted((field.name, _widen_type(field.type)) for field in schema))


def requires_case_sensitivity(arrow_type: pa.DataType) -> bool:
    """Return whether any sibling fields, at any nesting level, have names that differ only in case."""
    fields = [arrow_type.field(i) for i in range(arrow_type.num_fields)]
    return len({field.name.lower() for field in fields}) < len(fields) or any(
        requires_case_sensitivity(f.type) for f in fields
    )


def _epoch_to_iso_sql(epoch_expr: str, unit: str) -> str:
    """Build SQL that formats an epoch value in ``unit`` as a full-precision ISO timestamp string."""
    precision = _PRECISION_BY_UNIT[unit]
    fraction = f"pmod({epoch_expr}, {10**precision})"
    whole_seconds = f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, ({epoch_expr} - {fraction}) div {10**precision})"
    return f"concat(string({whole_seconds}), '.', lpad({fraction}, {precision}, '0'))"


def _zoned_timestamp_sql(utc_expr: str, timezone: str) -> str:
    """Build SQL for a struct of a timestamp's local time (``wall_clock``), exact ``utc`` value and ``zone``."""
    local_expr = f"convert_timezone('UTC', {literal(timezone)}, CAST({utc_expr} AS timestamp_ntz))"
    return f"nvl2({utc_expr}, struct({local_expr} AS wall_clock, {utc_expr} AS utc, {literal(timezone)} AS zone), NULL)"


def _map_timestamp_type(arrow_type: pa.TimestampType) -> TypeMapping:
    """Map nanosecond timestamps to strings and time-zone-aware ones to structs, as a variant supports neither."""
    nanosecond_mapping = TypeMapping(
        LongType(), lambda expr: _epoch_to_iso_sql(expr, "ns")
    )
    mapping = (
        nanosecond_mapping
        if arrow_type.unit == "ns"
        else TypeMapping(TimestampNTZType())
    )
    return (
        TypeMapping(
            mapping.data_type,
            lambda expr: _zoned_timestamp_sql(mapping.to_record(expr), arrow_type.tz),
        )
        if arrow_type.tz
        else mapping
    )


def build_read_schema(fields: Sequence[pa.Field]) -> StructType:
    return StructType(
        [
            StructField(field.name, _map_arrow_type(field.type).data_type)
            for field in fields
        ]
    )


def build_record_sql(fields: Sequence[pa.Field], value_exprs: Sequence[str]) -> str:
    """Build SQL for a struct of ``fields`` from ``value_exprs``, typed according to :func:`build_read_schema`."""
    pairs = (
        f"{literal(field.name)}, {_map_arrow_type(field.type).to_record(expr)}"
        for field, expr in zip(fields, value_exprs)
    )
    return f"named_struct({', '.join(pairs)})"


def _map_nested_type(arrow_type: pa.DataType) -> TypeMapping:
    if pa.types.is_struct(arrow_type):

        def to_record(expr: str) -> str:
            return f"nvl2({expr}, {build_record_sql(arrow_type, [f'{expr}.{identifier(field.name)}' for field in arrow_type])}, NULL)"

        return TypeMapping(build_read_schema(arrow_type), to_record)
    if pa.types.is_map(arrow_type):
        key_mapping, item_mapping = _map_arrow_type(
            arrow_type.key_type
        ), _map_arrow_type(arrow_type.item_type)
        entry_lambda = f"entry -> struct(string({key_mapping.to_record('entry.key')}), {item_mapping.to_record('entry.value')})"
        data_type = MapType(key_mapping.data_type, item_mapping.data_type)
        return TypeMapping(
            data_type,
            lambda expr: f"map_from_entries(transform(map_entries({expr}), {entry_lambda}))",
        )
    item_mapping = _map_arrow_type(arrow_type.value_type)
    return TypeMapping(
        ArrayType(item_mapping.data_type),
        lambda expr: f"transform({expr}, item -> {item_mapping.to_record('item')})",
    )


def _map_arrow_type(arrow_type: pa.DataType) -> TypeMapping:
    """Map an Arrow type to Spark, falling back to binary for unsupported types."""
    arrow_type = _widen_type(arrow_type)
    if pa.types.is_nested(arrow_type):
        return _map_nested_type(arrow_type)
    if pa.types.is_timestamp(arrow_type):
        return _map_timestamp_type(arrow_type)
    if pa.types.is_time(arrow_type):
        return TypeMapping(
            LongType(),
            lambda expr: f"substring_index({_epoch_to_iso_sql(expr, arrow_type.unit)}, ' ', -1)",
        )
    if pa.types.is_decimal(arrow_type) and arrow_type.precision <= 38:
        return TypeMapping(DecimalType(arrow_type.precision, arrow_type.scale))
    primitive_types = {
        pa.bool_(): BooleanType(),
        pa.int64(): LongType(),
        pa.uint64(): DecimalType(20, 0),
        pa.float64(): DoubleType(),
        pa.string(): StringType(),
        pa.date32(): DateType(),
        pa.date64(): DateType(),
    }
    return TypeMapping(primitive_types.get(arrow_type, BinaryType()))
