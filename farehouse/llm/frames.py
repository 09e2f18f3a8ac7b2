"""Spark utilities shared by the operators: Arrow UDF columns, joins, materialisation and partition sizing."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farehouse.llm.arrays import counts_to_offsets, run_starts
from farehouse.storage.scratch import materialize

SLICE_BYTES = 1 << 20

# Fixed overhead per row, so that slices of empty strings are also bounded.
_ROW_BYTES = 128
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a string or list array into slices of about ``size`` bytes or elements to limit working memory."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(
        run_starts(counts_to_offsets(lengths + _ROW_BYTES)[:-1] // size)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[str | Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF.

    ``func`` receives one Arrow array per input, sliced so that the first holds about ``slice_bytes``, and returns
    one array per output column. All other columns stay in the JVM, where unused ones are pruned from the scan.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices(columns[0], slice_bytes):
                results = func(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values).cast(field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic to prevent predicate pushdown on the new columns, which would evaluate the UDF twice.
    udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    df = df.withColumn(result_col, udf(F.struct(*inputs)))
    return df.withColumns(
        {field: F.col(result_col)[field] for field in output_schema.names}
    ).drop(result_col)


def with_lookup(
    df: DataFrame, keys: dict[str, Column], lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` as struct ``name``, null if unmatched. ``keys`` maps its columns to join expressions."""
    struct_df = lookup_df.select(F.struct("*").alias(name))
    return df.join(
        struct_df, [key == F.col(name)[column] for column, key in keys.items()], "left"
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, num_blocks: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    The ids are broadcast as a Bloom filter of at most ``num_blocks`` 64-bit words, regardless of their count. With up
    to four ids per block, the false positive rate is under 1%. Follow with an exact join to remove false positives.
    """
    hash_sql = "xxhash64(bigint(doc_id))"
    block_index = F.expr(f"pmod({hash_sql} >> 24, {num_blocks})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    block_col = unique_column_name(docs, "block")
    bits_col = unique_column_name(docs, "bits")
    bloom_df = F.broadcast(
        ids.groupBy(block_index.alias(block_col)).agg(F.bit_or(bitmask).alias(bits_col))
    )
    join_condition = [
        block_index == F.col(block_col),
        bitmask.bitwiseAND(F.col(bits_col)) == bitmask,
    ]
    return docs.join(bloom_df, join_condition, "left_semi"), docs.join(
        bloom_df, join_condition, "left_anti"
    )


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: str, having: str = "true"
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and join them back to each row, keeping only groups that satisfy ``having``.

    A plain join would send a hot key to a single task, and Spark cannot split a skewed join against an aggregate. Rows
    are therefore salted into 64 buckets (``lane``) by ``doc_id``, and each group's aggregates are replicated per salt
    it uses. Both sides are then reshuffled, which also lets adaptive query execution split any bucket still too large.
    """
    salted_df = df.withColumn("lane", F.expr("int(xxhash64(doc_id) & 63)"))
    agg_df = (
        salted_df.groupBy(key)
        .agg(*map(F.expr, (*aggregates, "bit_or(shiftleft(1L, lane)) AS lanes")))
        .where(having)
    )
    used_salts = F.expr(
        "explode(filter(sequence(0, 63), lane -> bit_get(lanes, lane) = 1))"
    )
    return salted_df.join(agg_df.withColumn("lane", used_salts), [key, "lane"]).drop(
        "lane", "lanes"
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared scratch storage and let executors clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, with a minimum of 1."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def to_numpy_columns(
    table: pa.Table | pa.RecordBatch, *column_names: str
) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in column_names]
