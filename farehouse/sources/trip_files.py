"""Read Parquet trip files of any schema as raw records with file and row lineage.

``spark.read.parquet`` requires one schema for all files and, when ignoring corrupt files, silently keeps rows read
before the corruption. A raw load must ingest each file with its own schema, in full or not at all. A first pass
therefore validates the files and records their layouts (normalized schemas); Spark then scans the valid files by layout.
"""

import math
import posixpath
import re
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farehouse.operators.frames import union_all
from farehouse.session import (
    PARALLEL_LISTING_THRESHOLD,
    read_paths,
    run_concurrently,
    with_settings,
)
from farehouse.sources.file_layouts import (
    normalize_schema,
    requires_case_sensitivity,
    build_read_schema,
    build_record_sql,
)
from farehouse.sources.landing import resolve_filesystem
from farehouse.storage.catalog import literal
from farehouse.storage.scratch import materialize
from farehouse.storage.table import create_empty_df

RAW_SCHEMA = (
    "src variant, source_file string, source_row_number bigint, loaded_at timestamp_ntz"
)

# Target input size per validation task. Larger files are split across tasks by row group.
SLICE_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 256 * 1024
_BATCH_ROWS = 16_384

# Building records costs far more than opening a file. Spark's defaults would pack the largest files into one task,
# producing one oversized raw file that becomes a straggler in every downstream scan.
_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(8 << 20),
    "spark.sql.files.openCostInBytes": str(16 << 10),
}

_INSPECTION_SCHEMA = pa.schema(
    {
        "row_count": pa.int64(),
        "layout": pa.binary(),
        "columns": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


class StorageReadError(Exception):
    """Raised when a read fails in the storage layer, which does not imply that the file is corrupt."""


class _StorageErrorWrapper:
    """Stream wrapper that raises I/O failures as :class:`StorageReadError` to distinguish them from decoding errors."""

    closed = False

    def __init__(self, stream: pa.NativeFile) -> None:
        self.read = partial(self._call, stream.read)
        self.seek = partial(self._call, stream.seek)
        self.tell = partial(self._call, stream.tell)

    @staticmethod
    def _call(method, *args):
        try:
            return method(*args)
        except Exception as error:
            raise StorageReadError(str(error)) from error


def _inspect_slice(file_slice: dict, stream: pa.NativeFile) -> dict:
    try:
        parquet_file = pq.ParquetFile(
            _StorageErrorWrapper(stream),
            coerce_int96_timestamp_unit="us",
            page_checksum_verification=True,
        )
        layout, row_count = normalize_schema(parquet_file.schema_arrow), 0
        for row_group in range(
            file_slice["slice"], parquet_file.num_row_groups, file_slice["slices"]
        ):
            row_count += sum(
                map(
                    len,
                    parquet_file.iter_batches(
                        _BATCH_ROWS, [row_group], use_threads=False
                    ),
                )
            )
    except MemoryError:
        raise
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        return {"error": f"{type(error).__name__}: {error}"}
    return {
        "row_count": row_count,
        "layout": layout.serialize().to_pybytes(),
        "columns": layout.names,
    }


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.NativeFile]]:
    resolved_folders = {
        folder: resolve_filesystem(folder)
        for folder in batch["folder"].unique().to_pylist()
    }
    for file_slice in batch.to_pylist():
        filesystem, root = resolved_folders[file_slice["folder"]]
        with filesystem.open_input_file(
            posixpath.join(root, file_slice["path"])
        ) as stream:
            yield file_slice, stream


def _inspect_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = pa.RecordBatch.from_pylist(
            [_inspect_slice(*open_slice) for open_slice in _opened(batch)],
            _INSPECTION_SCHEMA,
        )
        yield pa.RecordBatch.from_arrays(
            batch.columns + results.columns,
            batch.schema.names + _INSPECTION_SCHEMA.names,
        )


def inspect_files(files_df: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Validate each staged file by decoding it once, and append the results as columns.

    Valid files get a ``row_count``, ``layout`` and sorted ``columns``; files that fail to decode get only an ``error``.
    Storage errors fail the task instead, so that Spark retries it.
    """
    file_count, total_cost_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)
    ).first()
    min_partitions = min(
        math.ceil(file_count / PARALLEL_LISTING_THRESHOLD),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    slices_df = (
        files_df.withColumn(
            "slices", F.greatest(F.ceil(F.col("size_bytes") / slice_bytes), F.lit(1))
        )
        .withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
        .repartition(
            max(math.ceil((total_cost_bytes or 1) / SLICE_BYTES), min_partitions)
        )
    )
    is_valid = F.min("error").isNull()
    return materialize(
        slices_df.mapInArrow(
            _inspect_slices,
            StructType([*slices_df.schema, *from_arrow_schema(_INSPECTION_SCHEMA)]),
        )
        .groupBy(files_df.columns)
        .agg(
            F.when(is_valid, F.sum("row_count")).alias("row_count"),
            F.when(is_valid, F.first("layout")).alias("layout"),
            F.when(is_valid, F.first("columns")).alias("columns"),
            F.min("error").alias("error"),
        )
    )


def _scan_files(
    spark: SparkSession,
    keys: Collection[str] | None,
    layout: pa.Schema,
    folder: str,
    paths: list[str],
) -> DataFrame:
    fields = [field for field in layout if keys is None or field.name in keys]
    glob_escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{path}") for path in paths
    ]
    df = read_paths(spark, build_read_schema(fields), glob_escaped_paths)
    value_cols = [f"value_{i}" for i in range(len(fields))]
    metadata = df.metadataColumn("_metadata")
    return (
        df.select("*", metadata.row_index, metadata.file_name)
        .toDF(*value_cols, "row_index", "name")
        .selectExpr(
            f"to_variant_object({build_record_sql(fields, value_cols)}) AS src",
            "row_index + 1 AS source_row_number",
            f"{literal(folder)} AS folder",
            # Spark returns the file name URI-encoded.
            "if(contains(name, '%'), url_decode(replace(name, '+', '%2B')), name) AS path",
        )
    )


def read_records(
    inspected_df: DataFrame, keys: Collection[str] | None = None
) -> DataFrame:
    """Read valid files as raw records (a variant ``src`` plus lineage columns), with one scan per layout.

    ``inspected_df`` is the output of :func:`inspect_files` plus a ``loaded_at`` column. Field names are
    preserved exactly. All fields are included unless ``keys`` selects a subset.
    """
    spark, loadable_df = inspected_df.sparkSession, inspected_df.where("row_count > 0")
    layout_rows = (
        loadable_df.groupBy("layout", "folder").agg(F.collect_set("path")).collect()
    )
    file_groups = [
        (pa.ipc.read_schema(pa.py_buffer(layout)), folder, paths)
        for layout, folder, paths in layout_rows
    ]
    if not file_groups:
        return create_empty_df(spark, RAW_SCHEMA)
    settings = (
        dict(_SCAN_SETTINGS)
        if sum(len(paths) for _, _, paths in file_groups) > PARALLEL_LISTING_THRESHOLD
        else {}
    )
    if any(
        requires_case_sensitivity(pa.struct(layout)) for layout, _, _ in file_groups
    ):
        settings["spark.sql.caseSensitive"] = "true"
    if settings:
        spark = with_settings(spark, settings)
    records_df = union_all(
        run_concurrently(
            spark, [partial(_scan_files, spark, keys, *group) for group in file_groups]
        )
    )
    with_lineage_df = records_df.join(
        loadable_df.select("folder", "path", "file_name", "loaded_at"),
        ["folder", "path"],
    )
    return with_lineage_df.selectExpr(
        "src", "file_name AS source_file", "source_row_number", "loaded_at"
    )
