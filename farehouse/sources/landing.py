"""Stage and list delivered trip files in the landing folder before they are loaded.

Tasks read and write the files directly, so the folder must be on storage shared by all executors.
"""

import hashlib
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.fields import FILE_MONTH_PATTERN
from farehouse.storage import files
from farehouse.storage.scratch import materialize, passing_scratch

# Matches characters that are invalid in a Hadoop path segment or hide a file from Spark, plus the escape character.
_UNSAFE_NAME_PATTERN = re.compile(r"[%/:\\\x00-\x1f]|\A[._]|_\Z")
_MAX_SEGMENT_BYTES = 220
# Prefix of the hashed placeholder for an empty or overlong name. A hidden sidecar file stores the original name.
_PLACEHOLDER_PREFIX = "%~"


class MissingMonthsError(Exception):
    """Raised when one or more requested months have no delivery."""


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _escape(file_name: str) -> str:
    """Encode a file name as a single, non-hidden path segment to prevent path traversal."""
    segment = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", file_name)
    has_valid_length = 0 < len(segment.encode()) <= _MAX_SEGMENT_BYTES
    return (
        segment
        if has_valid_length
        else _PLACEHOLDER_PREFIX + hashlib.sha256(file_name.encode()).hexdigest()
    )


def _unescape(filesystem: fs.FileSystem, root: str, segment: str) -> str:
    if not segment.startswith(_PLACEHOLDER_PREFIX):
        return unquote(segment)
    with filesystem.open_input_stream(posixpath.join(root, f".{segment}")) as stream:
        return stream.readall().decode()


def _write_atomically(
    filesystem: fs.FileSystem, root: str, segment: str, content: bytes | pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it, so that a failed task never exposes a partial file."""
    temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, posixpath.join(root, segment))


def _write_files(deliveries: DataFrame, folder: str, prefix: Column) -> DataFrame:
    folder = files.qualify_path(deliveries.sparkSession, folder)
    files.make_folder(deliveries.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for batch in batches:
            paths = [
                name_prefix.as_py() + _escape(name.as_py())
                for name_prefix, name in zip(batch["prefix"], batch["file_name"])
            ]
            for path, name, content in zip(paths, batch["file_name"], batch["content"]):
                if path.startswith(_PLACEHOLDER_PREFIX):
                    _write_atomically(
                        filesystem, root, f".{path}", name.as_py().encode()
                    )
                _write_atomically(filesystem, root, path, content.as_buffer())
            yield batch.select(
                ["file_name", "delivered_at", "size_bytes"]
            ).append_column("path", pa.array(paths, pa.string()))

    written_df = deliveries.select(
        "file_name",
        "delivered_at",
        "content",
        prefix.alias("prefix"),
        F.expr("bigint(length(content)) AS size_bytes"),
    ).mapInArrow(
        write_batches,
        "file_name string, delivered_at timestamp_ntz, size_bytes bigint, path string",
    )
    return materialize(written_df.withColumn("folder", F.lit(folder)))


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name.

    The join keys are materialized first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the file contents.
    """
    latest_keys_df = materialize(
        deliveries.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    )
    return deliveries.join(latest_keys_df, ["file_name", "delivered_at"], "left_semi")


def file_month(file_name_col: str) -> Column:
    """Extract the month (yyyy-MM) from a file name column, or an empty string if there is no match."""
    return F.regexp_extract(file_name_col, FILE_MONTH_PATTERN, 0)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as deliveries, using the modification time as ``delivered_at``."""
    return spark.read.load(folder, "binaryFile").selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS delivered_at",
        "content",
    )


def require_months(deliveries: DataFrame, months: Sequence[str]) -> None:
    """Raise :class:`MissingMonthsError` if any of ``months`` has no delivery."""
    delivered_months = deliveries.select(file_month("file_name")).distinct().collect()
    if missing_months := sorted(
        set(months) - {month for (month,) in delivered_months if month}
    ):
        raise MissingMonthsError(
            f"nothing was delivered for {', '.join(missing_months)}"
        )


def stage_deliveries(
    deliveries: DataFrame, landing: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write the latest delivery of each file to the landing folder, overwriting any file of the same name.

    ``months`` (yyyy-MM) filters files by the month in their name; the default is all files.
    Returns the staged files with the same schema as :func:`list_landing`.
    """
    if months is not None:
        deliveries = deliveries.filter(file_month("file_name").isin(list(months)))
    return _write_files(latest_deliveries(deliveries), landing, F.lit(""))


def archive_deliveries(deliveries: DataFrame, archive_folder: str) -> DataFrame:
    """Like :func:`stage_deliveries`, but write every delivery, prefixing its name with the delivery timestamp."""
    timestamp = F.regexp_replace(F.col("delivered_at").cast("string"), r"\D", "")
    return _write_files(deliveries, archive_folder, F.concat(timestamp, F.lit("_")))


def _list_files(
    folder: str, _trigger: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(root))
    visible_files = [
        entry
        for entry in entries
        if entry.is_file and not re.search(r"\A[._]|\._COPYING_\Z", entry.base_name)
    ]
    names = [_unescape(filesystem, root, entry.base_name) for entry in visible_files]
    if duplicate_names := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"{folder} holds more than one file for each of {duplicate_names}"
        )
    yield pa.record_batch(
        {
            "file_name": pa.array(names, pa.string()),
            "delivered_at": pa.array(
                [entry.mtime for entry in visible_files], pa.timestamp("us", "UTC")
            ),
            "size_bytes": pa.array([entry.size for entry in visible_files], pa.int64()),
            "path": pa.array([entry.base_name for entry in visible_files], pa.string()),
        }
    )


def list_landing(spark: SparkSession, landing: str) -> DataFrame:
    """List visible files with their ``file_name``, ``delivered_at``, ``size_bytes`` and ``path`` within ``folder``.

    Spark's file sources skip empty files, which the load report must include, so an executor writes
    the listing to a scratch table instead. Files whose names differ only by percent-encoding are rejected
    because their trips would have duplicate keys.
    """
    folder = files.qualify_path(spark, landing)
    schema = "file_name string, delivered_at timestamp, size_bytes bigint, path string"
    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_files, folder), schema
    )
    local_time = F.col("delivered_at").cast("timestamp_ntz")
    return materialize(
        listing_df.withColumns({"delivered_at": local_time, "folder": F.lit(folder)})
    )


def poll_landing(spark: SparkSession, landing: str, journal: str) -> DataFrame:
    """Append new deliveries to the ``journal`` folder and return the whole journal as a stream.

    Deliveries are keyed by file name and modification time, so an overwritten file is emitted again.
    """
    files.make_folder(spark, journal)
    with passing_scratch(spark):
        listing_df = list_landing(spark, landing)
        journal_df = spark.read.schema(listing_df.schema).parquet(journal)
        listing_df.join(
            journal_df, ["file_name", "delivered_at"], "left_anti"
        ).write.mode("append").parquet(journal)
    return spark.readStream.schema(listing_df.schema).parquet(journal)


def watch_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Stream files as they arrive in the landing folder, with the same schema as :func:`list_landing`.

    Intended for long-running jobs. Unlike :func:`poll_landing`, it emits each file name only once and
    skips empty files.
    """
    folder = files.qualify_path(spark, landing)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        spark.readStream.load(folder, "binaryFile", schema)
        .withColumn("path", F.substring_index("path", "/", -1))
        .select(
            F.expr(
                "ifnull(try_url_decode(replace(path, '+', '%2B')), path) AS file_name"
            ),
            F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
            F.col("length").alias("size_bytes"),
            "path",
            F.lit(folder).alias("folder"),
        )
    )
