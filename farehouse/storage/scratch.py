"""Scratch space on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farehouse.storage import files

_TEMP_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("passing_scratch")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a local session may leave that setting out; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = f"file:{tempfile.gettempdir()}"
    folder = files.make_temporary_folder(spark, scratch_root)
    _TEMP_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so that they do not accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _TEMP_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _TEMP_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            files.remove_own_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a scratch Parquet table and reading it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
