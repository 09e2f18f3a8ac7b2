"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 5

# Spark lists up to this many paths on the driver without launching a job.
PARALLEL_LISTING_THRESHOLD = 32
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()


def spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library does not require any specific settings."""
    return (
        SparkSession.builder.appName("farehouse")
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``settings``. The original session is unaffected."""
    new_session = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        **settings,
    }.items():
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def read_paths(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or directories.

    Parallel file listing uses one task per core instead of one per path, unless the session configures it.
    """
    read_parquet = spark.read.schema(schema).parquet
    if len(paths) <= PARALLEL_LISTING_THRESHOLD:
        return read_parquet(*paths)
    with _LISTING_LOCK:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            return read_parquet(*paths)
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            return read_parquet(*paths)
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent jobs concurrently to improve executor utilization.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
