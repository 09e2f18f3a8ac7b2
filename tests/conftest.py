import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.session import spark_session
from farehouse.storage.warehouse import Warehouse
from tests import odd_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with a March DST transition, which must not affect any result."""
    session = spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A folder containing the sample tables plus edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), beside=samples / "sf0.01", **odd_rows.TABLES
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_scratch(spark, in_catalog=True)


@pytest.fixture
def trial_warehouses(monkeypatch: pytest.MonkeyPatch) -> list[Warehouse]:
    """Capture the temporary warehouses that queries create, so that a test can inspect their contents."""
    warehouses = []
    original_in_scratch = Warehouse.in_scratch

    def capture_warehouse(*args, **kwargs) -> Warehouse:
        warehouses.append(original_in_scratch(*args, **kwargs))
        return warehouses[-1]

    monkeypatch.setattr(Warehouse, "in_scratch", capture_warehouse)
    return warehouses


@pytest.fixture
def widest_stage(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum task count of any stage so far in the test."""
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count() -> int:
        stage_ids = (
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
