"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_data_folder
from tillstream.scaling.joins import BROADCAST_BYTES_SETTING
from tillstream.session import session_settings

pytest.register_assert_rewrite("tests.compare")

# Without Hadoop's native library, Spark's default manager spawns a process per local checkpoint file.
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session with task retries and a non-UTC zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Tehran")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", _CHECKPOINT_FILE_MANAGER
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing three weeks of shop data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with several hundred rows per table, most of them edge cases."""
    return write_data_folder(tmp_path_factory.mktemp("awkward"), size=900)


@pytest.fixture(scope="session")
def scattered_dir(awkward_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Split each edge-case table into a directory of three part files, not ordered by time."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for source_path in Path(awkward_dir).glob("*.parquet"):
        table = pq.read_table(source_path)
        table_dir = output_dir / source_path.name
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], table_dir / f"part-{part}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["shop_dir", "awkward_dir"], ids=["shop", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the shop and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins by treating every lookup table as over the size threshold."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def narrow_streams(spark: SparkSession) -> Iterator[None]:
    """Use two state partitions instead of eight, for tests that run many small micro-batches."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
