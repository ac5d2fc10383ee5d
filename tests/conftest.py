"""Shared fixtures for the Spark session and input table directories."""

import os
import sys
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_tables
from tillwatch.operators.skew import GROUP_ROWS_SETTING
from tillwatch.session import build_session, overriding
from tillwatch.sources.files import Location

# Generated classes process too few rows in tests to benefit from the optimising JIT compiler.
JVM_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:TieredStopAtLevel=1",
]
if sys.platform == "linux":
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # The suite runs thousands of tiny jobs, so keep task counts and overhead low.
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Without its native library, Hadoop spawns a process per local file, including checksum files.
    Location(session, str(temp_dir)).file_system.setWriteChecksum(False)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def divided(spark):
    """Force skew handling on small inputs by lowering the group size threshold."""
    settings = {
        GROUP_ROWS_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture(params=["whole", "divided"])
def whole_and_divided(request):
    """Run a test twice: with default settings and with skew handling forced on."""
    if request.param == "divided":
        request.getfixturevalue("divided")


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_tables(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
