"""Shared fixtures: the Spark session and the test data directories."""

import os
import uuid
from pathlib import Path

import pytest

from platterlake.session import build_session
from platterlake.sources.warehouse import Warehouse
from tests import made_up

# The tests run thousands of tiny queries, for which the JVM's optimizing JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={base_dir / 'derby.log'}",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("platterlake-tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: about 500 drives over a year and a half."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample with ten times as many drives, for tests that measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
