"""Shared pytest fixtures for the SparkSession and data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from wanderscore.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "2g",
        # Disable the optimizing JIT compiler: its overhead isn't worth it for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables, which come in several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return EdgeCaseTableGenerator(seed=1).write(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["medium_data", "awkward_data"])
def tables(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path) -> str:
    """Return a fresh directory path for a test's input tables."""
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    """Return a fresh directory path for a test's job output."""
    return str(tmp_path / "target")
