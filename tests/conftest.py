"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_tables
from wattledger.session import build_session
from wattledger.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST to expose any dependence on that setting."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """The folder with the sample tables in three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
